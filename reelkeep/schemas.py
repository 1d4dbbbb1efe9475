"""Schemas for the source files, the catalog and the rating feeds.

All columns are nullable because source data is typed on ingestion but not cleaned.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `fields`, followed by `columns` given as `name=type` pairs."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Schemas of the two source tables. Column order matches the source files.
AKAS_SCHEMA = schema(
    titleId=TEXT,
    ordering=INT,
    title=TEXT,
    region=TEXT,
    language=TEXT,
    types=TEXT,
    attributes=TEXT,
    isOriginalTitle=INT,
)
BASICS_SCHEMA = schema(
    tconst=TEXT,
    titleType=TEXT,
    primaryTitle=TEXT,
    originalTitle=TEXT,
    isAdult=INT,
    startYear=INT,
    endYear=INT,
    runtimeMinutes=INT,
    genres=TEXT,
)

# Legacy consumers expect `types` as an integer, although the column contains strings.
LEGACY_AKAS_SCHEMA = schema(
    *(StructField("types", INT) if f.name == "types" else f for f in AKAS_SCHEMA)
)

TITLE_ATTRIBUTES_SCHEMA = schema(*BASICS_SCHEMA.fields[1:])
CATALOG_SCHEMA = schema(*AKAS_SCHEMA, *TITLE_ATTRIBUTES_SCHEMA)
LEGACY_CATALOG_SCHEMA = schema(*LEGACY_AKAS_SCHEMA, *TITLE_ATTRIBUTES_SCHEMA)
COUNTED_CATALOG_SCHEMA = schema(*CATALOG_SCHEMA, copies=LONG)

LINES_SCHEMA = schema(line_id=LONG, file_name=TEXT, line_no=LONG, line=TEXT)
VOTES_SCHEMA = schema(
    event_id=LONG,
    tconst=TEXT,
    rating=INT,
    ts=TIMESTAMP_NTZ,
    voter_id=LONG,
    received_at=TIMESTAMP_NTZ,
)
MESSAGES_SCHEMA = schema(msg_id=LONG, received_at=TIMESTAMP_NTZ, payload=TEXT)
PAYLOAD_SCHEMA = schema(tconst=TEXT, rating=INT, ts=TIMESTAMP_NTZ, event_id=LONG)
RATINGS_FILE_SCHEMA = schema(tconst=TEXT, averageRating=DOUBLE, numVotes=INT)
UPDATES_SCHEMA = schema(
    *schema(update_id=LONG), *RATINGS_FILE_SCHEMA, published_at=TIMESTAMP_NTZ
)
