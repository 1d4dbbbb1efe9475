"""Display names and nested documents for storefronts and serving systems."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelkeep.functions.picks import nulls_last_key
from reelkeep.functions.text import has_text
from reelkeep.functions.titles import genre_list
from reelkeep.operators.joins import join_salted
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.plans.catalog import distinct_titles
from reelkeep.schemas import INT, TEXT, schema

LOCALES = ("en-US", "de-DE", "fr-CA", "ja-JP")
WORLDWIDE = "XWW"

DOCUMENT_NAME_SCHEMA = schema(ordering=INT, title=TEXT, region=TEXT, language=TEXT)
DOCUMENT_SCHEMA = schema(
    tconst=TEXT,
    titleType=TEXT,
    primaryTitle=TEXT,
    startYear=INT,
    runtimeMinutes=INT,
    genres=ArrayType(TEXT),
    names=ArrayType(DOCUMENT_NAME_SCHEMA),
)

_NAME_SOURCES = ["locale", "region", "worldwide"]


def choose_display_names(
    akas: DataFrame, basics: DataFrame, locales: Sequence[str] = LOCALES
) -> DataFrame:
    """Select the `display_title` and its `name_source` for each title and locale.

    The fallback order is an exact `locale` match, a `region` match with no language, a
    `worldwide` name, then the `primary` title. Ties are broken by the lowest `ordering`.
    All locales are resolved in a single aggregation.
    """
    regions = [locale.split("-")[1] for locale in locales]
    locale_aggs = [F.min(_candidate(*locale.split("-"))) for locale in locales]
    preferred_names = (
        akas.filter(
            F.col("region").isin(WORLDWIDE, *regions) & has_text(F.col("title"))
        )
        .groupBy(F.col("titleId").alias("tconst"))
        .agg(F.array(*locale_aggs).alias("choices"))
    )
    selected_name = F.get("choices", "place")
    source = F.get(F.lit(_NAME_SOURCES), selected_name["level"])
    return (
        distinct_titles(basics, "primaryTitle")
        .join(preferred_names, "tconst", "left")
        .select("*", F.posexplode(F.lit(list(locales))).alias("place", "locale"))
        .select(
            "tconst",
            "locale",
            F.coalesce(selected_name["title"], "primaryTitle").alias("display_title"),
            F.coalesce(source, F.lit("primary")).alias("name_source"),
        )
    )


def build_documents(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Build one nested document per title, with sorted arrays of genres and distinct names.

    Names are deduplicated before grouping by title, so a task holds no more data per title than
    the document itself. If that is still too large, use `build_name_pages`.
    """
    names = _get_distinct_names(akas, basics).groupBy("tconst").agg(_name_list())
    title_cols = [
        column for column in DOCUMENT_SCHEMA.names if column not in ("tconst", "names")
    ]
    return (
        distinct_titles(basics, *title_cols)
        .join(names, "tconst", "left")
        .withColumns({"genres": genre_list(), "names": F.coalesce("names", F.array())})
    )


def build_name_pages(
    akas: DataFrame, basics: DataFrame, page_size: int = 100
) -> DataFrame:
    """Split each title's `names` into pages of at most `page_size`, numbered from 1."""
    ordered = OrderedGroups.of(
        _get_distinct_names(akas, basics), ["tconst"], DOCUMENT_NAME_SCHEMA.names
    )
    numbered = ordered.with_running_sums(name_no=F.lit(1)).rows
    page_no = F.ceil(F.col("name_no") / page_size).alias("page_no")
    return numbered.groupBy("tconst", page_no).agg(_name_list())


def _get_distinct_names(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Return distinct names of known titles only, to avoid aggregating null or orphan ids."""
    names = akas.select(F.col("titleId").alias("tconst"), *DOCUMENT_NAME_SCHEMA.names)
    return join_salted(names, distinct_titles(basics), "tconst", "left_semi").distinct()


def _name_list() -> Column:
    return F.sort_array(F.collect_list(F.struct(*DOCUMENT_NAME_SCHEMA.names))).alias(
        "names"
    )


def _candidate(language: str, region: str) -> Column:
    """Return the name as a struct that sorts by locale preference, or null if it does not match."""
    in_region = F.col("region") == region
    priority = (
        F.when(
            in_region & (F.col("language") == language), _NAME_SOURCES.index("locale")
        )
        .when(in_region & F.col("language").isNull(), _NAME_SOURCES.index("region"))
        .when(F.col("region") == WORLDWIDE, _NAME_SOURCES.index("worldwide"))
    )
    candidate = F.struct(priority.alias("level"), nulls_last_key("ordering"), "title")
    return F.when(priority.isNotNull(), candidate)
