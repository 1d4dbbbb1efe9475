"""Persisted tables that are updated incrementally from full snapshots, writing only changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.operators.compare import changed_keys
from reelkeep.operators.joins import join_salted
from reelkeep.plans.changes.feeds import diff_titles
from reelkeep.schemas import BASICS_SCHEMA, CATALOG_SCHEMA, DATE, INT, schema
from reelkeep.sources.batches import KeyedTable
from reelkeep.workspace import materialize, temporary_tables


class MergedCatalog:
    """Catalog table in which `load_no` identifies the load that last changed each row's title."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        table_schema = schema(*CATALOG_SCHEMA, load_no=INT)
        self._table = KeyedTable(
            spark, path, table_schema, ["titleId"], has_copies=True
        )

    def read(self) -> DataFrame:
        """Return the catalog as of the last committed merge."""
        return self._table.read()

    def merge(self, catalog: DataFrame, load_no: int) -> None:
        """Upsert and delete titles so that the table matches the given catalog.

        Titles with identical rows, including duplicate counts, are not rewritten. The merge is
        atomic and idempotent: a load that is already committed is skipped.
        """
        if _is_applied(self._table, load_no):
            return
        with_load_no = catalog.withColumn("load_no", F.lit(load_no))
        if not self._table.batches():
            self._table.upsert(with_load_no, load_no)
            return
        with temporary_tables(catalog.sparkSession):
            staged = materialize(with_load_no, "delivery")
            changed_ids = changed_keys(staged.drop("load_no"), self.read(), "titleId")
            changed_ids = materialize(changed_ids, "changed-titles")
            upserts = join_salted(staged, changed_ids, "titleId", "left_semi")
            self._table.upsert(upserts, load_no, delete=changed_ids)


class TitleHistory:
    """SCD Type 2 history of title attributes; `valid_from` is inclusive, `valid_to` exclusive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        table_schema = schema(*BASICS_SCHEMA, valid_from=DATE, valid_to=DATE)
        self._table = KeyedTable(spark, path, table_schema, ["tconst", "valid_from"])

    def read(self) -> DataFrame:
        """Return all versions. Current versions have a null `valid_to`."""
        return self._table.read()

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return a point-in-time snapshot of the titles on the given date."""
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date)
        return (
            self.read()
            .filter((F.col("valid_from") <= as_of_date) & not_expired)
            .select(*BASICS_SCHEMA.names)
        )

    def apply(self, titles: DataFrame, delivery_date: date) -> None:
        """Expire versions of changed and deleted titles; insert versions for changed and new ones.

        `titles` must have one row per `tconst`. A date that was already applied is skipped.
        """
        batch_id = int(delivery_date.strftime("%Y%m%d"))
        if _is_applied(self._table, batch_id):
            return
        effective_date = F.lit(delivery_date)
        incoming = titles.select(
            *BASICS_SCHEMA.names,
            effective_date.alias("valid_from"),
            F.lit(None).cast(DATE).alias("valid_to"),
        )
        if not self._table.batches():
            self._table.upsert(incoming, batch_id)
            return
        changes = diff_titles(self.read().filter(F.col("valid_to").isNull()), incoming)
        versions = F.array_compact(
            F.array(F.col("old").withField("valid_to", effective_date), "new")
        )
        self._table.upsert(changes.select("tconst", F.inline(versions)), batch_id)


def _is_applied(table: KeyedTable, batch_id: int) -> bool:
    applied_ids = table.batches()
    if batch_id not in applied_ids and batch_id < max(applied_ids, default=batch_id):
        raise ValueError(
            f"delivery {batch_id} is older than {max(applied_ids)}, which is already applied"
        )
    return batch_id in applied_ids
