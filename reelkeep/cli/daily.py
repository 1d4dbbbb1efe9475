"""Commands for loading a delivery and for querying and maintaining the published catalog."""

from argparse import Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep.cli.common import (
    AddParser,
    add_command,
    load_session_and_config,
    published,
    show,
    report_check_results,
)
from reelkeep.config import Config
from reelkeep.operators.compare import stack
from reelkeep.plans.catalog import parse_delivered_titles
from reelkeep.plans.changes.stored import MergedCatalog, TitleHistory
from reelkeep.plans.loading.screening import load_with_quarantine, validate_files
from reelkeep.plans.publishing.migration import migrate_legacy_files
from reelkeep.plans.publishing.refresh import (
    delivered_catalog,
    refresh_catalog,
    run_daily,
)
from reelkeep.plans.publishing.stores import (
    compact,
    query_catalog,
    read_with_counts,
    reconcile,
)
from reelkeep.plans.reports.renamed import RANKED_COLUMNS, export_longest_renamed
from reelkeep.plans.reports.runtime import average_runtime_by_year
from reelkeep.schemas import AKAS_SCHEMA, BASICS_SCHEMA
from reelkeep.sources.lines import read_lines
from reelkeep.workspace import tune_shuffle_partitions, temporary_tables


def add_commands(add_parser: AddParser) -> None:
    """Register this module's subcommands."""
    add_command(add_parser, "validate", _validate, "config", "--rows")
    screen_parser = add_command(add_parser, "screen", _screen, "config", "--rows")
    screen_parser.add_argument(
        "folder", help="a new folder for the sound rows and the faulty lines"
    )
    add_command(add_parser, "refresh", _refresh, "config")
    add_command(add_parser, "daily", _daily, "config")
    add_command(add_parser, "report", _report, "config", "--rows", "--store")
    add_command(add_parser, "runtimes", _runtimes, "config", "--rows", "--store")
    sql_parser = add_command(add_parser, "sql", _sql, "config", "--rows", "--store")
    sql_parser.add_argument("text", help="the query")
    sql_parser.add_argument(
        "--table", default="catalog", help="what the query calls the catalog"
    )
    add_command(add_parser, "reconcile", _reconcile, "config", "--rows")
    add_command(add_parser, "compact", _compact, "config")
    add_command(add_parser, "migrate", _migrate, "config")
    merge_parser = add_command(add_parser, "merge", _merge, "config")
    merge_parser.add_argument("folder", help="where the merged catalog is kept")
    merge_parser.add_argument(
        "load_no", type=int, help="the delivery's number, above all earlier ones"
    )
    history_parser = add_command(add_parser, "history", _history, "config")
    history_parser.add_argument("folder", help="where the history is kept")
    history_parser.add_argument(
        "day", type=date.fromisoformat, help="the delivery's day: 2024-04-01"
    )


def _validate(arguments: Namespace) -> int:
    """List the delivered files with an invalid header or structure."""
    spark, config = _load_sized_session_and_config(arguments)
    with temporary_tables(spark):
        akas_df = validate_files(read_lines(spark, config.akas_path), AKAS_SCHEMA)
        basics_df = validate_files(read_lines(spark, config.basics_path), BASICS_SCHEMA)
        return report_check_results(
            akas_df.union(basics_df).filter(~F.col("accepted")), arguments
        )


def _screen(arguments: Namespace) -> int:
    """Load the delivery's valid records, and quarantine and list the invalid ones."""
    spark, config = _load_sized_session_and_config(arguments)

    def load_source(source: str, path: str, schema: StructType) -> DataFrame:
        valid_path, quarantine_path = (
            f"{arguments.folder}/{subdir}/{source}" for subdir in ("rows", "faulty")
        )
        return load_with_quarantine(
            read_lines(spark, path), schema, valid_path, quarantine_path
        )

    with temporary_tables(spark):
        akas_df = load_source("akas", config.akas_path, AKAS_SCHEMA)
        basics_df = load_source("basics", config.basics_path, BASICS_SCHEMA)
    return report_check_results(
        stack("source", akas=akas_df, basics=basics_df), arguments
    )


def _refresh(arguments: Namespace) -> None:
    """Load the delivery and publish the catalog."""
    refresh_catalog(*_load_sized_session_and_config(arguments))


def _daily(arguments: Namespace) -> None:
    """Refresh the catalog, then the CSV report."""
    run_daily(*_load_sized_session_and_config(arguments))


def _report(arguments: Namespace) -> None:
    """Overwrite the CSV report of the longest renamed movies."""
    spark, config = _load_sized_session_and_config(arguments)
    catalog_df = published(spark, config, arguments.store)
    export_longest_renamed(
        catalog_df, config.require("report_path"), arguments.rows, RANKED_COLUMNS
    )


def _runtimes(arguments: Namespace) -> None:
    """Show the average movie runtime per year, latest first."""
    spark, config = _load_sized_session_and_config(arguments)
    if arguments.store == "lake":
        catalog_df = read_with_counts(config.lake(spark))
    else:
        catalog_df = published(spark, config, arguments.store)
    show(average_runtime_by_year(catalog_df).orderBy(F.desc("startYear")), arguments)


def _sql(arguments: Namespace) -> None:
    """Run Spark SQL on the published catalog."""
    catalog_df = published(*_load_sized_session_and_config(arguments), arguments.store)
    show(query_catalog(catalog_df, arguments.text, arguments.table), arguments)


def _reconcile(arguments: Namespace) -> int:
    """List the titles that differ between the lake and the database."""
    spark, config = _load_sized_session_and_config(arguments)
    catalog_dfs = (published(spark, config, store) for store in ("lake", "database"))
    return report_check_results(reconcile(*catalog_dfs), arguments)


def _compact(arguments: Namespace) -> None:
    """Compact the lake by deduplicating rows across appended snapshots."""
    spark, config = _load_sized_session_and_config(arguments)
    compact(config.lake(spark))


def _migrate(arguments: Namespace) -> None:
    """Migrate the lake's legacy-format files to the corrected schema."""
    spark, config = _load_sized_session_and_config(arguments)
    migrate_legacy_files(config.lake(spark))


def _merge(arguments: Namespace) -> None:
    """Merge the delivery into a stored catalog, writing only the titles that changed."""
    spark, config = _load_sized_session_and_config(arguments)
    with temporary_tables(spark):
        catalog_df = delivered_catalog(spark, replace(config, legacy_format=False))
        MergedCatalog(spark, arguments.folder).merge(catalog_df, arguments.load_no)


def _history(arguments: Namespace) -> None:
    """Record the delivery's attribute changes in the title history."""
    spark, config = _load_sized_session_and_config(arguments)
    with temporary_tables(spark):
        titles_df = parse_delivered_titles(read_lines(spark, config.basics_path))
        TitleHistory(spark, arguments.folder).apply(titles_df, arguments.day)


def _load_sized_session_and_config(arguments: Namespace) -> tuple[SparkSession, Config]:
    spark, config = load_session_and_config(arguments)
    tune_shuffle_partitions(
        spark, config.akas_path, config.basics_path, config.lake_path
    )
    return spark, config
