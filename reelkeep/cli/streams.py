"""Commands for starting a streaming job or resuming it from its checkpoint."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkeep.cli.common import (
    AddParser,
    add_command,
    load_session_and_config,
    published,
    session,
    show,
)
from reelkeep.config import Config
from reelkeep.schemas import MESSAGES_SCHEMA, UPDATES_SCHEMA, VOTES_SCHEMA
from reelkeep.sources.tables import Tables
from reelkeep.streaming import enrichment
from reelkeep.streaming.archive import VoteArchive
from reelkeep.streaming.feeds import (
    read_parquet_stream,
    read_kafka_stream,
    read_publisher_stream,
)
from reelkeep.streaming.job import StreamJob
from reelkeep.streaming.messages import Ingest
from reelkeep.streaming.milestones import VoteMilestones
from reelkeep.streaming.parking import VoteParking
from reelkeep.streaming.sessions import VoterSessions
from reelkeep.streaming.traffic import HotTitles
from reelkeep.streaming.upserts import CurrentVotes, PublishedRatings, TitleTotals
from reelkeep.streaming.windows import HourlyVotes, TrendingTitles
from reelkeep.workspace import tune_shuffle_partitions, temporary_tables

# Jobs available to `follow`, each with the schema of its input stream.
_STREAM_JOBS = {
    "ingest": (Ingest, MESSAGES_SCHEMA),
    "archive": (VoteArchive, MESSAGES_SCHEMA),
    "published-ratings": (PublishedRatings, UPDATES_SCHEMA),
    "totals": (TitleTotals, VOTES_SCHEMA),
    "current-votes": (CurrentVotes, VOTES_SCHEMA),
    "trending": (TrendingTitles, VOTES_SCHEMA),
    "sessions": (VoterSessions, VOTES_SCHEMA),
    "milestones": (VoteMilestones, VOTES_SCHEMA),
    "hot-titles": (HotTitles, VOTES_SCHEMA),
    "hourly": (HourlyVotes, VOTES_SCHEMA),
    "parking": (VoteParking, VOTES_SCHEMA),
}
_JOBS_REQUIRING_TITLES = ("hourly", "parking")


def add_commands(add_parser: AddParser) -> None:
    """Register this module's subcommands."""
    catalog_options = ("config", "--rows", "--store", "--every")
    ratings_parser = add_command(add_parser, "ratings", _ratings, *catalog_options)
    _add_path_arguments(
        ratings_parser, "a folder of Parquet messages, or a topic with --brokers"
    )
    ratings_parser.add_argument(
        "--table", help="store the votes in this database table instead"
    )
    ratings_parser.add_argument("--brokers", help="Kafka bootstrap servers")

    published_parser = add_command(
        add_parser, "published", _published_ratings, *catalog_options
    )
    _add_path_arguments(
        published_parser,
        "a folder in which the publisher's tab-separated ratings files appear",
    )
    published_parser.add_argument(
        "--table", help="store the ratings in this database table instead"
    )

    follow_parser = add_command(add_parser, "follow", _follow, "--rows", "--every")
    follow_parser.add_argument("job", choices=_STREAM_JOBS)
    _add_path_arguments(
        follow_parser, "a folder in which Parquet files of the job's feed appear"
    )
    follow_parser.add_argument(
        "--titles", help=f"a data folder, for {' and '.join(_JOBS_REQUIRING_TITLES)}"
    )
    follow_parser.set_defaults(refuse=follow_parser.error)


def _add_path_arguments(parser: ArgumentParser, feed: str) -> None:
    parser.add_argument("feed", help=feed)
    parser.add_argument(
        "folder", help="where the job keeps its position and what it stores"
    )


def _ratings(arguments: Namespace) -> None:
    """Store the vote stream enriched with title attributes, and show the top-rated movies."""
    spark, config = load_session_and_config(arguments)
    if arguments.brokers:
        stream_df = read_kafka_stream(spark, arguments.brokers, arguments.feed)
    else:
        stream_df = read_parquet_stream(spark, arguments.feed, MESSAGES_SCHEMA)
        tune_shuffle_partitions(spark, arguments.feed)
    job_factory = _make_job_factory(
        enrichment.EnrichedVotes, enrichment.ServedVotes, spark, config, arguments
    )
    _run_enrichment_job(
        stream_df, job_factory, enrichment.vote_leaderboard, config, arguments
    )


def _published_ratings(arguments: Namespace) -> None:
    """Store publisher ratings enriched with title attributes, and show the top-rated movies."""
    spark, config = load_session_and_config(arguments)
    stream_df = read_publisher_stream(spark, arguments.feed)
    tune_shuffle_partitions(spark, arguments.feed)
    job_factory = _make_job_factory(
        enrichment.EnrichedUpdates, enrichment.ServedUpdates, spark, config, arguments
    )
    _run_enrichment_job(
        stream_df, job_factory, enrichment.published_leaderboard, config, arguments
    )


def _follow(arguments: Namespace) -> None:
    """Update one of the live tables from its input stream, and show the result."""
    job_class, schema = _STREAM_JOBS[arguments.job]
    if (arguments.job in _JOBS_REQUIRING_TITLES) != bool(arguments.titles):
        arguments.refuse(
            f"--titles is needed for {' and '.join(_JOBS_REQUIRING_TITLES)}, and only there"
        )
    spark = session(arguments)
    title_args = [Tables(spark, arguments.titles).basics] if arguments.titles else []
    stream_df = read_parquet_stream(spark, arguments.feed, schema)
    tune_shuffle_partitions(spark, arguments.feed)
    with temporary_tables(spark):
        job = job_class(spark, arguments.folder, *title_args)
        if isinstance(job, VoteParking):
            job.recover(*title_args)
        job.start(stream_df, arguments.every).awaitTermination()
    show(job.result(), arguments)


def _make_job_factory(
    to_lake: type[StreamJob],
    to_database: type[StreamJob],
    spark: SparkSession,
    config: Config,
    arguments: Namespace,
) -> Callable[[DataFrame], StreamJob]:
    if not arguments.table:
        return partial(to_lake, spark, arguments.folder)
    table = replace(config.require("database"), table=arguments.table)
    return partial(to_database, spark, arguments.folder, table=table)


def _run_enrichment_job(
    feed: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    rank: Callable[[DataFrame, int], DataFrame],
    config: Config,
    arguments: Namespace,
) -> None:
    """Enrich a stream from the published catalog. Long-running jobs pick up lake refreshes."""
    spark = feed.sparkSession
    if arguments.every and arguments.store == "lake":
        enrichment.follow_refreshes(
            config.lake(spark),
            lambda catalog_df: job_factory(catalog_df).start(feed, arguments.every),
        )
        return
    with temporary_tables(spark):
        job = job_factory(published(spark, config, arguments.store))
        job.start(feed, arguments.every).awaitTermination()
    show(rank(job.result(), arguments.rows), arguments)
