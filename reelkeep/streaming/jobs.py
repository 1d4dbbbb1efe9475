"""Entry points that run the streaming jobs over the archived feeds in a data directory.

Each archive is replayed in several micro-batches, with the job stopped and restarted between them.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.plans.catalog import parse_delivered_titles
from reelkeep.plans.deliveries import newer_catalog, older_catalog, published_catalog
from reelkeep.schemas import TIMESTAMP_NTZ
from reelkeep.sources.database import new_temp_table
from reelkeep.sources.lake import Lake
from reelkeep.sources.tables import Tables
from reelkeep.streaming import enrichment
from reelkeep.streaming.archive import VoteArchive
from reelkeep.streaming.feeds import replay
from reelkeep.streaming.job import StreamJob
from reelkeep.streaming.messages import Ingest
from reelkeep.streaming.milestones import VoteMilestones
from reelkeep.streaming.parking import VoteParking
from reelkeep.streaming.sessions import VoterSessions
from reelkeep.streaming.traffic import HotTitles
from reelkeep.streaming.upserts import CurrentVotes, PublishedRatings, TitleTotals
from reelkeep.streaming.windows import HourlyVotes, TrendingTitles
from reelkeep.workspace import new_temp_folder

_MESSAGE_ORDER = ["received_at", "msg_id"]


def ratings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each broker message into a typed vote, or record why it was quarantined."""
    return _replay_messages(Ingest(spark, new_temp_folder(spark, "ingest")), data_dir)


def ratings_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed votes with title metadata, write them to their own lake and return them."""
    catalog_df = published_catalog(spark, data_dir)
    job = enrichment.EnrichedVotes(
        spark, new_temp_folder(spark, "enriched-votes"), catalog_df
    )
    return _replay_messages(job, data_dir)


def ratings_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 top-rated movies in the live vote feed, ranked from the stored votes."""
    return enrichment.vote_leaderboard(ratings_stream_sink(spark, data_dir))


def ratings_catalog_refresh(
    spark: SparkSession, data_dir: str, refreshed_at: datetime = datetime(2024, 4, 2)
) -> DataFrame:
    """Return enriched votes, refreshing the catalog from the newer delivery mid-stream.

    Each vote has the title metadata that was current when the broker received it.
    """
    messages_df = Tables(spark, data_dir).messages
    lake = Lake(spark, new_temp_folder(spark, "lake"))
    job_dir = new_temp_folder(spark, "enriched-votes")
    is_before_refresh = F.col("received_at") < F.lit(refreshed_at.isoformat()).cast(
        TIMESTAMP_NTZ
    )
    for build_catalog, predicate in (
        (older_catalog, is_before_refresh),
        (newer_catalog, ~is_before_refresh),
    ):
        lake.write(build_catalog(spark, data_dir))
        job = enrichment.EnrichedVotes(spark, job_dir, lake.read())
        replay(job, messages_df.filter(predicate), _MESSAGE_ORDER, parts=1)
    return job.result()


def ratings_stream_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated votes for published titles to a database table and read it back."""
    catalog_df = published_catalog(spark, data_dir)
    table = new_temp_table(spark, "votes")
    job = enrichment.ServedVotes(
        spark, new_temp_folder(spark, "served-votes"), catalog_df, table
    )
    return _replay_messages(job, data_dir)


def published_ratings_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by current published rating, ranked from the stored updates."""
    catalog_df = published_catalog(spark, data_dir)
    job = enrichment.EnrichedUpdates(
        spark, new_temp_folder(spark, "enriched-updates"), catalog_df
    )
    return enrichment.published_leaderboard(_replay_updates(job, data_dir))


def published_ratings_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated, title-enriched publisher updates to a database table and read it back."""
    catalog_df = published_catalog(spark, data_dir)
    table = new_temp_table(spark, "updates")
    job = enrichment.ServedUpdates(
        spark, new_temp_folder(spark, "served-updates"), catalog_df, table
    )
    return _replay_updates(job, data_dir)


def vote_archive_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated, date-partitioned archive from historical votes, then the live feed."""
    archive = VoteArchive(spark, new_temp_folder(spark, "vote-archive"))
    archive.backfill(Tables(spark, data_dir).votes)
    return _replay_messages(archive, data_dir)


def published_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each title's current published rating, handling late and duplicate updates."""
    return _replay_updates(
        PublishedRatings(spark, new_temp_folder(spark, "published")), data_dir
    )


def live_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each title's vote count and average rating."""
    return _replay_votes(TitleTotals(spark, new_temp_folder(spark, "totals")), data_dir)


def current_votes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest rating per voter and title from a stream that includes revised votes."""
    return _replay_votes(
        CurrentVotes(spark, new_temp_folder(spark, "current-votes")), data_dir
    )


def votes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vote counts and mean rating per title type, separating out late votes."""
    job = HourlyVotes(
        spark, new_temp_folder(spark, "hourly"), Tables(spark, data_dir).basics
    )
    return _replay_votes(job, data_dir)


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-voted titles per 24-hour window, sliding every six hours."""
    return _replay_votes(
        TrendingTitles(spark, new_temp_folder(spark, "trending")), data_dir
    )


def voter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each voter's activity to distinguish normal use from bulk rating."""
    return _replay_votes(
        VoterSessions(spark, new_temp_folder(spark, "sessions")), data_dir
    )


def vote_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return milestone events for each title's 10th, 100th, 1,000th vote and so on."""
    return _replay_votes(
        VoteMilestones(spark, new_temp_folder(spark, "milestones")), data_dir
    )


def approx_hot_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the heavy-hitter titles in the vote stream using bounded memory."""
    return _replay_votes(
        HotTitles(spark, new_temp_folder(spark, "hot-titles")), data_dir
    )


def parked_votes_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes parked with no matching title, and whether the next delivery recovered them."""
    tables = Tables(spark, data_dir)
    job = VoteParking(spark, new_temp_folder(spark, "parking"), tables.basics)
    _replay_votes(job, data_dir)
    job.recover(parse_delivered_titles(tables.basics_lines))
    return job.result()


def _replay_messages(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, Tables(job.spark, data_dir).messages, _MESSAGE_ORDER)


def _replay_updates(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, Tables(job.spark, data_dir).updates, ["update_id"])


def _replay_votes(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, Tables(job.spark, data_dir).votes, ["received_at", "event_id"])
