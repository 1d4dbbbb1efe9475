"""Test that streaming job results are independent of arrival order and restarts."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelkeep.cli import main
from reelkeep.plans.catalog import parse_delivered_titles
from reelkeep.schemas import MESSAGES_SCHEMA, VOTES_SCHEMA
from reelkeep.sources.batches import BatchLog
from reelkeep.sources.tables import Tables
from reelkeep.streaming.archive import VoteArchive
from reelkeep.streaming.feeds import parse_kafka_records, read_parquet_stream
from reelkeep.streaming.milestones import VoteMilestones
from reelkeep.streaming.parking import VoteParking
from reelkeep.streaming.sessions import VoterSessions
from reelkeep.streaming.traffic import HotTitles
from reelkeep.streaming.upserts import CurrentVotes, PublishedRatings, TitleTotals
from reelkeep.streaming.windows import HourlyVotes, TrendingTitles
from reelkeep.workspace import session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    data_files,
    make_df,
    query_records,
    collect_tuples,
    write_data_folder,
)

ROWS = generate_edge_case_tables(seed=2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("feeds"), **ROWS)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def shuffle_and_split(table):
    rows = random.Random(7).sample(ROWS[table], len(ROWS[table]))
    return rows[: len(rows) // 3], rows[len(rows) // 3 :]


def run_with_batch_replay(job, table, batches):
    """Run the job once per batch, replay the last batch, and return the result."""
    feed_dir = Path(job.folder, "feed")
    feed_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[table], rows),
            feed_dir / f"{batch_id}.parquet",
        )
        resume_stream(job, table)
    # Simulate a crash after the batch was written but before its checkpoint commit.
    Path(job.folder, "checkpoint", "commits", str(len(batches) - 1)).unlink()
    Path(job.folder, "checkpoint", "commits", f".{len(batches) - 1}.crc").unlink(
        missing_ok=True
    )
    assert resume_stream(job, table).lastProgress.batchId == len(batches) - 1
    return job.result()


def resume_stream(job, table):
    query = job.start(
        read_parquet_stream(job.spark, f"{job.folder}/feed", TABLE_SCHEMAS[table])
    )
    query.awaitTermination()
    return query


@pytest.mark.parametrize(
    ("kind", "table", "statement"),
    [
        (PublishedRatings, "rating_updates", "current_updates"),
        (CurrentVotes, "rating_votes", "current_votes"),
        (TitleTotals, "rating_votes", "title_totals"),
        (TrendingTitles, "rating_votes", "trending_titles"),
        (VoterSessions, "rating_votes", "voter_sessions"),
    ],
)
def test_handles_out_of_order_events_and_batch_replay(
    spark, data_dir, folder, kind, table, statement
):
    result = run_with_batch_replay(kind(spark, folder), table, shuffle_and_split(table))
    assert_matches_sql(result, data_dir, statement)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [(VoterSessions, "voter_sessions"), (VoteMilestones, "vote_milestones")],
)
def test_filtering_state_by_batch_keys_preserves_results(
    spark, data_dir, folder, kind, statement
):
    sorted_votes = sorted(ROWS["rating_votes"], key=lambda vote: (vote[-1], vote[0]))
    batches = sorted_votes[:700], sorted_votes[700:720], sorted_votes[720:]
    # At this threshold, a batch's keys are small enough to broadcast but the stored tables are not.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        result = run_with_batch_replay(kind(spark, folder), "rating_votes", batches)
    assert_matches_sql(result, data_dir, statement)


def test_processing_time_trigger_gives_same_result(spark, data_dir, folder):
    Tables(spark, data_dir).votes.repartition(3).write.parquet(f"{folder}/feed")
    original_conf = spark.conf.getAll
    job = TrendingTitles(spark, folder)
    query = job.start(
        read_parquet_stream(spark, f"{folder}/feed", VOTES_SCHEMA, files_per_batch=1),
        "1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert spark.conf.getAll == original_conf
    assert_matches_sql(job.result(), data_dir, "trending_titles")


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (TitleTotals, "title_totals"),
        (TrendingTitles, "trending_titles"),
        (VoterSessions, "voter_sessions"),
        (VoteMilestones, "vote_milestones"),
    ],
)
def test_deduplicates_late_redeliveries(spark, data_dir, folder, kind, statement):
    sorted_votes = sorted(ROWS["rating_votes"], key=lambda vote: (vote[-1], vote[0]))
    job = kind(spark, folder)
    for rows in (sorted_votes[:600], sorted_votes[600:] + sorted_votes[:50]):
        make_df(spark, VOTES_SCHEMA, rows).write.parquet(f"{folder}/feed", "append")
        resume_stream(job, "rating_votes")
    assert_matches_sql(job.result(), data_dir, statement)


def test_new_stream_state_partitions_are_independent_of_core_count(spark, folder):
    make_df(spark, VOTES_SCHEMA, [{"tconst": "a"}]).write.parquet(f"{folder}/feed")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        spark.conf.unset("spark.sql.shuffle.partitions")
        resume_stream(HotTitles(spark, folder), "rating_votes")
    offset_log = Path(folder, "checkpoint", "offsets", "0").read_text()
    assert '"spark.sql.shuffle.partitions":"200"' in offset_log


def test_follow_command_validates_options_and_runs_job(spark, data_dir, folder):
    tables = Tables(spark, data_dir)
    tables.votes.write.parquet(f"{folder}/feed")
    argv = ["follow", "hourly", f"{folder}/feed", folder]
    with pytest.raises(SystemExit, match="2"):
        main(argv)
    assert main([*argv, "--titles", data_dir]) == 0
    result = HourlyVotes(spark, folder, tables.basics).result()
    assert_matches_sql(result, data_dir, "hourly_votes")


def test_archive_handles_out_of_order_events_compaction_and_replay(
    spark, data_dir, folder
):
    job = VoteArchive(spark, folder, small_files=1)
    for _ in range(2):
        job.backfill(Tables(spark, data_dir).votes)
    result = run_with_batch_replay(
        job, "rating_messages", shuffle_and_split("rating_messages")
    )
    assert_matches_sql(result, data_dir, "archived_votes")


def test_archive_compacts_small_files_only_in_affected_partitions(spark, folder):
    noon = datetime(2024, 4, 2, 12)
    job = VoteArchive(spark, folder, small_files=2)
    backfill_rows = [
        (100, "a", 5, noon, 7, noon),
        (101, "a", 5, datetime(2024, 1, 1), None, noon),
    ]
    job.backfill(make_df(spark, VOTES_SCHEMA, backfill_rows))
    unaffected_files = data_files(f"{job.lake.path}/vote_date=2024-01-01")
    for batch_id, event_id in enumerate([1, 2, 100, 3, 1, 4]):
        message = (
            batch_id,
            noon - timedelta(hours=batch_id),
            f"a\t5\t{noon.isoformat()}\t{event_id}",
        )
        job.store(job.prepare(make_df(spark, MESSAGES_SCHEMA, [message])), batch_id)
        assert len(data_files(f"{job.lake.path}/vote_date=2024-04-02")) <= 2
    assert data_files(f"{job.lake.path}/vote_date=2024-01-01") == unaffected_files
    result = job.result().selectExpr("event_id", "voter_id", "hour(received_at)")
    streamed_rows = [(1, None, 8), (2, None, 11), (3, None, 9), (4, None, 7)]
    assert_same_rows(result, [(100, 7, 12), (101, None, 12), *streamed_rows])


def test_aggregates_hourly_and_stores_late_votes_separately(spark, data_dir, folder):
    job = HourlyVotes(spark, folder, Tables(spark, data_dir).basics)
    result = run_with_batch_replay(
        job, "rating_votes", shuffle_and_split("rating_votes")
    )
    assert_matches_sql(result, data_dir, "hourly_votes")
    votes_with_ts = [
        vote for vote in query_records(data_dir, "distinct_votes") if vote["ts"]
    ]
    late_votes = [
        vote
        for vote in votes_with_ts
        if vote["received_at"] - vote["ts"] > timedelta(hours=24)
    ]
    assert_same_rows(job.overdue.read(), [tuple(vote.values()) for vote in late_votes])


def test_milestones_are_emitted_once_despite_late_redeliveries(spark, data_dir, folder):
    sorted_votes = sorted(ROWS["rating_votes"], key=lambda vote: (vote[-1], vote[0]))
    batches = sorted_votes[:300], sorted_votes[300:] + sorted_votes[:50]
    result = run_with_batch_replay(
        VoteMilestones(spark, folder), "rating_votes", batches
    )
    assert_matches_sql(result, data_dir, "vote_milestones")


def test_every_vote_is_matched_or_parked_after_repeated_recovery(
    spark, data_dir, folder
):
    tables = Tables(spark, data_dir)
    job = VoteParking(spark, folder, tables.basics)
    run_with_batch_replay(job, "rating_votes", shuffle_and_split("rating_votes"))
    for _ in range(2):
        job.recover(parse_delivered_titles(tables.basics_lines))
    assert_matches_sql(job.result(), data_dir, "parked_votes")
    all_votes = job.matched().select(*VOTES_SCHEMA.names).union(job.parked())
    assert_matches_sql(all_votes, data_dir, "distinct_votes")


def test_most_duplicates_are_dropped_before_state_store(spark, folder):
    job = TitleTotals(spark, folder)
    duplicates = [{"event_id": 1, "tconst": "a", "rating": 4}] * 50_000
    make_df(spark, VOTES_SCHEMA, duplicates).write.parquet(f"{folder}/feed")
    operators = resume_stream(job, "rating_votes").lastProgress.stateOperators
    assert (
        sum(op.customMetrics.get("numDroppedDuplicateRows", 0) for op in operators)
        < 100
    )
    assert_same_rows(job.result(), [("a", 1, 4, 4.0, None)])


def test_late_vote_merges_two_stored_sessions(spark, folder):
    noon = datetime(2024, 1, 1, 12)

    def make_vote(minutes, title):
        return (int(minutes * 60), title, 6, noon + timedelta(minutes=minutes), 1, noon)

    batches = [make_vote(0, "a"), make_vote(60, "a"), make_vote(90.5, "c")], [
        make_vote(30, "b")
    ]
    result = run_with_batch_replay(
        VoterSessions(spark, folder), "rating_votes", batches
    )
    isolated_ts = noon + timedelta(minutes=90.5)
    merged_session = (1, noon, noon.replace(hour=13), 3, 2, 6.0)
    assert_same_rows(result, [merged_session, (1, isolated_ts, isolated_ts, 1, 1, 6.0)])


def test_batch_scans_only_day_partitions_of_affected_sessions(
    spark, folder, monkeypatch
):
    def make_votes(*days):
        timestamps = [datetime(2024, 1, 1, 12) + timedelta(days=day) for day in days]
        return make_df(
            spark, VOTES_SCHEMA, [(0, "a", 6, ts, 1, ts) for ts in timestamps]
        )

    job = VoterSessions(spark, folder)
    original_scan = BatchLog._scan
    scanned_days = set()
    job.store(make_votes(*range(20)), 0)

    def scan_spy(*args):
        df = original_scan(*args)
        scanned_days.update(re.findall(r"day=(\d+)", " ".join(df.inputFiles())))
        return df

    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "_scan", scan_spy)
        job.store(make_votes(1.01, 19.01), 1)
    assert len(scanned_days) == 4
    assert (
        sorted(collect_tuples(job.result().select("votes"))) == [(1,)] * 18 + [(2,)] * 2
    )


def test_new_vote_extends_multi_day_session(spark, folder):
    timestamps = [datetime(2024, 1, 1) + n * timedelta(minutes=30) for n in range(200)]
    rows = [(n, "a", 6, ts, 1, ts) for n, ts in enumerate(timestamps)]
    batches = rows[:40], rows[40:-1], rows[-1:]
    result = run_with_batch_replay(
        VoterSessions(spark, folder), "rating_votes", batches
    )
    assert_same_rows(result, [(1, timestamps[0], timestamps[-1], 200, 1, 6.0)])


def test_heavy_hitters_summary_stays_within_size_and_error_bounds(spark, folder):
    titles = ["early"] * 300 + [f"rare {n % 350}" for n in range(500)] + ["late"] * 200
    rows = [{"tconst": title} for title in titles]
    job = HotTitles(spark, folder, counters=10)
    result = collect_tuples(
        run_with_batch_replay(
            job, "rating_votes", (rows[:400], rows[400:850], rows[850:])
        )
    )
    assert job.summary().count() <= 11
    assert sorted(title for title, *_ in result) == ["early", "late"]
    for title, estimate, total in result:
        assert total == 1000 and 0 <= Counter(titles)[title] - estimate < 100


def test_parses_kafka_records_into_messages_with_unique_ids(spark):
    sent_at = datetime(2024, 3, 10, 2, 30, 0, 123456, timezone.utc)
    schema = "partition int, offset long, timestamp timestamp, value binary"
    result = parse_kafka_records(
        make_df(spark, schema, [(0, 7, sent_at, "é".encode()), (1, 7, sent_at, None)])
    )
    naive_utc = sent_at.replace(tzinfo=None)
    assert_same_rows(result, [(7, naive_utc, "é"), (2**48 + 7, naive_utc, None)])
