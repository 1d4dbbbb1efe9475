"""Test that applying snapshots to stored tables writes only changes and is idempotent."""

from datetime import date
from unittest.mock import patch

import pytest

from reelkeep.plans.changes.stored import MergedCatalog, TitleHistory
from reelkeep.schemas import BASICS_SCHEMA, CATALOG_SCHEMA
from reelkeep.sources.batches import BatchLog
from tests.support import assert_same_rows, data_files, make_df, collect_tuples


def make_catalog_df(spark, **titles_by_id):
    rows = [
        {"titleId": key, "title": title}
        for key, titles in titles_by_id.items()
        for title in titles
    ]
    return make_df(spark, CATALOG_SCHEMA, rows)


def make_titles_df(spark, **title_by_id):
    return make_df(
        spark,
        BASICS_SCHEMA,
        [{"tconst": key, "primaryTitle": title} for key, title in title_by_id.items()],
    )


def test_merge_rewrites_only_changed_titles_and_is_safe_to_retry(spark, tmp_path):
    catalog = MergedCatalog(spark, str(tmp_path))
    catalog.merge(
        make_catalog_df(spark, same=["a", None], fewer=["b", "b"], gone=["c"]), 1
    )
    initial_files = data_files(tmp_path)
    snapshot_df = make_catalog_df(spark, same=[None, "a"], fewer=["b"], new=["d"])

    with patch.object(BatchLog, "_publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        catalog.merge(snapshot_df, 2)
    assert data_files(tmp_path / "changes" / "batch=2")
    assert collect_tuples(catalog.read().select("load_no")) == [(1,)] * 5
    for load_no in (2, 2, 3):
        catalog.merge(snapshot_df, load_no)

    expected = [("same", "a", 1), ("same", None, 1), ("fewer", "b", 2), ("new", "d", 2)]
    assert_same_rows(catalog.read().select("titleId", "title", "load_no"), expected)
    assert initial_files.items() < data_files(tmp_path).items()


def test_history_tracks_updates_deletes_and_reinserts(spark, tmp_path):
    first, second, third = (date(2024, 5, day) for day in (1, 3, 5))
    snapshots = {
        first: make_titles_df(spark, steady="a", edited=None, away="c"),
        second: make_titles_df(spark, steady="a", edited=""),
        third: make_titles_df(spark, steady="a", edited="", away="c"),
    }
    history = TitleHistory(spark, str(tmp_path))
    for day in (first, second, second, third, first):
        history.apply(snapshots[day], day)

    assert_same_rows(
        history.read().select("tconst", "primaryTitle", "valid_from", "valid_to"),
        [
            ("steady", "a", first, None),
            ("edited", None, first, second),
            ("edited", "", second, None),
            ("away", "c", first, second),
            ("away", "c", third, None),
        ],
    )
    assert_same_rows(history.as_of(second), collect_tuples(snapshots[second]))
    with pytest.raises(ValueError, match="older"):
        history.apply(snapshots[first], date(2024, 5, 2))
