"""Tests for title search using the inverted index."""

from reelkeep.plans.names.search import search, write_index
from reelkeep.schemas import AKAS_SCHEMA
from tests.support import make_df, collect_tuples


def test_search_ranks_by_matched_term_count_then_term_rarity(spark, tmp_path):
    titles = {
        "both": "The LAKE",
        "rare": "Lake-side",
        "common": "The Sea",
        "also": "the end",
    }
    akas = make_df(
        spark,
        AKAS_SCHEMA,
        [{"titleId": key, "title": title} for key, title in titles.items()],
    )
    index = write_index(akas, str(tmp_path / "index"))
    result = search(index, "lake, the!", n=3).select("row_rank", "titleId", "words")
    assert sorted(collect_tuples(result)) == [
        (1, "both", 2),
        (2, "rare", 1),
        (3, "also", 1),
    ]
    assert collect_tuples(search(index, "?!")) == []
