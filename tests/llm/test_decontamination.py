"""Test decontamination against reference greedy string tiling, using synthetic benchmark items."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkeep.llm import decontamination
from reelkeep.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from reelkeep.llm.kernels.tiling import greedy_tiles
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def reference_greedy_string_tiling(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(p, t):
        length = 0
        for pattern_token, text_token in zip(pattern[p:], text[t:]):
            if pattern_token is None or pattern_token != text_token:
                break
            length += 1
        return -length, p, t

    while True:
        matches = (
            match_at(p, t) for p in range(len(pattern)) for t in range(len(text))
        )
        negative_length, p, t = min(matches, default=(0, 0, 0))
        if (length := -negative_length) < min_length:
            return tiles
        pattern[p : p + length] = text[t : t + length] = [None] * length
        tiles.append((p, t, length))


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_length):
    actual = greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_length
    )
    assert actual == reference_greedy_string_tiling(pattern, text, min_length)


def test_overlaps_match_all_pairs_tiling(spark):
    rng = random.Random(2)
    items = [rng.choices("abcde", k=rng.randint(2, 14)) for _ in range(25)]
    texts = [rng.choices("abcdef", k=rng.randint(0, 40)) for _ in range(40)]
    expected = [
        (doc_id, item_id, covered / len(pattern), tiles)
        for doc_id, text in enumerate(texts)
        for item_id, pattern in enumerate(items)
        if 2
        * (
            covered := sum(
                t[2] for t in reference_greedy_string_tiling(pattern, text, 3)
            )
        )
        >= len(pattern)
        for tiles in [reference_greedy_string_tiling(pattern, text, 3)]
    ]
    doc_rows, item_rows = (
        [(n, " ".join(t)) for n, t in enumerate(token_lists)]
        for token_lists in (texts, items)
    )
    actual = find_benchmark_overlaps(
        documents(spark, doc_rows), make_df(spark, ITEMS_SCHEMA, item_rows), min_tile=3
    )
    actual = [
        (*row[:3], [tuple(tile.values()) for tile in row[3]])
        for row in collect_tuples(actual)
    ]
    assert len(expected) > 20
    assert_same_rows(actual, expected)


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    item = generate_prose("item", 40)
    words = re.findall(r"\w+", item)
    chunks = [" ".join(words[start : start + 8]) for start in range(0, 40, 8)]
    rows = [
        (1, f"{generate_prose(1, 150_000)} {item}"),
        *[(2, " so then ".join(chunks[::-1]))] * 2,
        (3, " — ".join(words[:20]).upper()),
        (4, f"{generate_prose(4, 50)} {' '.join(words[:19])}"),
        *make_edge_case_rows(),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    item_rows = [(8, item), (7, item), (7, item), (None, None), (9, ""), (10, "one")]
    overlaps_df = find_benchmark_overlaps(
        docs_df, with_clashing_columns(make_df(spark, ITEMS_SCHEMA, item_rows))
    )
    contaminated = {1: (True, 2, 7, 1.0), 2: (True, 2, 7, 1.0), 3: (True, 2, 7, 0.5)}
    expected = [
        (doc_id, *contaminated.get(doc_id, (False, 0, None, None)))
        for doc_id, _ in rows
    ]
    assert_same_rows(flag_contaminated(docs_df, overlaps_df), expected)
    clean_df = drop_contaminated(docs_df, overlaps_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id"),
        [(doc_id,) for doc_id, _ in rows if doc_id not in contaminated],
    )


def test_phrase_common_to_all_items_and_documents_yields_no_candidate_pairs(
    spark, monkeypatch
):
    def make_rows(lang):
        return [
            (n, f"Which of the following is true? {generate_prose(n, 20, lang)}")
            for n in range(200)
        ]

    select_seeds = decontamination._telling_seeds
    captured_seeds = []
    monkeypatch.setattr(
        decontamination,
        "_telling_seeds",
        lambda *args: captured_seeds.append(select_seeds(*args)) or captured_seeds[-1],
    )
    docs_df = documents(spark, make_rows("aa"))
    benchmark_df = make_df(spark, ITEMS_SCHEMA, make_rows("bb"))
    assert (
        find_benchmark_overlaps(docs_df, benchmark_df).isEmpty()
        and captured_seeds[0].isEmpty()
    )


def test_empty_input_returns_no_overlaps(spark):
    rows = [(1, generate_prose(1, 20))]
    empty_benchmark_df = make_df(spark, ITEMS_SCHEMA, [])
    assert find_benchmark_overlaps(documents(spark, rows), empty_benchmark_df).isEmpty()
    assert find_benchmark_overlaps(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()
