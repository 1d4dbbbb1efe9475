"""Test sequence packing against naive first-fit decreasing, and check that token IDs round-trip."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkeep.llm.kernels.encoders import TextEncoder, WordEncoder, create_encoder
from reelkeep.llm.kernels.first_fit import first_fit_decreasing
from reelkeep.llm.packing import (
    pack,
    estimate_packing_groups,
    build_sequences,
    tokenize_into_pieces,
)
from reelkeep.llm.queries import PACKING_TOKENIZER, pack_documents, packed_pieces
from reelkeep.llm.tables import Corpus
from reelkeep.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

FRAGMENTS = [
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    *"aB'1.,ΣİJ\u0301\u030c😀 \t\n\x0b\x1c\xa0\x00",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads = [0] * len(sizes)
    expected = [None] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda n: -sizes[n]):
        bin_id = next(n for n, load in enumerate(bin_loads) if load + sizes[item] <= 20)
        expected[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += sizes[item]
    assert [*zip(*first_fit_decreasing(np.array(sizes, np.int64), 20))] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TEXTS, max_size=4), max_size=4))
def test_word_caching_and_eviction_preserve_token_ids(tokenizer, batches):
    word_encoder = WordEncoder(tokenizer, memory_bytes=100)
    text_encoder = TextEncoder(tokenizer)
    for texts in (pa.array(batch, pa.string()) for batch in batches):
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )


def test_whitespace_preserving_tokenizer_uses_text_encoder():
    for name, encoder_cls in [
        (PACKING_TOKENIZER, WordEncoder),
        ("byte_bpe_50k.json", TextEncoder),
    ]:
        assert (
            type(create_encoder(resolve_tokenizer_path(name).read_text("utf-8")))
            is encoder_cls
        )


def test_token_ids_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [*make_edge_case_rows(), *((n, generate_prose(n, n)) for n in range(120))]
    docs_df = with_clashing_columns(documents(spark, rows))
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), max_length=100, end_id=1
    )
    num_groups = estimate_packing_groups(docs_df, max_length=100, group_size=2000)
    sequences_df = build_sequences(
        pack(pieces_df, max_length=100, groups=num_groups), max_length=100, pad_id=70000
    )

    actual = []
    for _, length, data, pieces in collect_tuples(sequences_df):
        token_ids = np.frombuffer(data, "<u4").tolist()
        assert token_ids[length:] == (
            [] if length.bit_count() == 1 else [70000] * (100 - length)
        )
        actual += [
            (p["doc_id"], p["start"], token_ids[p["offset"] :][: p["length"]])
            for p in pieces
        ]
    expected = [
        (doc_id, start, token_ids[start : start + 100])
        for doc_id, token_ids in (
            (doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows
        )
        for start in range(0, len(token_ids), 100)
    ]
    assert num_groups > 3
    assert_same_rows(actual, expected)


def test_pack_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    rows = [(n // 2, 0, n % 7 or None) for n in range(300)]
    pieces_df = make_df(spark, "doc_id long, start long, length long", rows)
    first_df, second_df = (
        pack(with_clashing_columns(pieces_df).repartition(n), max_length=8, groups=3)
        for n in (1, 5)
    )
    assert (
        first_df.columns[-2:] == ["sequence_id", "offset"]
        and first_df.first()["group"] == "extra"
    )
    assert_same_rows(first_df, collect_tuples(second_df))


def test_packs_sample_documents_without_gaps(spark, sample_dir, tokenizer):
    rows = collect_tuples(Corpus(spark, sample_dir).documents.select("doc_id", "text"))
    token_ids = {
        doc_id: np.array(reference_token_ids(tokenizer, text), "<u4")
        for doc_id, text in rows
    }
    sequence_lengths = defaultdict(int)
    manifest = collect_tuples(packed_pieces(spark, sample_dir).orderBy("offset"))
    for doc_id, start, length, checksum, num_tokens, sequence_id, offset in manifest:
        assert (checksum, num_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sum(map(len, token_ids.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_empty_input_returns_no_pieces(spark):
    assert collect_tuples(pack_documents(documents(spark, []))) == []
