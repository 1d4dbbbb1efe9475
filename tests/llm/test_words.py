"""Test the array kernels against plain Python implementations on arbitrary text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkeep.llm.kernels.arrays import KarpRabin
from reelkeep.llm.kernels.forest import UnionFind
from reelkeep.llm.kernels.words import Words
from reelkeep.llm.tasks import slices
from tests import brute_force

TEXTS = st.lists(st.none() | st.text("ab É😀\t\n\x0b\x00\xa0", max_size=12), max_size=6)


def to_word_lists(words):
    vocabulary, codes = words.encode()
    tokens = vocabulary.take(codes).to_pylist()
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizes_on_ascii_whitespace(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert to_word_lists(Words.between_spaces(sliced)) == expected


def test_letter_tokenizer_ignores_case_and_punctuation_and_splits_unspaced_scripts():
    texts = pa.array(["Été—«C’est» 2b!", "漢字 ok", None])
    assert to_word_lists(Words.of_letters(texts)) == [
        ["été", "c", "est", "b"],
        ["漢", "字", "ok"],
        [],
    ]
    assert to_word_lists(Words.of_letters(texts, digits=True))[0][-1] == "2b"


def test_rolling_hash_is_position_independent():
    hashes = KarpRabin(np.array([1, 2, 3, 1, 2, 3, 2, 1])).windows(2).tolist()
    assert [hashes.index(value) for value in hashes] == [0, 1, 2, 0, 1, 5, 6]
    assert len(KarpRabin(np.array([1])).windows(5)) == 0


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(31)
    for batch in np.array_split(np.array(edges), 2):
        union_find.link(*batch.T)
    components = brute_force.components(edges)
    assert union_find.roots.tolist() == [
        min(components.get(node, [node])) for node in range(31)
    ]


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 4, None, "b" * 50, "c" * 4, "d" * 11])
    assert [*slices(texts, 10)] == [slice(0, 2), slice(2, 4), slice(4, 5)]
