"""Synthetic test corpora: artificial languages, corrupted text and edge-case rows."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ri to mu sen ha no ki".split(),
    "bb": "sch ber ung ein ach lich ver te".split(),
    "cc": "é ou eau lle ment que oi ç".split(),
    "dd": "да ро ми ст ов не ка ль".split(),
}

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = (
    """score held_out fingerprint component component_id content row key id host path
    rule verdict start length offset sequence_id ids words place statistics blocks shard found
    position branch ancestor message lot group value count vector cells""".split()
)


def generate_prose(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language, deterministically for the given arguments."""
    rng = random.Random(f"{seed} {lang}")
    sentences = []
    while num_words > 0:
        length = min(rng.randint(5, 14), num_words)
        words = (
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def generate_corrupted_text(seed: int, num_words: int) -> str:
    """Generate text corrupted with all caps, extra symbols or repeated words."""
    words = generate_prose(seed, num_words).split()
    variants = (
        [f"{w.upper()}!!" for w in words],
        [f"{w}$$" for w in words],
        sorted(words[:3] * num_words),
    )
    return " ".join(variants[seed % 3])


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "12 34 !! 56",
    "\x00 nul \x1c and\xa0no-break\u2003space İß 😀 e\u0301 漢字かな",
    "x" * 5000,
    generate_prose("very long", 200_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of documents. Rows may omit trailing columns."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {n: F.lit("extra") for n in CLASHING_NAMES if n not in df.columns}
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return (ID, text) rows for the edge-case texts, plus a duplicate row and a null-ID row."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[4], (None, "A text that has no id at all")]
