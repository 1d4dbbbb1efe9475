"""Digests of formatted conversations, read back from their text, to check them by."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.chat_template import parse_turns, with_learned_texts
from reelkeep.llm.tasks import arrow_schema

_ROWS_PER_BATCH = 4096
_DIGESTS = """conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long"""


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Per `conv_id`, the number and SHA-256 of its turns, and the same of its learned text.

    `parts` comes from `format_conversations`. A SHA-256 cannot be put together from pieces, so the
    parts of a spread conversation stream through one task, a batch at a time.
    """
    read = with_learned_texts(parts).withColumn("turns", parse_turns(F.col("text")))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    read = read.select(
        F.col("conv_id").cast("long"),
        "part",
        "is_spread",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("lines"),
        F.array_join("learned_texts", "").alias("learned"),
        F.length("text").alias("formatted_chars"),
    )
    spread = (
        read.filter("is_spread")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    columns = arrow_schema(_DIGESTS)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (key, *_digest(same)) for key, same in groupby(rows, itemgetter("conv_id"))
        )
        while some := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*some)), columns)

    return read.filter("NOT is_spread").union(spread).mapInArrow(digest, _DIGESTS)


def _digest(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns, learned = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns.update(part["lines"])
        learned.update(part["learned"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["learned"])
        formatted_chars += part["formatted_chars"]
    return n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars
