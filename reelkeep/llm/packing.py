"""Tokenise documents and pack them into training sequences using first-fit decreasing.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
groups of bounded size, and each group is packed independently. A random group has the same length
distribution as the corpus, so this wastes little more space than packing globally would.
"""

import math
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_span_ids,
    span_positions,
)
from reelkeep.llm.kernels.encoders import create_encoder
from reelkeep.llm.kernels.first_fit import first_fit_decreasing
from reelkeep.llm.tasks import MAX_BATCH_BYTES, Columns, map_groups, map_texts
from reelkeep.schemas import LONG, schema

_ID_BYTES = 4
_MAX_TASKS = 200_000


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: Path | str, *, max_length: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split into `max_length` pieces plus a remainder.

    `documents` has `doc_id` and `text`; other columns are not read. Returns `doc_id`, `start`,
    `length`, `ids` (little-endian uint32 values, as bytes) and `doc_tokens`. A null or empty text
    yields only `end_id`. Every row is treated as a document, including duplicates and rows with a
    null id.
    """
    encoder = create_encoder(Path(tokenizer_path).read_text("utf-8"))
    # Python workers reuse broadcasts across tasks, which preserves the encoder's word cache.
    encoder = documents.sparkSession.sparkContext.broadcast(encoder)
    split_batch = partial(
        _split_into_pieces, encoder=encoder, max_length=max_length, end_id=end_id
    )
    output_schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    texts_df = documents.select(F.col("doc_id").cast(LONG), "text")
    return map_texts(texts_df, split_batch, output_schema, MAX_BATCH_BYTES)


def estimate_packing_groups(
    documents: DataFrame, *, max_length: int, group_size: int = 4096
) -> int:
    """Estimate the number of groups needed to limit each to about `group_size` pieces.

    Each token covers at least one byte, which bounds the piece count without tokenising.
    """
    max_pieces = F.sum(1 + F.nvl(F.octet_length("text"), F.lit(0)) / max_length)
    return max(math.ceil((documents.agg(max_pieces).first()[0] or 0) / group_size), 1)


def pack(
    pieces_df: DataFrame, *, max_length: int, groups: int, seed: int = 0
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    `pieces_df` has `doc_id`, `start`, and a `length` of at most `max_length` (null counts as 0).
    Other columns, such as `ids`, pass through; an existing `sequence_id` or `offset` is replaced.
    The result depends on the row values and `seed`, but not on row order or partitioning.
    Duplicate texts are therefore distributed across groups by their `doc_id`.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    row_hash = F.xxhash64(F.lit(seed), F.struct("*"))
    keyed_df = pieces_df.select(F.struct("*").alias("piece"), row_hash.alias("lot"))
    keyed_df = keyed_df.withColumn("group", F.pmod("lot", F.lit(groups)))
    pack_group = partial(_pack_group, max_length=max_length, groups=groups)
    output_schema = schema(*pieces_df.schema, sequence_id=LONG, offset=LONG)
    parallelism = pieces_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(max(groups, parallelism), _MAX_TASKS)
    return map_groups(keyed_df, ["group"], pack_group, output_schema, num_partitions)


def build_sequences(packed_df: DataFrame, *, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id`, with its `length`, its `ids` as bytes, and its `pieces`.

    The ids are padded to `max_length`, unless `length` is a power of two. `pieces` lists each
    piece's `offset`, `doc_id`, `start` and `length`, which can be used to build attention masks.
    """
    parts = F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.sort_array(parts).alias("parts")
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        max_length - F.col("length")
    )
    pad_hex = F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, pad_length.cast("int")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.concat(ids, padding).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: Broadcast, max_length: int, end_id: int
) -> Columns:
    ids, doc_lengths = encoder.value.encode(batch["text"])
    ids = np.insert(ids, np.cumsum(doc_lengths), end_id).astype("<u4", copy=False)
    doc_lengths = doc_lengths + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = lengths_to_span_ids(piece_counts)
    starts = max_length * span_positions(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    buffers = [
        None,
        pa.py_buffer(_ID_BYTES * lengths_to_offsets(lengths)),
        pa.py_buffer(ids),
    ]
    binary_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return [
        batch["doc_id"].take(doc_indices),
        starts,
        lengths,
        binary_ids,
        doc_lengths[doc_indices],
    ]


def _pack_group(group: pa.Table, max_length: int, groups: int) -> Columns:
    pieces = group.sort_by("lot")["piece"].combine_chunks()
    lengths = pieces.field("length").fill_null(0).to_numpy()
    bins, offsets = first_fit_decreasing(lengths, max_length)
    return [*pieces.flatten(), bins * groups + group["group"][0].as_py(), offsets]
