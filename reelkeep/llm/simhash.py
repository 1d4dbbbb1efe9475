"""Find near-duplicate documents with SimHash (Charikar 2002) and a Gray-order hierarchical index.

Two fingerprints within Hamming distance d match in at least one of d + 1 bit blocks. Each distinct
fingerprint is therefore rotated once per block to make that block the prefix. Spark sorts these
codes by Gray rank, so codes sharing a prefix (a cell) are contiguous. The sorted codes are split
into shards of bounded size, regardless of cell size. Shards are the top-level index nodes: Spark
pairs shards that share a cell and prunes the pairs using each shard's common bits. Tasks then
build the lower-level nodes and continue pruning. The search is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelkeep.llm.kernels.arrays import lengths_to_span_ids, span_positions
from reelkeep.llm.kernels.forest import UnionFind
from reelkeep.llm.kernels.gray_index import GrayIndex
from reelkeep.llm.kernels.words import Words
from reelkeep.llm.tasks import spark_to_arrow_schema, apply_text_udf, prepare_session
from reelkeep.operators.components import connected_components
from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import materialize, estimate_num_partitions

_HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_SHARD_SCHEMA = "turn int, shard long, border_cells array<long>, mask long, pattern long, codes array<long>"


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is
    set in the XXH64 hashes (seed 42) of more than half the shingles, counting duplicates. Text with
    fewer than `shingle_words` words forms a single shingle. Null or blank text returns 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def cluster_by_simhash(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 2**17
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum ID).

    Only `doc_id` and `text` are read from `documents`. Two documents are linked if their
    fingerprints are within Hamming distance `max_distance`, so all texts without words share a
    cluster. Duplicate rows each produce an output row. A row with a null ID can still connect
    other rows, but never supplies the `component_id`.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", fingerprint), "fingerprints")
    deduped = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    deduped = materialize(deduped, "distinct-fingerprints")

    edges = find_spanning_edges(deduped.select("fingerprint"), max_distance, shard_size)
    clusters = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    members = clusters.join(deduped, "fingerprint")
    min_ids = members.groupBy("component").agg(F.min("least_id").alias("least_id"))
    relabelled = join_skewed(clusters, min_ids, "component").drop("component")
    component_ids = (
        deduped.union(relabelled).groupBy("fingerprint").agg(F.min("least_id"))
    )
    return join_skewed(
        fingerprints, component_ids.toDF("fingerprint", "component_id"), "fingerprint"
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each cluster, preserving all columns.

    If multiple rows share that ID, only one is kept. Rows with a null ID are dropped.
    """
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_docs = documents.join(
        materialize(canonical_ids, "keepers"), "doc_id", "left_semi"
    )
    return canonical_docs.dropDuplicates(["doc_id"]).select(documents["*"])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) spanning each connected component of similar distinct fingerprints.

    Each task emits a spanning forest of its matches, so a dense cluster of near-duplicates yields
    no more edges than it has members.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    prepare_session(fingerprints.sparkSession)
    block_bits = 64 // (max_distance + 1)
    rotation = F.explode(
        F.lit([block * block_bits for block in range(max_distance + 1)])
    )
    rotate_expr = "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS code"
    codes = fingerprints.withColumn("turn", rotation).selectExpr("turn", rotate_expr)
    num_partitions = (max_distance + 1) * estimate_num_partitions(fingerprints)
    sorted_codes = _with_gray_rank(codes).repartitionByRange(
        num_partitions, "turn", "rank"
    )
    sorted_codes = sorted_codes.sortWithinPartitions("turn", "rank").drop("rank")
    arrow_schema = spark_to_arrow_schema(_SHARD_SCHEMA)
    split = partial(
        _split_into_shards, size=shard_size, block_bits=block_bits, columns=arrow_schema
    )
    shards = materialize(sorted_codes.mapInArrow(split, _SHARD_SCHEMA), "gray-shards")

    intra_shard = shards.select(
        "turn", "codes", F.array().cast("array<long>").alias("other_codes")
    )
    candidates = intra_shard.union(_pair_neighbouring_shards(shards, max_distance))
    search = partial(_search_shards, max_distance=max_distance, block_bits=block_bits)
    return candidates.mapInArrow(search, "a long, b long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.between_spaces(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_ids = lengths_to_span_ids(shingle_counts)
    starts = span_positions(words.offsets[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_words, words.offsets[1:][text_ids])
    spans = map(slice, words.starts[starts].tolist(), (words.starts[ends] - 1).tolist())
    hashes = map(
        xxh64_intdigest,
        map(words.data.tobytes().__getitem__, spans),
        repeat(_HASH_SEED),
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(256 * text_ids + byte, minlength=256 * len(texts))
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    bits = 2 * bit_counts > shingle_counts[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add each code's `rank` in the reflected Gray sequence, offset to sort as a signed long."""
    rank = F.col("rank")
    ranked = codes.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
    return ranked.withColumn("rank", rank.bitwiseXOR(F.lit(-(2**63))))


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], size: int, block_bits: int, columns: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard of sorted codes, keyed by its first code, with its common bits."""
    for rotation, codes in _runs(batches, size):
        pattern = np.bitwise_and.reduce(codes)
        mask = ~(np.bitwise_or.reduce(codes) ^ pattern)
        border_cells = np.unique(codes[[0, -1]] >> (64 - block_bits))
        row = rotation, codes[0], border_cells, mask, pattern, codes
        yield pa.record_batch([[value] for value in row], columns)


def _runs(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, np.ndarray]]:
    buffer_rotation, buffer = 0, np.empty(0, np.int64)
    for batch in batches:
        rotations = batch["turn"].to_numpy()
        codes = batch["code"].to_numpy()
        for rotation in np.unique(rotations):
            if rotation != buffer_rotation and len(buffer):
                yield buffer_rotation, buffer
                buffer = buffer[:0]
            buffer_rotation = rotation
            buffer = np.concatenate([buffer, codes[rotations == rotation]])
            while len(buffer) >= size:
                yield rotation, buffer[:size]
                buffer = buffer[size:]
    if len(buffer):
        yield buffer_rotation, buffer


def _pair_neighbouring_shards(shards: DataFrame, max_distance: int) -> DataFrame:
    """Pair the codes of shards that share a cell, pruning by Hamming distance of common bits."""
    nodes = shards.selectExpr(
        "turn", "explode(border_cells) AS cell", "shard", "mask", "pattern"
    )
    other_nodes = nodes.toDF("turn", "cell", "other", "other_mask", "other_pattern")
    min_distance = F.expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    pairs = join_skewed(nodes, other_nodes, ["turn", "cell"])
    pairs = pairs.filter(
        (F.col("shard") < F.col("other")) & (min_distance <= max_distance)
    )
    shard_codes = shards.select("turn", "shard", "codes")
    pairs = join_skewed(pairs, shard_codes, ["turn", "shard"])
    pairs = join_skewed(
        pairs, shard_codes.toDF("turn", "other", "other_codes"), ["turn", "other"]
    )
    return pairs.select("turn", "codes", "other_codes")


def _search_shards(
    batches: Iterable[pa.RecordBatch], max_distance: int, block_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *sides in zip(
            batch["turn"].to_pylist(), batch["codes"], batch["other_codes"]
        ):
            left_codes, right_codes = (
                side.values.to_numpy().view(np.uint64) for side in sides
            )
            endpoints = _link_codes(left_codes, right_codes, max_distance, block_bits)
            unrotated = [
                codes >> np.uint64(rotation) | codes << np.uint64(-rotation % 64)
                for codes in endpoints
            ]
            yield pa.record_batch(
                [codes.view(np.int64) for codes in unrotated], ["a", "b"]
            )


def _link_codes(
    left_codes: np.ndarray, right_codes: np.ndarray, max_distance: int, block_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the matches in each cell, across two shards or within one."""
    codes = np.concatenate([left_codes, right_codes])
    cells = codes >> np.uint64(64 - block_bits)
    is_cell_start = cells != np.roll(cells, 1)
    is_cell_start[[0, len(left_codes) % len(codes)]] = True
    starts = np.flatnonzero(is_cell_start)
    left = right = np.arange(len(starts))
    if len(right_codes):
        left_cells, right_cells = np.split(
            cells[starts], [np.searchsorted(starts, len(left_codes))]
        )
        _, left, right = np.intersect1d(left_cells, right_cells, return_indices=True)
        right = right + len(left_cells)

    union_find = UnionFind(len(codes))
    for pairs in GrayIndex.build(codes, starts).close_pairs(left, right, max_distance):
        union_find.link(*pairs)
    non_roots = np.flatnonzero(union_find.roots != np.arange(len(codes)))
    return codes[non_roots], codes[union_find.roots[non_roots]]
