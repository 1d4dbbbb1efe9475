"""Detect benchmark contamination, including reordered passages, using greedy string tiling.

1. A seed is a word n-gram of the minimum tile length. The benchmark's seeds are added to a
   Bloom filter of bounded size, which is the only data broadcast.
2. A single pass over the corpus reduces each document to the words in seeds that pass the filter,
   since tiles cannot occur elsewhere. False positives add candidates but never change the result.
3. The remaining seeds are joined to the benchmark's. Each item skips its most frequent seeds, as
   long as they cannot reach the threshold on their own, so boilerplate creates no candidate pairs.
4. Each item-document pair is tiled. Its coverage is the fraction of the item covered by tiles.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.kernels.arrays import (
    KarpRabin,
    span_coverage_mask,
    lengths_to_offsets,
)
from reelkeep.llm.kernels.tiling import greedy_tiles
from reelkeep.llm.kernels.words import Words
from reelkeep.llm.tasks import spark_to_arrow_schema, map_texts
from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import materialize, estimate_num_partitions

_MIN_BLOOM_WORDS = 2**15
_MAX_BLOOM_WORDS = 2**22
# The six-bit fields at these offsets of a seed's hash select the bits to set in one filter word.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)
_EXCERPT_SCHEMA = "id long, tokens array<long>, positions array<int>, seeds array<long>"
_OVERLAP_SCHEMA = """doc_id long, item_id long, coverage double,
    tiles array<struct<item_start: int, doc_start: int, length: int>>"""


def find_benchmark_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    min_tile: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return (`doc_id`, `item_id`) pairs whose `tiles` have `coverage` of at least `min_coverage`.

    Only `doc_id` and `text` are read from `documents_df`, and `item_id` and `text` from
    `benchmark_df`. Words are lowercased runs of letters and digits. A tile is a shared sequence of
    at least `min_tile` words, described by its length and its starting word index in each text.

    Texts that are null or shorter than a tile never match. Rows are processed independently:
    duplicate rows produce duplicate results, and a null id is reported as null.
    """
    if not 0 < min_coverage <= 1 or min_tile < 1:
        raise ValueError(
            "min_coverage must be a share above 0, and min_tile at least 1"
        )
    items_df = _materialize_excerpts(benchmark_df, "item_id", min_tile, None)
    seed_filter = documents_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items_df)
    )
    candidates_df = _materialize_excerpts(documents_df, "doc_id", min_tile, seed_filter)

    candidate_seeds_df = candidates_df.selectExpr(
        "key AS suspect", "explode(array_distinct(seeds)) AS seed"
    )
    selective_seeds_df = _telling_seeds(
        items_df, candidate_seeds_df, min_tile, min_coverage
    )
    pairs_df = (
        join_skewed(candidate_seeds_df, selective_seeds_df, "seed")
        .select("suspect", "item")
        .distinct()
    )
    candidates_df = candidates_df.selectExpr(
        "key AS suspect", "id AS doc_id", "tokens", "positions"
    )
    items_df = items_df.selectExpr(
        "key AS item", "id AS item_id", "tokens AS item_tokens"
    )
    pairs_df = join_skewed(
        join_skewed(pairs_df, candidates_df, "suspect"), items_df, "item"
    )
    tile_partition = partial(
        _tile_pairs, min_tile=min_tile, columns=spark_to_arrow_schema(_OVERLAP_SCHEMA)
    )
    repartitioned_df = pairs_df.repartition(
        estimate_num_partitions(candidates_df), "suspect", "item"
    )
    return repartitioned_df.mapInArrow(tile_partition, _OVERLAP_SCHEMA).filter(
        F.col("coverage") >= min_coverage
    )


def flag_contaminated(documents_df: DataFrame, overlaps_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the matched item count (`n_items`).

    `item_id` and `coverage` refer to the item with the highest coverage, with ties broken by lowest
    id. Rows sharing a `doc_id`, including null, get the same result.
    """
    top_item_id = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id"))
    per_item_df = overlaps_df.groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage")
    )
    per_doc_df = per_item_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        top_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    doc_ids_df = documents_df.select(F.col("doc_id").cast("long"))
    return join_skewed(
        doc_ids_df, per_doc_df, "doc_id", "left", match_nulls=True
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "coverage",
    )


def drop_contaminated(documents_df: DataFrame, overlaps_df: DataFrame) -> DataFrame:
    """Drop documents with an overlap using a null-safe anti join on `doc_id`, keeping all columns.

    The contaminated ids are materialized first so that Spark can broadcast them if they are small
    enough, which avoids shuffling the text.
    """
    contaminated_df = materialize(
        overlaps_df.select("doc_id").distinct(), "contaminated"
    )
    return documents_df.join(
        contaminated_df,
        documents_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def _materialize_excerpts(
    rows: DataFrame, id_column: str, length: int, seed_filter: Broadcast | None
) -> DataFrame:
    """Materialize each text's seeds that pass the filter, their words, and a surrogate `key`."""
    extract_excerpts = partial(
        _extract_excerpts, length=length, seed_filter=seed_filter
    )
    texts_df = rows.select(F.col(id_column).cast("long").alias("id"), "text")
    excerpts_df = map_texts(texts_df, extract_excerpts, _EXCERPT_SCHEMA)
    return materialize(
        excerpts_df.withColumn("key", F.monotonically_increasing_id()), "excerpts"
    )


def _extract_excerpts(
    batch: pa.RecordBatch, length: int, seed_filter: Broadcast | None
) -> list[pa.Array]:
    words = Words.of_letters(batch["text"], digits=True)
    tokens, row_indices = words.hashes(), words.owners
    seeds = KarpRabin(tokens).windows(length)
    seed_mask = row_indices[: len(seeds)] == row_indices[length - 1 :]
    if seed_filter:
        seed_mask &= _might_contain(seed_filter.value, seeds)
    starts = np.flatnonzero(seed_mask)
    token_indices = np.flatnonzero(span_coverage_mask(starts, length, len(words)))

    def group_by_row(values: np.ndarray, indices: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(
            np.bincount(row_indices[indices], minlength=len(batch))
        )
        return pa.ListArray.from_arrays(offsets, values)

    columns = [
        batch["id"],
        group_by_row(tokens[token_indices].view(np.int64), token_indices),
        group_by_row(
            (token_indices - words.offsets[row_indices[token_indices]]).astype(
                np.int32
            ),
            token_indices,
        ),
        group_by_row(seeds[starts].view(np.int64), starts),
    ]
    return [column.take(np.unique(row_indices[starts])) for column in columns]


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the items' seeds, capped at 32 MiB.

    Bits are aggregated on the executors, so only the filter's 64-bit words reach the driver.
    """
    seeds_df = items.select(F.explode("seeds").alias("seed"))
    size = min(
        max(2 ** seeds_df.count().bit_length(), _MIN_BLOOM_WORDS), _MAX_BLOOM_WORDS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_words = (
        seeds_df.groupBy(F.expr(f"seed & {size - 1}"))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    filter_words = np.zeros(size, np.int64)
    filter_words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return filter_words.view(np.uint64)


def _might_contain(seed_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    filter_words = seed_filter[seeds.view(np.int64) & (len(seed_filter) - 1)]
    bits = [
        filter_words >> (seeds >> np.uint64(shift) & np.uint64(63))
        for shift in _BLOOM_HASH_SHIFTS
    ]
    return np.bitwise_and.reduce(bits) & np.uint64(1) == 1


def _telling_seeds(
    items: DataFrame, suspect_seeds: DataFrame, length: int, min_coverage: float
) -> DataFrame:
    """Return the (`item`, `seed`) rows left after pruning each item's most frequent seeds.

    A document must contain at least one of an item's remaining seeds to reach `min_coverage`.
    """
    frequencies_df = suspect_seeds.groupBy("seed").agg(F.count("*").alias("documents"))
    seeds_by_frequency = F.sort_array(
        F.collect_list(F.struct("documents", "at", "seed")), asc=False
    )
    seeds_df = items.selectExpr(
        "key AS item", "size(tokens) AS words", "posexplode(seeds) AS (at, seed)"
    )
    matched_df = join_skewed(seeds_df, frequencies_df, "seed")
    ranked_df = matched_df.groupBy("item", "words").agg(
        seeds_by_frequency.alias("seeds")
    )
    num_skippable = _count_skippable_seeds(
        F.col("seeds.at"), F.col("words"), length, min_coverage
    )
    selective_seeds = F.slice("seeds.seed", num_skippable + 1, F.size("seeds"))
    return ranked_df.select(
        "item", F.explode(F.array_distinct(selective_seeds)).alias("seed")
    )


def _count_skippable_seeds(
    starts: Column, words: Column, length: int, min_coverage: float
) -> Column:
    """Count an item's leading seeds whose combined coverage stays below `min_coverage`."""

    def count_skippable(all_starts: pa.Array, word_counts: pa.Array) -> pa.Array:
        counts = []
        for starts, num_words in zip(all_starts, word_counts.to_pylist()):
            covered, num_skippable = set(), 0
            for start in starts.as_py():
                covered.update(range(start, start + length))
                if len(covered) / num_words >= min_coverage:
                    break
                num_skippable += 1
            counts.append(num_skippable)
        return pa.array(counts, pa.int32())

    return F.arrow_udf(count_skippable, "int")(starts, words)


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], min_tile: int, columns: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, all_tiles = [], []
        for row in zip(batch["item_tokens"], batch["tokens"], batch["positions"]):
            item_tokens, doc_tokens, positions = (
                field.values.to_numpy() for field in row
            )
            # Mark each filtered-out span with a sentinel token that no word hashes to.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            tiles = greedy_tiles(item_tokens, np.insert(doc_tokens, gaps, 0), min_tile)
            positions = np.insert(positions, gaps, -1)
            coverages.append(sum(tile.length for tile in tiles) / len(item_tokens))
            all_tiles.append(
                [
                    (item_start, positions[excerpt_start], length)
                    for item_start, excerpt_start, length in tiles
                ]
            )
        yield pa.record_batch(
            [batch["doc_id"], batch["item_id"], coverages, all_tiles], columns
        )
