"""Near-duplicate set detection with MinHash LSH (Broder 1997; Indyk and Motwani 1998)."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.candidates import candidate_pairs
from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import materialize, estimate_num_partitions

_MIN_HASHES_PER_BAND = 4

# Assumed Jaccard similarity of two unrelated sets.
_BASELINE_SIMILARITY = 0.1


def find_similar_pairs(
    sets: DataFrame,
    threshold: float,
    within: Sequence[str] = (),
    false_negative_rate: float = 0.002,
) -> DataFrame:
    """Return the id pairs (`left` < `right`) of sets with a `similarity` of at least `threshold`.

    `sets` has a unique `id`, an array of `items`, and the non-null `within` columns that serve as
    blocking keys. The similarity is the exact Jaccard index. Identical sets are deduplicated
    first, so they are always matched and a heavily duplicated set is searched only once. Any other
    pair is missed with a probability of at most `false_negative_rate`.
    """
    items = F.sort_array(F.array_distinct("items"))
    members = sets.select("id", *within, items.alias("items")).filter(
        F.size("items") > 0
    )
    digest = F.unhex(F.md5(F.to_json(F.struct(*within, "items"))))
    members = materialize(members.withColumn("_set", digest), "sets")
    distinct_sets = members.select("_set", *within, "items").distinct()

    max_group_size = members.groupBy(*within).count().agg(F.max("count")).first()[0]
    keys = _band_keys(
        within, *choose_band_layout(max_group_size or 1, threshold, false_negative_rate)
    )
    repartitioned = distinct_sets.repartition(estimate_num_partitions(members), "_set")
    bands = materialize(
        repartitioned.select("_set", F.explode_outer(keys).alias("_band")), "bands"
    )
    candidates = candidate_pairs(bands, ["_band"], "_set").distinct()
    similar_pairs = _score_candidates(candidates, distinct_sets, within).filter(
        F.col("similarity") >= threshold
    )
    return _expand_similar_set_pairs(similar_pairs, members, within).union(
        _pair_duplicate_sets(members, within)
    )


def choose_band_layout(
    num_sets: int, threshold: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and hashes per band for a search over `num_sets` sets.

    Hashes per band grow logarithmically with `num_sets`, so a set collides with about one
    unrelated set per band at any scale. The number of bands is derived from `false_negative_rate`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashes_per_band = max(
        math.ceil(math.log(num_sets, 1 / _BASELINE_SIMILARITY)), _MIN_HASHES_PER_BAND
    )
    band_miss_prob = 1 - threshold**hashes_per_band
    return (
        math.ceil(math.log(false_negative_rate, band_miss_prob))
        if band_miss_prob
        else 1
    ), hashes_per_band


def _band_keys(within: Sequence[str], num_bands: int, hashes_per_band: int) -> Column:
    """Return one key per band, shared by non-empty sets whose MinHashes in that band all match."""
    # Multiplying by an odd number permutes the 64-bit integers.
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, hashes_per_band), dtype=np.uint64
        )
        | 1
    )

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(sets: pa.Array) -> pa.Array:
        items = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = [
            sum(np.minimum.reduceat(items * m, starts) for m in band)
            for band in multipliers
        ]
        flat_keys = np.column_stack(keys).view(np.int64).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, flat_keys.size + 1, num_bands), flat_keys
        )

    return compute_band_keys(
        F.transform("items", lambda item: F.xxhash64(*within, item))
    )


def _score_candidates(
    candidates: DataFrame, distinct_sets: DataFrame, within: Sequence[str]
) -> DataFrame:
    pairs = join_skewed(candidates, distinct_sets.toDF("left", *within, "_a"), "left")
    pairs = join_skewed(
        pairs, distinct_sets.toDF("right", *within, "_b"), ["right", *within]
    )
    intersection_size = F.size(F.array_intersect("_a", "_b"))
    similarity = intersection_size / (F.size("_a") + F.size("_b") - intersection_size)
    return pairs.select("left", "right", *within, similarity.alias("similarity"))


def _expand_similar_set_pairs(
    similar_pairs: DataFrame, members: DataFrame, within: Sequence[str]
) -> DataFrame:
    ids = members.select("_set", "id")
    id_pairs = join_skewed(similar_pairs, ids.toDF("left", "_a"), "left")
    id_pairs = join_skewed(id_pairs, ids.toDF("right", "_b"), "right")
    ordered_pairs = id_pairs.withColumns(
        {"left": F.least("_a", "_b"), "right": F.greatest("_a", "_b")}
    )
    return ordered_pairs.select("left", "right", *within, "similarity")


def _pair_duplicate_sets(members: DataFrame, within: Sequence[str]) -> DataFrame:
    members_by_set = members.select("_set", F.struct("id", *within).alias("member"))
    return candidate_pairs(members_by_set, ["_set"], "member").select(
        "left.id", "right.id", *(f"left.{column}" for column in within), F.lit(1.0)
    )
