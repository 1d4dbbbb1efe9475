"""Exact nearest neighbours by Jaccard similarity for sets that overlap only within a bit mask.

A few cheap candidates give a lower bound on the similarity of a set's k-th nearest neighbour. Any
closer neighbour is then within some Hamming distance r, so it matches exactly on two blocks when
the bits are split into r + 2 blocks (Manku, Jain and Das Sarma 2007). It also shares one of the
set's rarest bits (prefix filtering). Each set probes whichever signature type yields fewer
candidates, and pairs are verified within that join.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.joins import join_skewed
from reelkeep.operators.ranking import RANK, top_n_per_group
from reelkeep.workspace import materialize, estimate_num_partitions

MASK_BITS = 64
PARTNER_COLUMNS = ["id", "partner", "shared", "similarity"]

_MASK_GROUP_KEYS = ["mask", "size"]
_SIGNATURE_KEYS = ["part", "value"]
_RADII = range(7)
_RADII_FOR_BOUNDS = range(5)
_TILE_SIZE = 1000
_EPSILON = 1e-9


def find_nearest_masks(
    sets: DataFrame, bits: int, min_shared: int, best: int
) -> DataFrame:
    """Return (`id`, `partner`, `shared`, `similarity`) rows including each set's `best` matches.

    `sets` has `id`, `mask` and `size`, which may count elements outside the mask. Only the mask's
    `bits` count as shared, and lower bits should be rarer. Ties go to the lower partner id.
    """
    sets = sets.filter(F.bit_count("mask") >= min_shared)
    # Keep one extra neighbour throughout, since every set matches itself.
    places = best + 1
    targets = top_n_per_group(sets, ["mask"], ["size", "id"], places)
    targets = targets.selectExpr(
        "id AS partner", "mask AS partner_mask", "size AS partner_size"
    )
    targets = materialize(targets, "mask-targets")
    mask_groups = sets.select(*_MASK_GROUP_KEYS).distinct()
    mask_groups = materialize(
        _with_bounds(mask_groups, targets, bits, min_shared, places), "mask-bounds"
    )

    scored = _score_pairs(
        proposed_pairs(mask_groups, targets, bits, min_shared),
        min_shared,
        F.col("bound"),
    )
    nearest = top_n_per_group(
        scored, _MASK_GROUP_KEYS, [F.desc("similarity"), "partner"], places
    )
    return (
        join_skewed(sets, nearest, _MASK_GROUP_KEYS)
        .filter("id != partner")
        .select(*PARTNER_COLUMNS)
    )


def proposed_pairs(
    kinds: DataFrame, targets: DataFrame, bits: int, min_shared: int
) -> DataFrame:
    """Pair each (`mask`, `size`) group with every target whose similarity may reach its `bound`."""
    all_parts = F.concat(_parts(bits, *_RADII), _single_bits("partner_mask", bits))
    index = _explode_signatures(targets, "partner_mask", F.array_distinct(all_parts))
    signature_counts = materialize(
        index.groupBy(*_SIGNATURE_KEYS).count(), "mask-signatures"
    )

    popcount = F.bit_count("mask")
    size = F.col("size")
    bound = F.col("bound")
    min_overlap = F.greatest(F.ceil(bound * size - _EPSILON), F.lit(min_shared))
    prefix_masks = F.slice(
        _single_bits("mask", bits), 1, (popcount - min_overlap + 1).cast("int")
    )
    radius = F.floor(F.try_divide(popcount, bound) - size + _EPSILON)
    block_masks = F.coalesce(
        *(
            F.when(radius <= max_radius, _parts(bits, max_radius))
            for max_radius in _RADII
        )
    )
    options = kinds.withColumn("parts", F.explode(F.array(prefix_masks, block_masks)))
    cheapest = (
        join_skewed(
            _explode_signatures(options, "mask", F.col("parts")),
            signature_counts,
            _SIGNATURE_KEYS,
        )
        .groupBy(*kinds.columns, "parts")
        .agg(F.sum("count").alias("cost"))
        .groupBy(*kinds.columns)
        .agg(F.min(F.struct("cost", "parts"))["parts"].alias("parts"))
    )

    probes = _explode_signatures(cheapest, "mask", F.col("parts")).drop("parts")
    num_tiles = F.ceil(F.col("count") / _TILE_SIZE)
    tile_keys = [*_SIGNATURE_KEYS, "tile"]
    probes, index = (
        join_skewed(rows, signature_counts, _SIGNATURE_KEYS)
        .select(*rows.columns, tile_id.alias("tile"))
        .repartition(estimate_num_partitions(targets), *tile_keys)
        for rows, tile_id in [
            (probes, F.explode(F.sequence(F.lit(0), num_tiles - 1))),
            (index, F.pmod(F.hash("partner"), num_tiles)),
        ]
    )
    return probes.join(index, tile_keys)


def _with_bounds(
    kinds: DataFrame, targets: DataFrame, bits: int, min_shared: int, places: int
) -> DataFrame:
    """Add a similarity `bound` that at least `places` targets are known to reach, or else 0."""
    parts = _parts(bits, *_RADII_FOR_BOUNDS)
    hash_order = [F.hash("partner", "part"), "partner"]
    sample = top_n_per_group(
        _explode_signatures(targets, "partner_mask", parts),
        _SIGNATURE_KEYS,
        hash_order,
        places,
    )
    scored = _score_pairs(
        join_skewed(_explode_signatures(kinds, "mask", parts), sample, _SIGNATURE_KEYS),
        min_shared,
        0,
    )
    ranked = top_n_per_group(scored, _MASK_GROUP_KEYS, [F.desc("similarity")], places)
    bounds = ranked.filter(F.col(RANK) == places).select(
        *_MASK_GROUP_KEYS, F.col("similarity").alias("bound")
    )
    return kinds.join(bounds, _MASK_GROUP_KEYS, "left").fillna(0.0, "bound")


def _score_pairs(
    pairs: DataFrame, min_shared: int, min_similarity: Column | float
) -> DataFrame:
    shared = F.bit_count(F.col("mask").bitwiseAND(F.col("partner_mask")))
    similarity = shared / (F.col("size") + F.col("partner_size") - shared)
    matches = pairs.filter((shared >= min_shared) & (similarity >= min_similarity))
    scores = shared.alias("shared"), similarity.alias("similarity")
    return matches.select(*_MASK_GROUP_KEYS, "partner", *scores).distinct()


def _explode_signatures(rows: DataFrame, mask_col: str, parts: Column) -> DataFrame:
    """Explode to one row per `part`, with `value` holding the mask's bits within that part."""
    value = F.col(mask_col).bitwiseAND(F.col("part"))
    return rows.withColumn("part", F.explode(parts)).withColumn("value", value)


def _parts(bits: int, *radii: int) -> Column:
    """Build two-block masks such that sets within a given Hamming radius match on at least one."""
    parts = set()
    for num_blocks in (radius + 2 for radius in radii):
        blocks = [
            sum(1 << bit for bit in range(offset, bits, num_blocks))
            for offset in range(num_blocks)
        ]
        parts.update(map(sum, combinations(blocks, 2)))
    return _to_signed_long_array(sorted(parts))


def _single_bits(mask_col: str, bits: int) -> Column:
    all_bits = _to_signed_long_array([1 << bit for bit in range(bits)])
    return F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col(mask_col)) != 0)


def _to_signed_long_array(masks: list[int]) -> Column:
    return F.lit([mask - 2 * (mask & 2**63) for mask in masks]).cast("array<long>")
