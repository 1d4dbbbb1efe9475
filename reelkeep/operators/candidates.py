"""Candidate pair generation within the buckets produced by a similarity filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.joins import join_skewed
from reelkeep.schemas import INT
from reelkeep.workspace import estimate_num_partitions

_PAIRS_PER_PARTITION = 2**19
_MAX_PARTITIONS = 200_000


def estimate_pair_partitions(
    members: DataFrame, bucket_cols: Sequence[str], passive: str | None = None
) -> int:
    """Estimate a partition count that bounds the number of `candidate_pairs` per task."""
    is_active = ~F.col(passive) if passive else F.lit(True)
    num_active = F.count_if(is_active)
    pair_counts = members.groupBy(*bucket_cols).agg(
        (num_active * (F.count("*") - (num_active + 1) / 2)).alias("n")
    )
    num_partitions = (
        int(pair_counts.agg(F.sum("n")).first()[0] or 0) // _PAIRS_PER_PARTITION
    )
    return max(min(num_partitions, _MAX_PARTITIONS), estimate_num_partitions(members))


def candidate_pairs(
    members: DataFrame,
    bucket_cols: Sequence[str],
    member_col: str,
    tile_size: int = 500,
    passive: str | None = None,
    width: int | None = None,
) -> DataFrame:
    """Return one row per pair of members and shared bucket, with `left` ordered before `right`.

    The caller's filter should keep buckets small. Oversized buckets are never dropped: they are
    split into tiles of about `tile_size` by `tile_size` members, which run in separate tasks.
    Members whose `passive` column is true are paired with active members but not with each other.
    `members` is scanned more than once. If given, `width` is the number of partitions for the tiles.
    """
    is_active = ~F.col(passive) if passive else F.lit(True)
    grids = (
        members.groupBy(*bucket_cols)
        .agg(F.count_if(is_active).alias("_rows"), F.count("*").alias("_columns"))
        .filter((F.col("_rows") > 0) & (F.col("_columns") > 1))
        .withColumns(
            {n: F.ceil(F.col(n) / tile_size).cast(INT) for n in ("_rows", "_columns")}
        )
    )
    with_grid = join_skewed(members, grids, bucket_cols)
    tile_keys, width = [
        *bucket_cols,
        "_rows",
        "_columns",
    ], width or estimate_num_partitions(members)

    def replicate_to_tiles(
        df: DataFrame, name: str, hash_axis: str, explode_axis: str
    ) -> DataFrame:
        """Replicate each member to every tile in one row or column of its bucket's grid."""
        return df.select(
            *bucket_cols,
            F.col(member_col).alias(name),
            is_active.alias(f"_{name}_active"),
            F.pmod(F.hash(member_col), hash_axis).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(explode_axis) - 1)).alias(
                explode_axis
            ),
        ).repartition(width, *tile_keys)

    left = replicate_to_tiles(with_grid.filter(is_active), "a", "_rows", "_columns")
    right = replicate_to_tiles(with_grid, "b", "_columns", "_rows")
    pairs = left.join(right, tile_keys).filter(
        (F.col("a") < F.col("b")) | ~F.col("_b_active")
    )
    return pairs.select(
        F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right")
    )
