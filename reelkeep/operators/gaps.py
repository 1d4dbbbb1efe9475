"""Find the lowest unused ranks per group in a long ranking."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.ranking import top_n_per_group
from reelkeep.schemas import INT, LONG

_BLOCK_BITS = 6
_BLOCK_SIZE = 2**_BLOCK_BITS
_ALL_USED = -1


def first_unused_ranks(used: DataFrame, groups: Sequence[str], n: int) -> DataFrame:
    """Return each group's `n` lowest ranks (1-based) that are not in `used`, with `row_rank`.

    `used` has the group columns and `rank`; a row with a null rank only marks that the group
    exists. Ranks are packed into 64-bit masks. Every result is at most `n` positions after a used
    rank or the start, so only those blocks are scanned, and the cost scales with the size of `used`
    rather than with groups times ranks.
    """
    blocks = _with_nearby_blocks(_build_block_masks(used, groups), groups, n)
    non_full_blocks = blocks.filter(F.col("_mask") != _ALL_USED)
    unused = (
        top_n_per_group(non_full_blocks, groups, ["_block"], n)
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_SIZE - 1))))
        .filter(F.getbit("_mask", "_bit") == 0)
        .select(*groups, (F.col("_block") * _BLOCK_SIZE + F.col("_bit")).alias("rank"))
    )
    return top_n_per_group(unused, groups, ["rank"], n)


def _build_block_masks(used: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build a `_mask` of used ranks for each group and non-empty block (`_own`)."""
    rank = F.coalesce(F.col("rank").cast(LONG), F.lit(0))
    block = F.shiftright(rank, _BLOCK_BITS).alias("_own")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast(LONG), (rank % _BLOCK_SIZE).cast(INT)
    )
    return used.groupBy(*groups, block).agg(F.bit_or(bit).alias("_mask"))


def _with_nearby_blocks(masks: DataFrame, groups: Sequence[str], n: int) -> DataFrame:
    """Return the `_mask` of every `_block` within `n` ranks after the start or a used block."""
    lookahead = math.ceil(n / _BLOCK_SIZE)
    nearby = F.array_union(
        F.sequence(F.lit(0).cast(LONG), F.lit(lookahead)),
        F.sequence("_own", F.col("_own") + lookahead),
    )
    block = F.col("_block")
    used_bits = F.when(block == F.col("_own"), F.col("_mask")).otherwise(0)
    # Ranks start at 1, so mark rank 0 as used.
    rank_zero = (block == 0).cast(LONG)
    blocks = masks.withColumn("_block", F.explode(nearby)).groupBy(*groups, block)
    return blocks.agg(F.bit_or(used_bits.bitwiseOR(rank_zero)).alias("_mask"))
