"""Global and per-group top-N selection, and deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.functions.picks import max_row_by
from reelkeep.workspace import get_shuffle_partitions

RANK = "row_rank"

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `row_rank`. Each task emits only its local top `n`."""
    return df.orderBy(*order_by).limit(n).withColumn(RANK, _row_number([], order_by))


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `row_rank`.

    No task has to process an entire group. For `n` up to the window group limit threshold, Spark
    limits every partition to its top `n` per group before the shuffle. Above the threshold, groups
    are salted and each salt bucket is limited first.
    """
    spark = df.sparkSession
    if n > int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.hash(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = df.withColumn(RANK, _row_number([*groups, salt], order_by)).filter(
            F.col(RANK) <= n
        )
    return df.withColumn(RANK, _row_number(groups, order_by)).filter(F.col(RANK) <= n)


def top_n_per_step(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per `step`, where each row is valid for steps in [`since`, `until`).

    Steps are positive integers. To avoid exploding every row per step, its interval is split into
    aligned blocks of 2^k steps, at most two per size, and only each block's top `n` are exploded.
    """
    block_size = F.expr("shiftleft(1, _level)")
    low = F.ceil(F.col("since") / block_size)
    high = F.floor(F.col("until") / block_size)
    boundary_blocks = F.array(
        F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1)
    )
    levels = F.sequence(F.lit(0), F.length(F.bin(F.col("until") - F.col("since"))) - 1)
    blocks = df.withColumn("_level", F.explode(levels)).filter(low < high)
    blocks = blocks.withColumn("_block", F.explode(F.array_compact(boundary_blocks)))
    top_per_block = top_n_per_group(blocks, ["_level", "_block"], order_by, n)
    steps = F.sequence(
        F.col("_block") * block_size, (F.col("_block") + 1) * block_size - 1
    )
    exploded = top_per_block.select(*df.columns, F.explode(steps).alias("step")).drop(
        "since", "until"
    )
    return top_n_per_group(exploded, ["step"], order_by, n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, with key columns first. Supports streaming."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(max_row_by(value_columns, order_by).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def _row_number(
    groups: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    return F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
