"""Equi-joins for heavily skewed join keys.

`join_skewed` is the default choice when a key may be hot. It prevents partitioning reuse: both
sides are shuffled even if they are already partitioned by the key, and a later step on that key
shuffles again. A plain join is therefore cheaper when both sides have one row per key.

Use `join_salted` for tables that may still contain many duplicate rows, and `SaltedTable` for a
join repeated in a loop. `join_batch` avoids shuffling a large table to join it to a small batch.
"""

import itertools
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.fingerprints import fingerprint
from reelkeep.workspace import (
    estimate_size_bytes,
    materialize,
    estimate_num_partitions,
    get_shuffle_partitions,
)

_JOIN_COUNTER = itertools.count()
_SALT = "_salt"
_BUCKETS_PER_PARTITION = 8
_LOW_FANOUT_THRESHOLD = 4


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on same-named keys so that adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    later step relies on the join's partitioning. A plain join fails that condition whenever the
    previous or next step groups or joins by the same key. To avoid this, the join condition also
    includes a hash of the keys with a new seed per call: the same rows match, but the partitioning
    is unique to this join. Spark still broadcasts a side that turns out to be small.

    `how` is inner, left, left_semi or left_anti. The columns of `rows` come first, in order.
    """
    keys = [keys] if isinstance(keys, str) else keys
    if any(dict(rows.dtypes)[key] != dict(other.dtypes)[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    seed = F.lit(str(next(_JOIN_COUNTER)))
    condition = [
        F.hash(seed, *aliases) == F.hash(seed, *aliases.values()),
        *(F.expr(f"`{key}` {equality_op} `{alias}`") for key, alias in aliases.items()),
    ]
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    both_sides: bool = False,
) -> DataFrame:
    """Join like `join_skewed`, but detect hot keys in `rows` by row count and salt them.

    AQE detects skew by compressed size, and duplicate rows compress to almost nothing. So unless
    `other` is small enough to broadcast, the keys are scanned eagerly, which is cheap only with
    columnar storage. A hot key's rows are distributed round-robin over several tasks, and the
    matching rows are replicated to each. An inner join can salt `both_sides`, which also handles
    keys that are hot only in the join output (the product of their two row counts).
    """
    if both_sides and how != "inner":
        raise ValueError("only an inner join can be salted on both sides")
    keys = [keys] if isinstance(keys, str) else keys
    sides, salt_cols = [rows, other], []
    sides_to_count = [] if is_broadcastable(other) else sides[: 2 if both_sides else 1]
    salt_counts = [_salt_counts_by_rows(table, keys) for table in sides_to_count]
    if len(sides_to_count) == 2:
        joinable = [
            table if match_nulls else table.na.drop(subset=keys) for table in sides
        ]
        for side, hot_keys in enumerate(_salt_counts_by_pairs(*joinable, keys)):
            if hot_keys:
                num_salts = _lookup_salt_count(hot_keys, F.xxhash64(*keys))
                existing = salt_counts[side]
                salt_counts[side] = (
                    num_salts
                    if existing is None
                    else F.when(existing > 1, existing).otherwise(num_salts)
                )
    for side, num_salts in enumerate(salt_counts):
        if num_salts is not None:
            salt_col = f"{_SALT}{side}"
            sides[side] = _add_round_robin_salt(sides[side], salt_col, num_salts)
            sides[1 - side] = sides[1 - side].withColumn(
                salt_col, _explode_salts(num_salts)
            )
            salt_cols.append(salt_col)
    return join_skewed(*sides, [*keys, *salt_cols], how, match_nulls=match_nulls).drop(
        *salt_cols
    )


def join_batch(
    batch: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run `join_skewed` on a materialized or cached micro-batch, filtering `table` to its keys."""
    return join_skewed(batch, BatchKeys(batch, key).narrow(table), key, how)


class SaltedTable:
    """A large table that is shuffled and sorted once for repeated joins on the same key.

    A hot key's rows are salted across several partitions by the hash of `salt_by`. Use as a
    context manager: the partitions stay cached inside the block and are recomputed if lost.
    """

    def __init__(self, rows: DataFrame, key: str, salt_by: str) -> None:
        num_salts = _salt_counts_by_rows(rows, [key])
        self._key = key
        self._parts = F.lit(1) if num_salts is None else num_salts
        self._rows = (
            rows.withColumn(_SALT, F.pmod(F.hash(salt_by), self._parts))
            .repartition(estimate_num_partitions(rows), key, _SALT)
            .sortWithinPartitions(key, _SALT)
        )

    def __enter__(self) -> "SaltedTable":
        self._rows.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join with a table that has one row per key."""
        salted = lookup.withColumn(_SALT, _explode_salts(self._parts)).hint("merge")
        return self._rows.join(salted, [self._key, _SALT]).drop(_SALT)


class BatchKeys:
    """The join keys of a micro-batch, used to pre-filter stored tables before a join.

    Without this, every small batch would shuffle those tables in full. Extracting the keys scans
    the batch again, so it should be materialized or cached.
    """

    def __init__(self, batch: DataFrame, key: str) -> None:
        self._batch = batch
        self._key = key

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter `table` to the batch keys, unless it is small or the keys cannot be broadcast."""
        if is_broadcastable(table) or not is_broadcastable(self._keys):
            return table
        return table.join(self._keys, self._key, "left_semi").select(*table.columns)

    @cached_property
    def _keys(self) -> DataFrame:
        return materialize(self._batch.select(self._key).distinct(), "batch-keys")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the auto-broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= threshold


def _salt_counts_by_rows(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt count, aiming for half a partition per salt; None if no key is hot.

    Rows are counted per hash bucket rather than per key. The number of buckets is fixed, so little
    data is shuffled or collected to the driver, regardless of key cardinality.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = F.pmod(F.hash(*keys), F.lit(_BUCKETS_PER_PARTITION * num_partitions))
    sizes = dict(rows.groupBy(bucket).count().collect())
    partition_size = sum(sizes.values()) / num_partitions
    hot_buckets = {
        bucket_id: math.ceil(2 * n / partition_size)
        for bucket_id, n in sizes.items()
        if n > partition_size
    }
    return _lookup_salt_count(hot_buckets, bucket) if hot_buckets else None


def _salt_counts_by_pairs(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> list[dict[int, int]]:
    """Return each side's salt counts, by key hash, for keys whose join output exceeds a partition.

    A key is salted on the side where it has more rows. There are fewer such keys than partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_col = F.xxhash64(*keys).alias("key")
    fanout = other.groupBy(key_col).agg(F.count("*").alias("partners"))
    high_fanout = materialize(
        fanout.filter(F.col("partners") > _LOW_FANOUT_THRESHOLD), "repeated-keys"
    )
    salt_counts: list[dict[int, int]] = [{}, {}]
    if high_fanout.isEmpty():
        return salt_counts
    counts = (
        rows.select(key_col).join(high_fanout, "key").groupBy("key", "partners").count()
    )
    largest = counts.orderBy(
        F.desc(F.col("count").cast("double") * F.col("partners"))
    ).take(num_partitions)
    partition_size = (
        rows.count() + sum(right * left for _, right, left in largest)
    ) / num_partitions
    for key_hash, right, left in largest:
        if left * right > partition_size:
            num_salts = math.ceil(
                _BUCKETS_PER_PARTITION * left * right / partition_size
            )
            salt_counts[right > left][key_hash] = min(num_salts, max(left, right))
    return salt_counts


def _lookup_salt_count(salt_counts: dict[int, int], key_hash: Column) -> Column:
    salt_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.coalesce(F.try_element_at(salt_map, key_hash), F.lit(1))


def _add_round_robin_salt(
    rows: DataFrame, salt_col: str, num_salts: Column
) -> DataFrame:
    """Salt rows by position within their partition, since nothing else distinguishes duplicates.

    Sorting keeps the salts deterministic across task retries, regardless of input order.
    """
    sorted_rows = rows.sortWithinPartitions(*fingerprint(*rows.columns).values())
    position = F.monotonically_increasing_id() + F.spark_partition_id()
    return sorted_rows.withColumn(salt_col, (position % num_salts).cast("int"))


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))
