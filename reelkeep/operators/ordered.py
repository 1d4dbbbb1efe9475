"""Skew-tolerant running totals and lags over ordered groups of any size.

A window partitioned by key sorts a whole group in one task. This module instead range-partitions
rows by (key, order) into evenly sized slices, so a large group spans many slices. Each slice is
processed independently, then combined with the carry-over from the group's earlier slices. Only
the first group of a slice can have started earlier, so the carry-over has at most one row per
slice, regardless of data size. It is broadcast unless the number of slices is very large.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelkeep.workspace import materialize

_SLICE = "_slice"
_MOST_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys and ordered per group. Without keys, there is one group."""

    _sliced: DataFrame
    _extended: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition `df` into slices, materialized because the range bounds are sampled."""
        sliced = df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        sliced = materialize(sliced, "slices")
        return cls(sliced, sliced, keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._extended.drop(_SLICE)

    def with_running_sums(self, **values: Column) -> "OrderedGroups":
        """Add a running sum of each non-null input value, including the current row.

        Summing the constant 1 yields row numbers.
        """
        slice_totals = self._per_slice(
            {name: F.sum(value) for name, value in values.items()}
        )
        carry_exprs = {
            name: F.sum(name).over(self._earlier_slices()) for name in values
        }
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = {
            name: F.sum(value).over(running_window)
            + F.coalesce(_carry_column_name(name), F.lit(0))
            for name, value in values.items()
        }
        return self._extend(slice_totals, carry_exprs, running_sums)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null input value of the group's earlier rows. Needs ascending order."""
        sort_key = F.when(value.isNotNull(), F.struct(*self._order))
        last_values = self._per_slice({name: F.max_by(value, sort_key)})
        carry_expr = F.last(name, ignorenulls=True).over(self._earlier_slices())
        preceding_window = self._in_slice().rowsBetween(Window.unboundedPreceding, -1)
        previous = F.coalesce(
            F.last(value, ignorenulls=True).over(preceding_window),
            _carry_column_name(name),
        )
        return self._extend(last_values, {name: carry_expr}, {name: previous})

    def with_lag(
        self, name: str, column: str, offset: int, *, number: str
    ) -> "OrderedGroups":
        """Add `column` lagged by `offset` rows, using the row number column `number`.

        Lags that cross a slice boundary are looked up in the last `offset` rows of earlier slices.
        """
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        non_final_slices = (
            self._sliced.select(*self._keys, _SLICE)
            .distinct()
            .withColumn("_next", F.lead(_SLICE).over(slice_window))
            .filter(F.col("_next").isNotNull())
        )
        boundary_rows = (
            self._extended.join(
                _broadcast_if_small(non_final_slices),
                [*self._keys, _SLICE],
                "left_semi",
            )
            .withColumn("_later", F.lead(number, offset).over(self._in_slice()))
            .filter(F.col("_later").isNull())
            .select(
                *self._keys,
                (F.col(number) + offset).alias(number),
                F.col(column).alias(_carry_column_name(name)),
            )
        )
        extended = (
            self._extended.withColumn(
                name, F.lag(column, offset).over(self._in_slice())
            )
            .join(
                _broadcast_if_small(boundary_rows, offset),
                [*self._keys, number],
                "left",
            )
            .withColumn(name, F.coalesce(name, _carry_column_name(name)))
            .drop(_carry_column_name(name))
        )
        return replace(self, _extended=extended)

    def _extend(
        self,
        per_slice: DataFrame,
        carry_exprs: dict[str, Column],
        new_columns: dict[str, Column],
    ) -> "OrderedGroups":
        carry_columns = [_carry_column_name(name) for name in carry_exprs]
        carry_over = per_slice.select(
            *self._keys,
            _SLICE,
            *(
                value.alias(_carry_column_name(name))
                for name, value in carry_exprs.items()
            ),
        ).dropna(how="all", subset=carry_columns)
        extended = (
            self._extended.join(
                _broadcast_if_small(carry_over), [*self._keys, _SLICE], "left"
            )
            .withColumns(new_columns)
            .drop(*carry_columns)
        )
        return replace(self, _extended=extended)

    def _per_slice(self, aggregates: dict[str, Column]) -> DataFrame:
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self._sliced.groupBy(*self._keys, _SLICE).agg(*agg_exprs)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)

    def _earlier_slices(self) -> WindowSpec:
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        return slice_window.rowsBetween(Window.unboundedPreceding, -1)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _broadcast_if_small(table: DataFrame, rows_per_slice: int = 1) -> DataFrame:
    conf = table.sparkSession.conf
    num_slices = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    max_rows = (
        int(num_slices or conf.get("spark.sql.shuffle.partitions")) * rows_per_slice
    )
    return F.broadcast(table) if max_rows <= _MOST_BROADCAST_ROWS else table
