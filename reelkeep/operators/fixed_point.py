"""Fixed-point iteration over a DataFrame of values."""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.workspace import MAX_BUCKETS, LoopState, estimate_num_partitions


class ConvergenceError(RuntimeError):
    """The values did not converge within the maximum number of steps."""


def fixed_point(
    initial: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    tolerance: float,
    *,
    history_size: int = 8,
    max_steps: int = 1000,
    buckets: int | None = None,
) -> DataFrame:
    """Apply `step` repeatedly until the `value` column changes by at most `tolerance`.

    The first column is the key, and `step` must preserve the columns and keys of its input. The
    tolerance is relative for magnitudes above 1 and absolute otherwise. `value` may also be an
    array, in which case convergence is checked element-wise.

    Each step scans a large table, so Anderson acceleration (Walker and Ni 2011) is used to reduce
    the step count: the next input is the combination of the last `history_size` results that
    minimizes the combined residual. Results are stored in `buckets` by key, so later steps read
    them without a shuffle; only dot products are collected to the driver. Array-valued results
    have few enough rows for hash joins, so each gets its own table and is written only once.
    """
    key = initial.columns[0]
    other_cols = [name for name in initial.columns[1:] if name != "value"]
    is_packed = dict(initial.dtypes)["value"].startswith("array")
    buckets = buckets or min(estimate_num_partitions(initial), MAX_BUCKETS)
    states = [LoopState("values", [key], buckets) for _ in range(history_size)]
    table = states[0].save(initial.repartition(buckets, key))
    history: dict[int, DataFrame] = {}
    gram_matrix = np.zeros((history_size, history_size))

    def hash_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.hint("shuffle_hash"), key)

    for iteration in range(max_steps):
        # The columns `_input<slot>` and `_result<slot>` form a ring buffer of recent steps.
        slot, num_filled = iteration % history_size, min(iteration + 1, history_size)
        input_col = f"_input{slot}"
        result_col = f"_result{slot}"
        outputs = step(table.select(*initial.columns)).withColumnRenamed(
            "value", result_col
        )
        outputs = outputs.repartition(buckets, key)
        inputs = table.drop(*other_cols, input_col, result_col).withColumnRenamed(
            "value", input_col
        )
        if is_packed:
            latest = states[slot].save(
                hash_join(outputs, inputs.select(key, input_col))
            )
            history[slot] = latest.drop(*other_cols)
            table = reduce(
                hash_join, (history[n] for n in history if n != slot), latest
            )
        else:
            table = latest = states[0].save(outputs.join(inputs, key))

        iterates = table.drop(key, *other_cols)
        scalars = (
            iterates.select(F.inline(F.arrays_zip(*iterates.columns)))
            if is_packed
            else iterates
        )
        residual = f"({result_col} - {input_col})"
        num_unconverged, *dot_products = scalars.selectExpr(
            f"count_if(abs({residual}) > {tolerance}D * greatest(abs({result_col}), 1))",
            *(f"sum({residual} * (_result{n} - _input{n}))" for n in range(num_filled)),
        ).first()
        if not num_unconverged:
            return latest.withColumnRenamed(result_col, "value").select(
                *initial.columns
            )
        gram_matrix[slot, :num_filled] = gram_matrix[:num_filled, slot] = dot_products
        weights = _mixing_weights(gram_matrix[:num_filled, :num_filled])
        subscript = "[i]" if is_packed else ""
        mix_expr = " + ".join(
            f"{weight}D * _result{n}{subscript}" for n, weight in enumerate(weights)
        )
        mix_expr = (
            f"transform({result_col}, (x, i) -> {mix_expr})" if is_packed else mix_expr
        )
        table = table.withColumn("value", F.expr(mix_expr))
    raise ConvergenceError(
        f"values still change by more than {tolerance} after {max_steps} steps"
    )


def _mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the combined residual, given the Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
