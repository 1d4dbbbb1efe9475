"""Matrix factorization with biases, by alternating least squares (Koren, Bell and Volinsky 2009).

MLlib's ALS holds all ratings of an item in one task. Here the normal equations are built as plain
sums over tiles of bounded size, so ratings can be arbitrarily skewed towards one item. The ratings
stay partitioned by tile, and only the factors are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.joins import join_skewed
from reelkeep.operators.tiles import KeyBlocks, TiledEdges, estimate_num_blocks
from reelkeep.workspace import LoopState, materialize


@dataclass(frozen=True)
class FactorModel:
    """The mean rating, plus user and item tables of a key and its `factors` (bias first)."""

    mean: float | None
    users: DataFrame
    items: DataFrame
    rank: int

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the `predicted` rating. Unknown users and items get zero bias and factors."""
        for table, name in ((self.users, "_user"), (self.items, "_item")):
            renamed = table.withColumnRenamed("factors", name)
            pairs = join_skewed(pairs, renamed, table.columns[0], "left")
        user, item = F.col("_user"), F.col("_item")
        dot_product = sum(
            (user[k] * item[k] for k in range(1, self.rank + 1)), F.lit(0.0)
        )
        offset = sum(
            F.coalesce(term, F.lit(0.0)) for term in (user[0], item[0], dot_product)
        )
        return pairs.withColumn("predicted", offset + self.mean).drop("_user", "_item")


def factorize(
    ratings: DataFrame,
    user_col: str,
    item_col: str,
    *,
    rank: int = 4,
    sweeps: int = 4,
    bias_penalty: float = 3.0,
    penalty: float = 10.0,
) -> FactorModel:
    """Fit rating = mean + user bias + item bias + dot product of their factors.

    `ratings` has one `rating` per user and item. `bias_penalty` and `penalty` are the L2
    regularization weights for the biases and factors. Factors are initialized from hashes of the
    ids, so training is deterministic.
    """
    ratings = materialize(ratings.select(user_col, item_col, "rating"), "ratings")
    mean = ratings.agg(F.avg("rating")).first()[0]
    non_null = ratings.dropna()
    num_blocks = estimate_num_blocks(ratings)
    users, items = (
        KeyBlocks(non_null.select(key).distinct(), num_blocks)
        for key in (user_col, item_col)
    )
    by_item = TiledEdges(non_null.select(user_col, item_col, "rating"), users, items)
    by_user = TiledEdges(non_null.select(item_col, user_col, "rating"), items, users)
    penalties = [bias_penalty] + [penalty] * rank
    noise = (F.hash(user_col, F.lit(k)) / 2.0**32 for k in range(rank))
    user_factors, state = users.pack(F.lit(0.0), *noise), LoopState("item-factors")
    for _ in range(sweeps):
        item_factors = state.save(
            _solve_factors(by_item, user_factors, mean, penalties)
        )
        user_factors = _solve_factors(by_user, item_factors, mean, penalties)
    tables = (
        materialize(
            keys.unpack(packed).withColumnRenamed("value", "factors"), "factors"
        )
        for keys, packed in ((users, user_factors), (items, item_factors))
    )
    return FactorModel(mean, *tables, rank)


def _solve_factors(
    ratings: TiledEdges, fixed_factors: DataFrame, mean: float, penalties: list[float]
) -> DataFrame:
    """Solve for one side's packed factors while holding the other side's fixed."""
    size = len(penalties)
    # The upper triangle of the normal equations, with the right-hand side as the last column.
    rows, columns = np.triu_indices(size, m=size + 1)

    def compute_products(
        observed: np.ndarray, factors: np.ndarray
    ) -> Iterator[np.ndarray]:
        terms = [np.ones_like(observed), *factors[1:], observed - mean - factors[0]]
        return (terms[i] * terms[j] for i, j in zip(rows, columns))

    def solve(sums: np.ndarray) -> np.ndarray:
        systems = np.zeros((sums.shape[1], size + 1, size + 1))
        systems[:, rows, columns] = systems[:, columns, rows] = sums.T
        systems[:, range(size), range(size)] += penalties
        return np.linalg.solve(systems[:, :size, :size], systems[:, :size, size:])

    return ratings.sum_up(fixed_factors, compute_products, solve, size)
