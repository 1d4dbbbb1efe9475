"""Row hashes that can be summed into an order-independent checksum of a multiset of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of this type widen to 38 digits, enough to add up 64-bit hashes without overflow.
_SUM_DECIMAL_TYPE = "decimal(28,0)"


def fingerprint(*columns: str) -> dict[str, Column]:
    """Return two independent 64-bit hashes of the columns, keyed by temporary column name.

    Equal multisets of rows have the same two hash sums; unequal ones collide with a probability
    of about 2^-128. Spark's hash functions skip nulls, so each column's null flag is hashed too.
    """
    hash_inputs = [
        expr for column in columns for expr in (F.isnull(column), F.col(column))
    ]
    return {
        f"_print{seed}": F.xxhash64(F.lit(seed), *hash_inputs).cast(_SUM_DECIMAL_TYPE)
        for seed in (1, 2)
    }
