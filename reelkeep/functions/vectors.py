"""Build MLlib vectors from arrays without leaving the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkeep.schemas import schema

_SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector of the given size. `indices` must be zero-based and ascending.

    Spark has no built-in function or cast for this, but it can deserialize a vector from JSON.
    """
    fields = {
        "type": F.lit(_SPARSE_VECTOR_TYPE),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(F.to_json(F.struct(vector)), schema(vector=VectorUDT()))[
        "vector"
    ]
