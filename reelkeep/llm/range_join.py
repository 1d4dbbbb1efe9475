"""Find near-duplicate embeddings by exact metric range join (after Sarma, He and Chaudhuri 2014).

On the unit sphere, a minimum cosine similarity corresponds to a maximum distance, the radius. Each
label's vectors are partitioned into Voronoi cells, with the nearest pivot defining a vector's home
cell. By the triangle inequality, only vectors near a boundary can have a neighbour in another cell,
so only those are replicated to it. Cells are joined independently; large ones are split into tiles.

There are no false negatives. The trade-off is that uniformly distributed high-dimensional vectors
are all near most boundaries, so their cost is quadratic in label size, though task size is bounded.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.fingerprints import fingerprint
from reelkeep.llm.kernels.arrays import lengths_to_offsets
from reelkeep.llm.kernels.forest import UnionFind
from reelkeep.llm.tasks import spark_to_arrow_schema, map_groups, prepare_session
from reelkeep.operators.components import connected_components
from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import materialize, estimate_num_partitions

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_MIN_PIVOTS = 4
_MAX_PIVOTS = 1024
_ROWS_PER_BATCH = 256
# Added to the radius so rounding errors can add an extra replica but never omit a required one.
_EPSILON = 1e-6


def cluster_embeddings(
    embeddings: DataFrame, *, min_cosine: float = 0.93, cell_numbers: int = 2**20
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (its cluster's minimum ID) and `kept`.

    Only `vec_id`, `embedding` and `label` are read from `embeddings`. Two rows are linked if they
    have the same label and dimension and a double-precision cosine similarity of at least
    `min_cosine`. A row has no links if its ID, label or vector is null, or if the vector is empty,
    all zeros, or contains a null or non-finite value. Rows with a null ID also have `kept` set to
    false. Duplicate rows link to each other, and each produces an output row. Identical vectors
    are deduplicated before the search. `cell_numbers` is the target total number of vector
    elements per cell, which bounds task memory regardless of dimension.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    content_hash = F.concat_ws(" ", *fingerprint("label", "embedding").values())
    df = df.withColumn("content", F.when(_is_valid_embedding(), content_hash))
    deduped = materialize(
        df.filter(F.col("content").isNotNull())
        .groupBy("content", "label")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("vector"),
        )
        .withColumn("dimensions", F.size("vector")),
        "distinct-vectors",
    )
    radius = np.sqrt(2 - 2 * min_cosine) + _EPSILON
    cell_size = F.ceil(cell_numbers / F.col("dimensions"))
    assigned = materialize(
        assign_cells(deduped.drop("content"), radius, cell_size), "cells"
    )
    matches = materialize(_join_cells(assigned, min_cosine, cell_size), "links")

    link_counts = matches.groupBy("id").agg(F.sum("partners").alias("partners"))
    clusters = connected_components(matches.select("id", "root")).selectExpr(
        "node AS id", "component"
    )
    vector_stats = (
        deduped.join(link_counts, "id", "left")
        .join(clusters, "id", "left")
        .selectExpr(
            "content",
            "copies - 1 + nvl(partners, 0) AS n_links",
            "nvl(component, id) AS component",
        )
    )
    members = df.select("vec_id", "content")
    return join_skewed(members, vector_stats, "content", "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component, vec_id) AS component_id",
        "nvl(vec_id = nvl(component, vec_id), false) AS kept",
    )


def assign_cells(
    vectors: DataFrame, radius: float, cell_size: Column | int
) -> DataFrame:
    """Add a `cells` column: each vector's home cell, followed by the cells it is replicated to.

    Each label's vectors are hashed into chunks of about `cell_size` rows, and each chunk is
    cogrouped with the label's pivots. The pivot count is capped, since any cell can be tiled.
    """
    prepare_session(vectors.sparkSession)
    chunk_counts = vectors.groupBy(*_VECTOR_SPACE_KEYS).agg(
        F.ceil(F.count("*") / cell_size).alias("chunks")
    )
    with_counts = join_skewed(vectors, chunk_counts, _VECTOR_SPACE_KEYS)
    vector_hash = F.xxhash64("vector")
    num_cells = F.least(F.greatest("chunks", F.lit(_MIN_PIVOTS)), F.lit(_MAX_PIVOTS))
    pivots = (
        with_counts.groupBy(
            *_VECTOR_SPACE_KEYS, "chunks", F.pmod(vector_hash, num_cells).alias("cell")
        )
        .agg(F.min_by("vector", vector_hash).alias("pivot"))
        .selectExpr(
            *_VECTOR_SPACE_KEYS, "explode(sequence(0, chunks - 1))", "cell", "pivot"
        )
        .toDF(*_VECTOR_SPACE_KEYS, "chunk", "cell", "pivot")
    )
    chunks = with_counts.select(
        *vectors.columns, F.pmod(vector_hash, "chunks").alias("chunk")
    )
    schema = vectors.withColumn("cells", F.lit(None).cast("array<int>")).schema
    arrow_schema = spark_to_arrow_schema(schema)
    num_partitions = estimate_num_partitions(vectors)

    def assign_chunk(chunk: pa.Table, pivots: pa.Table) -> pa.Table:
        points = _normalize_rows(chunk["vector"])
        centres = _normalize_rows(pivots.sort_by("cell")["pivot"])
        cells = pa.concat_arrays([*_compute_cell_assignments(points, centres, radius)])
        return (
            chunk.drop_columns("chunk").append_column("cells", cells).cast(arrow_schema)
        )

    chunks, pivots = (
        df.repartition(num_partitions, *_VECTOR_SPACE_KEYS, "chunk").groupBy(
            *_VECTOR_SPACE_KEYS, "chunk"
        )
        for df in (chunks, pivots)
    )
    return chunks.cogroup(pivots).applyInArrow(assign_chunk, schema)


def _is_valid_embedding() -> Column:
    # Spark sorts NaN above infinity, so checking the min and max detects any non-finite value.
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return has_id_and_label & has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))


def _normalize_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    rows = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compute_cell_assignments(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> Iterator[pa.Array]:
    """Yield each point's home cell and replica cells, in batches.

    If x has a neighbour in cell c, then d(x, c) <= d(x, home) + 2 * radius by the triangle
    inequality, and x is within the radius of the hyperplane bisecting the two pivots. Both points
    pass these tests, so replication between two cells only goes in one direction, chosen by parity.
    """
    cell_ids = np.arange(len(pivots))
    pivot_distances = _chord_distance(pivots @ pivots.T) + _EPSILON
    for start in range(0, len(points), _ROWS_PER_BATCH):
        cosines = points[start : start + _ROWS_PER_BATCH] @ pivots.T
        home = cosines.argmax(axis=1)[:, None]
        home_cosines = np.take_along_axis(cosines, home, axis=1)
        in_range = (
            _chord_distance(cosines) <= _chord_distance(home_cosines) + 2 * radius
        )
        in_range &= home_cosines - cosines <= radius * pivot_distances[home[:, 0]]
        can_replicate = (cell_ids != home) & (
            (cell_ids > home) == ((cell_ids + home) % 2 == 1)
        )
        mask = np.hstack([np.ones_like(home, bool), in_range & can_replicate])
        cells = np.hstack([home, np.broadcast_to(cell_ids, in_range.shape)])[mask]
        yield pa.ListArray.from_arrays(
            lengths_to_offsets(mask.sum(axis=1)), cells.astype(np.int32)
        )


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _join_cells(assigned: DataFrame, min_cosine: float, cell_size: Column) -> DataFrame:
    """Return each linked vector's `id`, link count (`partners`) and union-find `root` per tile.

    A cell's home vectors are hashed into its first buckets and its replicas into the rest. A tile
    pairs two buckets, or one bucket with itself. The `low` bucket always contains home vectors.
    """
    cell_keys = [*_VECTOR_SPACE_KEYS, "cell"]
    bucket_size = 2 * cell_size
    cell_members = assigned.select(
        "*", F.posexplode("cells").alias("visit", "cell")
    ).drop("cells")
    is_home = F.col("visit") == 0
    bucket_counts = cell_members.groupBy(*cell_keys).agg(
        F.ceil(F.count_if(is_home) / bucket_size).alias("home_parts"),
        F.ceil(F.count_if(~is_home) / bucket_size).alias("guest_parts"),
    )
    home_buckets = F.col("home_parts")
    replica_buckets = F.col("guest_parts")
    vector_hash = F.hash("vector")
    bucket = F.when(is_home, F.pmod(vector_hash, home_buckets)).otherwise(
        home_buckets + F.pmod(vector_hash, replica_buckets)
    )
    paired_buckets = F.sequence(
        F.lit(0),
        F.when(is_home, home_buckets + replica_buckets).otherwise(home_buckets) - 1,
    )
    tiles = (
        join_skewed(cell_members, bucket_counts.filter(home_buckets > 0), cell_keys)
        .select(
            *cell_keys,
            "id",
            "copies",
            "vector",
            bucket.alias("part"),
            F.explode(paired_buckets).alias("met")
        )
        .withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")})
    )
    join_tile = partial(_join_tile, min_cosine=min_cosine)
    schema = "id long, partners long, root long"
    return map_groups(
        tiles,
        [*cell_keys, "low", "high"],
        join_tile,
        schema,
        estimate_num_partitions(assigned),
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> list[np.ndarray]:
    tile = tile.sort_by("id")
    points = _normalize_rows(tile["vector"])
    ids, copies, buckets = (tile[name].to_numpy() for name in ("id", "copies", "part"))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_indices = np.flatnonzero(buckets == low)
    high_indices = np.flatnonzero(buckets == high)
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    high_matrix = points[high_indices].T
    for start in range(0, len(low_indices), _ROWS_PER_BATCH):
        batch_indices = low_indices[start : start + _ROWS_PER_BATCH]
        is_match = points[batch_indices] @ high_matrix >= min_cosine
        if low == high:
            is_match &= batch_indices[:, None] < high_indices
        left, right = np.nonzero(is_match)
        left = batch_indices[left]
        right = high_indices[right]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    return [
        column[link_counts > 0] for column in (ids, link_counts, ids[union_find.roots])
    ]
