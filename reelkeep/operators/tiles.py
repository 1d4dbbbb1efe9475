"""Block-partitioned aggregation over the edges of a large graph, for iterative algorithms.

Keys are hash-partitioned into blocks, and each block's values are packed into one array in key
order. Edges are shuffled only once, into tiles by target block. Each pass sends a tile the values
of its distinct sources without their keys, since sender and receiver both know the order. A pass
therefore shuffles at most one value per edge, and usually far fewer.

The functions that run in tasks are nested, so that executors do not need this package.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelkeep.schemas import DOUBLE, INT
from reelkeep.workspace import MAX_BUCKETS, materialize_bucketed

BLOCK = "block"

_PACKED_BLOCK_SCHEMA = "block int, value array<double>"
_MIN_EDGES_PER_TILE = 2**15
_MOST_EDGES_PER_TILE = 2**21


def estimate_num_blocks(edges: DataFrame) -> int:
    """Estimate a block count for the materialized `edges` that keeps tiles small and cores busy."""
    num_edges = edges.count()
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(num_edges // _MIN_EDGES_PER_TILE + 1, num_cores)
    return min(
        max(math.ceil(num_edges / _MOST_EDGES_PER_TILE), min_blocks), MAX_BUCKETS
    )


class KeyBlocks:
    """A table uniquely keyed by its first column, materialized as `count` hash blocks."""

    def __init__(self, rows: DataFrame, num_blocks: int) -> None:
        self.key, self.count = rows.columns[0], num_blocks
        partitioned = rows.withColumn(BLOCK, self.block_of(self.key)).repartition(
            num_blocks, BLOCK
        )
        self.rows = materialize_bucketed(partitioned, [BLOCK], num_blocks, "key-blocks")

    def block_of(self, key: str) -> Column:
        """Return the block id for the given key column."""
        return F.pmod(F.xxhash64(key), F.lit(self.count)).cast(INT)

    def pack(self, *values: Column) -> DataFrame:
        """Pack `values` into one flat `value` array per `block`, in key order."""

        def pack_block(rows: pa.Table) -> pa.Table:
            flat_values = pc.list_flatten(rows.sort_by("key")["value"]).to_numpy()
            return pa.table({BLOCK: rows[BLOCK][:1], "value": [flat_values]})

        value = F.array(*(value.cast(DOUBLE) for value in values))
        rows = self.rows.select(
            BLOCK, F.col(self.key).alias("key"), value.alias("value")
        )
        return rows.groupBy(BLOCK).applyInArrow(pack_block, _PACKED_BLOCK_SCHEMA)

    def unpack(self, packed: DataFrame) -> DataFrame:
        """Return the table's rows, each with its values from `packed` in a `value` array."""
        key = self.key

        def unpack_block(rows: pa.Table, block: pa.Table) -> pa.Table:
            flat_values = block["value"][0].values
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * (
                len(flat_values) // len(rows)
            )
            values = pa.ListArray.from_arrays(offsets, flat_values)
            return rows.sort_by(key).drop_columns(BLOCK).append_column("value", values)

        template = self.rows.drop(BLOCK).withColumn(
            "value", F.lit(None).cast("array<double>")
        )
        blocks = _group_for_cogroup(packed, BLOCK, self.count)
        return (
            _group_for_cogroup(self.rows, BLOCK)
            .cogroup(blocks)
            .applyInArrow(unpack_block, template.schema)
        )


class TiledEdges:
    """Materialized (source, target, weight) edges between the given keys, tiled by target block.

    A block with hot targets is split into several tiles, whose partial sums are merged afterwards.
    """

    def __init__(
        self, edges: DataFrame, sources: KeyBlocks, targets: KeyBlocks
    ) -> None:
        self._sources, self._targets = sources, targets
        edges = edges.toDF("source", "target", "weight")
        edges = edges.withColumn(BLOCK, targets.block_of("target"))
        edge_counts = dict(edges.groupBy(BLOCK).count().collect())
        tile_counts = {
            block: round(num_edges / _MOST_EDGES_PER_TILE)
            for block, num_edges in edge_counts.items()
        }
        self._parts = {
            block: num_tiles
            for block, num_tiles in tile_counts.items()
            if num_tiles > 1
        }
        self.tiles = self._cut(edges)
        self._routes = self._find_routes()

    def sum_up(
        self,
        packed: DataFrame,
        compute_terms: Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]],
        finalize: Callable[[np.ndarray], np.ndarray],
        width: int = 1,
    ) -> DataFrame:
        """Aggregate the `width` packed values of each source into packed values for the targets.

        `compute_terms` takes a tile's edge weights and `width` rows of source values, and returns
        the terms to sum per target. `finalize` takes one row per summed term, and returns each
        target's value or row of values.
        """
        num_blocks = self._targets.count
        split_blocks = set(self._parts)

        def build_messages(routes: pa.Table, block: pa.Table) -> pa.Table:
            values = block["value"][0].values.to_numpy().reshape(-1, width)
            route_indices = (
                np.frombuffer(buffer, np.int32)
                for buffer in routes["places"].to_pylist()
            )
            payloads = pa.array(
                [values[indices].tobytes() for indices in route_indices], pa.binary()
            )
            return routes.select(["tile", BLOCK]).append_column("values", payloads)

        def aggregate_tile(tile: pa.Table, messages: pa.Table) -> pa.Table:
            (edges,) = tile.to_pylist()
            degrees, source_indices = (
                np.frombuffer(edges[n], np.int32) for n in ("degrees", "places")
            )
            received = np.frombuffer(
                b"".join(messages.sort_by(BLOCK)["values"].to_pylist())
            )
            values = received.reshape(-1, width).T.take(source_indices, axis=1)
            target_indices = np.repeat(np.arange(len(degrees)), degrees)
            terms = compute_terms(np.frombuffer(edges["weights"]), values)
            sums = np.array(
                [np.bincount(target_indices, term, len(degrees)) for term in terms],
                float,
            )
            block = edges["tile"] % num_blocks
            value = (sums if block in split_blocks else finalize(sums)).ravel()
            metadata = {BLOCK: np.int32([block]), "size": np.int32([len(degrees)])}
            return pa.table({**metadata, "value": [value]})

        def merge_partial_sums(partials: pa.Table) -> pa.Table:
            if partials[BLOCK][0].as_py() not in split_blocks:
                return partials.drop_columns("size")
            sums = sum(partial.values.to_numpy() for partial in partials["value"])
            value = finalize(sums.reshape(-1, partials["size"][0].as_py())).ravel()
            return pa.table({BLOCK: partials[BLOCK][:1], "value": [value]})

        source_blocks = _group_for_cogroup(packed, BLOCK, self._sources.count)
        routed = _group_for_cogroup(self._routes, BLOCK).cogroup(source_blocks)
        messages = routed.applyInArrow(
            build_messages, "tile int, block int, values binary"
        )
        cogrouped = _group_for_cogroup(self.tiles.drop("needs"), "tile").cogroup(
            _group_for_cogroup(messages, "tile", num_blocks)
        )
        tile_sums = cogrouped.applyInArrow(
            aggregate_tile, "block int, size int, value array<double>"
        )
        if split_blocks:
            return _group_for_cogroup(tile_sums, BLOCK, num_blocks).applyInArrow(
                merge_partial_sums, _PACKED_BLOCK_SCHEMA
            )
        return tile_sums.drop("size")

    def _cut(self, edges: DataFrame) -> DataFrame:
        """Pack the edges into one row per `tile`, sorted by target within each tile.

        `degrees` is the tile's edge count for each key of the block. `needs` lists the source keys
        by block, and `places` holds the index of each edge's source in those concatenated lists.
        """

        def pack_tile(targets: pa.Table, tile_edges: pa.Table) -> pa.Table:
            distinct_sources = tile_edges.group_by(
                [BLOCK, "source"], use_threads=False
            ).aggregate([])
            distinct_sources = distinct_sources.sort_by(
                [(BLOCK, "ascending"), ("source", "ascending")]
            )
            sources = distinct_sources["source"].combine_chunks()
            source_indices = pc.index_in(tile_edges["source"], sources).to_numpy()
            target_indices = pc.index_in(
                tile_edges["target"], targets["key"].combine_chunks().sort()
            ).to_numpy()
            order = np.argsort(
                target_indices.astype(np.int64) * len(sources) + source_indices
            )
            source_blocks, starts = np.unique(
                distinct_sources[BLOCK].to_numpy(), return_index=True
            )
            keys = pa.ListArray.from_arrays(np.int32([*starts, len(sources)]), sources)
            dependencies = pa.StructArray.from_arrays(
                [pa.array(source_blocks), keys], [BLOCK, "keys"]
            )
            arrays = {
                "degrees": np.bincount(target_indices, minlength=len(targets)).astype(
                    np.int32
                ),
                "places": source_indices[order],
                "weights": tile_edges["weight"].to_numpy()[order],
            }
            return pa.table(
                {
                    "tile": targets["tile"][:1],
                    **{name: [array.tobytes()] for name, array in arrays.items()},
                    "needs": pa.ListArray.from_arrays(
                        [0, len(dependencies)], dependencies
                    ),
                }
            )

        num_blocks = self._targets.count
        source_block = self._sources.block_of("source")
        num_tiles = F.lit(1)
        if self._parts:
            tile_counts = F.map_from_arrays(
                F.lit([*self._parts]), F.lit([*self._parts.values()])
            )
            num_tiles = F.coalesce(
                F.try_element_at(tile_counts, F.col(BLOCK)), num_tiles
            )
        tile_ids = F.sequence(
            BLOCK, F.col(BLOCK) + (num_tiles - 1) * num_blocks, F.lit(num_blocks)
        )
        key = F.col(self._targets.key).alias("key")
        targets = self._targets.rows.select(F.explode(tile_ids).alias("tile"), key)
        partitioned = (
            edges.withColumn(
                "tile", F.col(BLOCK) + source_block % num_tiles * num_blocks
            )
            .repartition(num_blocks, "tile")
            .withColumns({BLOCK: source_block, "weight": F.col("weight").cast(DOUBLE)})
        )
        dependencies_type = (
            f"array<struct<block: int, keys: array<{dict(edges.dtypes)['source']}>>>"
        )
        schema = f"tile int, degrees binary, places binary, weights binary, needs {dependencies_type}"
        cogrouped = _group_for_cogroup(targets, "tile", num_blocks).cogroup(
            _group_for_cogroup(partitioned, "tile")
        )
        return materialize_bucketed(
            cogrouped.applyInArrow(pack_tile, schema), ["tile"], num_blocks, "tiles"
        )

    def _find_routes(self) -> DataFrame:
        """Build a routing table of the indices (`places`) each `tile` reads per source `block`."""

        def resolve_indices(dependencies: pa.Table, sources: pa.Table) -> pa.Table:
            keys = sources["key"].combine_chunks().sort()
            indices = pc.index_in(
                pc.list_flatten(dependencies["keys"]), keys
            ).to_numpy()
            offsets = np.cumsum(pc.list_value_length(dependencies["keys"]).to_numpy())
            buffers = pa.array(
                [chunk.tobytes() for chunk in np.split(indices, offsets)[:-1]],
                pa.binary(),
            )
            return dependencies.select([BLOCK, "tile"]).append_column("places", buffers)

        num_blocks = self._sources.count
        dependencies = _group_for_cogroup(
            self.tiles.select("tile", F.inline("needs")), BLOCK, num_blocks
        )
        sources = self._sources.rows.select(
            BLOCK, F.col(self._sources.key).alias("key")
        )
        cogrouped = dependencies.cogroup(_group_for_cogroup(sources, BLOCK))
        routes = cogrouped.applyInArrow(
            resolve_indices, "block int, tile int, places binary"
        )
        return materialize_bucketed(routes, [BLOCK], num_blocks, "routes")


def _group_for_cogroup(
    rows: DataFrame, key: str, partitions: int | None = None
) -> GroupedData:
    """Group one side of a cogroup: a bucketed table as is, or rows repartitioned to match one."""
    return (
        rows.repartition(partitions, key) if partitions else rows.select("*")
    ).groupBy(key)
