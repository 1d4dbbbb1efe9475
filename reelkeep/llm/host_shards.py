"""Pages as blocks of text, gathered by host into shards of bounded size that tasks can index.

A page's `content` is a hash of the blocks that may be its article, and its `variant` one of all
its blocks. Of the pages of a host that have one content, only the least variant is counted.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelkeep.llm.kernels.arrays import KarpRabin, offsets_of, span_sums
from reelkeep.llm.kernels.html_blocks import Block, Zone, read_blocks
from reelkeep.llm.kernels.main_text import candidates_of
from reelkeep.llm.kernels.suffix_array import Runs
from reelkeep.llm.kernels.words import Words
from reelkeep.llm.tasks import Columns, arrow_schema, map_groups, per_text
from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import (
    MOST_BUCKETS,
    materialize,
    materialize_bucketed,
    partitions_for,
)

SHARD = ["host", "shard"]

_COVERED_SHARE = 0.8
_PAGE = "struct<blocks: binary, content: long, variant: long, is_unmarked: boolean>"
_SHARDS = """host string, shard long, is_split boolean, host_pages long, counted array<long>,
    rows array<struct<page_id: long, url: string, variant: long>>, blocks binary,
    variants array<struct<content: long, variant: long, is_unmarked: boolean>>"""


def store_shards(
    pages: DataFrame, use_markup: bool, most_pages: int, most_bytes: int
) -> DataFrame:
    """One row per shard: the `rows` dealt to it, and the `blocks` of its distinct `variants`.

    `counted` and `host_pages` are as the shard sees them, which is all unless its host `is_split`.
    The table is bucketed, so no join on the shard's key shuffles the pages a second time.
    """
    host = F.lower(F.nvl(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    pages = pages.select(
        F.col("page_id").cast("long"), "url", "html", host.alias("host")
    )
    fill = F.greatest(
        F.count("*") / most_pages, F.sum(F.octet_length("html")) / most_bytes
    )
    large = pages.groupBy("host").agg(F.ceil(fill).alias("shards")).filter("shards > 1")

    page = per_text(partial(_read_pages, use_markup=use_markup), "html", _PAGE)
    read = pages.withColumn("page", page).drop("html")
    shard = F.pmod(
        F.xxhash64("page_id", "url", "page.variant"), F.nvl("shards", F.lit(1))
    )
    dealt = join_skewed(read, materialize(large, "large-hosts"), "host", "left")
    width = min(partitions_for(pages), MOST_BUCKETS)
    shards = map_groups(
        dealt.withColumn("shard", shard), SHARD, _gather, _SHARDS, width
    )
    return materialize_bucketed(shards, SHARD, width, "shards")


def map_shards(
    shards: DataFrame, function: Callable[[pa.StructScalar], Columns], schema: str
) -> DataFrame:
    """Turn each shard into the columns of any number of rows, and hand back its memory."""
    columns = arrow_schema(schema)

    def one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                yield pa.record_batch(function(shard), columns)
                pa.default_memory_pool().release_unused()

    return shards.mapInArrow(one_by_one, schema)


class ShardIndex:
    """A suffix array over the tags and words of a shard's `pages`, with the `pages_per_run`."""

    def __init__(self, shard: pa.StructScalar, run_length: int) -> None:
        lines = zstandard.decompress(shard["blocks"].as_py()).split(b"\n")
        self.pages = [[Block(*fields) for fields in json.loads(line)] for line in lines]
        self.variants = shard["variants"].values.field("variant")
        parts = [
            part
            for page in self.pages
            for block in page
            for part in (block.tags, block.text)
        ]
        self._tokens = Words.between_spaces(pa.array(parts, pa.large_string()))
        self._page_starts = offsets_of([len(page) for page in self.pages])
        self._run_length = run_length
        page_lengths = span_sums(self._tokens.counts, 2 * self._page_starts)
        self._runs = Runs(self._tokens.encode()[1], page_lengths, run_length)
        self.pages_per_run = self._runs.pages(
            np.isin(self.variants, shard["counted"].values)
        )

    @cached_property
    def run_hashes(self) -> np.ndarray:
        """A name for each run that is the same in every shard."""
        starts = self._runs.firsts
        hashes = KarpRabin(self._tokens.hashes()).spans(
            starts, starts + self._run_length
        )
        return hashes.view(np.int64)

    def pages_per_block(self, pages_per_run: np.ndarray) -> list[np.ndarray]:
        """For each block of each page, the most pages whose shared runs cover its words."""
        tokens = self._tokens
        sharing = self._runs.most_around(pages_per_run)
        base = sharing.max(initial=0) + 1
        ascending = np.sort(tokens.owners * base + sharing) % base
        ends = tokens.offsets[2::2]
        words = tokens.counts[1::2]
        spread = ascending[ends - np.ceil(_COVERED_SHARE * words).astype(np.int64)]
        return np.split(spread, self._page_starts[1:-1])


def _read_pages(htmls: pa.Array, use_markup: bool) -> pa.Array:
    """Each page's blocks, compressed. Scripts, styles and attributes stay out of the shuffle."""
    compress = zstandard.ZstdCompressor(level=6).compress
    pages = []
    for html in htmls.to_pylist():
        blocks = read_blocks(html or "")
        if not use_markup:
            blocks = [
                block._replace(zone=Zone.UNMARKED, is_links=False) for block in blocks
            ]
        candidates = [blocks[number] for number in candidates_of(blocks)]
        line = json.dumps(blocks, ensure_ascii=False).encode()
        article = "\n".join(block.text for block in candidates).encode()
        pages.append(
            {
                "blocks": compress(line),
                "content": xxh64_intdigest(article) - 2**63,
                "variant": xxh64_intdigest(line) - 2**63,
                "is_unmarked": bool(candidates)
                and all(b.zone != Zone.ARTICLE for b in candidates),
            }
        )
    return pa.array(pages)


def _gather(dealt: pa.Table) -> Columns:
    """A shard's row. Its pages are compressed together, which stores their template only once."""
    blocks, contents, variants, unmarked = dealt["page"].combine_chunks().flatten()
    distinct, places = np.unique(variants, return_index=True)
    counted = distinct[np.unique(contents.take(places), return_index=True)[1]]
    lines = map(
        zstandard.ZstdDecompressor().decompress, blocks.take(places).to_pylist()
    )
    rows = dealt.select(["page_id", "url"]).append_column("variant", variants)
    listed = pa.table(
        {"content": contents, "variant": variants, "is_unmarked": unmarked}
    )
    return [
        dealt["host"][:1],
        dealt["shard"][:1],
        dealt["shards"][:1].is_valid(),
        [len(counted)],
        [counted],
        _as_one_list(rows),
        [zstandard.compress(b"\n".join(lines), level=9)],
        _as_one_list(listed.take(places)),
    ]


def _as_one_list(rows: pa.Table) -> pa.Array:
    return pa.ListArray.from_arrays(
        [0, len(rows)], rows.to_struct_array().combine_chunks()
    )
