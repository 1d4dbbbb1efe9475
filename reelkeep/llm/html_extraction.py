"""Extract the main text of web pages by removing boilerplate that repeats across a host.

The tags and words of a host's pages are concatenated and indexed in a suffix array to find long
substrings that recur on distinct pages. Blocks covered by these substrings are the host's template.

Repetition alone is not enough: a host may have a single page, user comments are unique, and
authors repeat themselves. The markup therefore sets the repetition threshold for dropping a block:
zero if it is marked as boilerplate or lies outside a marked article, two pages if the page has no
semantic markup, and most of the host's pages if it is inside an article.

A large host is hash-partitioned into shards of bounded size, each with its own suffix array, and
Spark sums the page counts of their runs (token n-grams, one per suffix array interval). The result
matches that of a single suffix array over the whole host. Where the two-page threshold can apply,
all runs are shuffled, keyed by their 64-bit hashes. For a host that marks all its articles, only
the frequent runs are shuffled (following Savasere, Omiecinski and Navathe 1995).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.host_shards import (
    SHARD_KEYS,
    ShardIndex,
    map_shards,
    materialize_shards,
)
from reelkeep.llm.kernels.main_text import (
    MIN_PAGES_IN_ARTICLE,
    MAX_PAGE_SHARE,
    main_text,
)
from reelkeep.llm.tasks import Columns
from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import materialize

# A shard may skip reporting a run that occurs on at most this fraction of its pages.
_QUIET_SHARE = 0.25
_RUN_KEYS = ["host", "run"]
_RUN_COUNT_SCHEMA = "host string, shard long, run long, pages long"
_RESULT_SCHEMA = (
    "page_id long, url string, text string, n_blocks int, n_repeated int, n_kept int"
)


def extract_main_text(
    pages: DataFrame,
    *,
    min_repeat: int = 8,
    use_markup: bool = True,
    shard_pages: int = 512,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and block counts: `n_blocks` (total),
    `n_repeated` (dropped because they repeat across the host) and `n_kept`.

    Only the `page_id`, `url` and `html` columns of `pages` are read. A repeat spans at least
    `min_repeat` tags and words. Blocks are kept or dropped whole, and joined with newlines. If
    `use_markup` is false, only repetition is used. A shard holds about `shard_pages` pages, or
    fewer if their HTML would exceed `shard_bytes`; neither setting affects the result.

    Pages with the same article are counted once. A page that would lose over 80% of its text to
    overlap with a few other pages is treated as a near-duplicate and keeps that text. A null `html`
    produces empty text. Pages whose URL is null or has no host are grouped as one host. Every
    input row produces an output row, including duplicates and rows with a null id.
    """
    shards = materialize_shards(pages, use_markup, shard_pages, shard_bytes)
    split_shards = shards.filter("is_split").drop("host_pages", "counted")
    if not split_shards.isEmpty():
        shard_stats = materialize(_compute_shard_stats(split_shards), "host-census")
        repeats = _find_cross_shard_repeats(split_shards, shard_stats, min_repeat)
        enriched = split_shards.join(
            materialize(shard_stats.join(repeats, SHARD_KEYS, "left"), "repeats"),
            SHARD_KEYS,
        )
        shards = enriched.unionByName(
            shards.filter("NOT is_split"), allowMissingColumns=True
        )
    return map_shards(
        shards, partial(_remove_boilerplate, min_repeat=min_repeat), _RESULT_SCHEMA
    )


def _compute_shard_stats(shards: DataFrame) -> DataFrame:
    """Return each shard's `counted` variants, along with its host's distinct page count
    (`host_pages`) and whether the host has pages without article markup (`has_unmarked`).
    """
    distinct_contents = (
        shards.select(*SHARD_KEYS, F.inline("variants"))
        .groupBy("host", "content")
        .agg(
            F.min(F.struct("variant", "shard")).alias("least"),
            F.max("is_unmarked").alias("any"),
        )
    )
    counted_variants = distinct_contents.groupBy("host", "least.shard").agg(
        F.collect_list("least.variant").alias("counted"), F.max("any").alias("any")
    )
    host_stats = counted_variants.groupBy("host").agg(
        F.sum(F.size("counted")).alias("host_pages"), F.max("any").alias("has_unmarked")
    )
    all_shards = shards.select(*SHARD_KEYS).join(counted_variants, SHARD_KEYS, "left")
    all_shards = all_shards.select(
        *SHARD_KEYS, F.nvl("counted", F.array()).alias("counted")
    )
    return join_skewed(all_shards, host_stats, "host")


def _find_cross_shard_repeats(
    shards: DataFrame, shard_stats: DataFrame, min_repeat: int
) -> DataFrame:
    """Return, per shard, the `repeats` that may reach a threshold host-wide but not locally.

    Each is a `run` with a possibly partial `pages` count that suffices to check the threshold. The
    list is bounded by the shard's own runs plus those on at least half of the host's pages, which
    number at most twice the runs of an average page.
    """
    count_runs = partial(_count_shard_runs, min_repeat=min_repeat)
    run_counts = materialize(
        map_shards(shards.join(shard_stats, SHARD_KEYS), count_runs, _RUN_COUNT_SCHEMA),
        "shard-runs",
    )
    host_stats = shard_stats.select("host", "host_pages", "has_unmarked").distinct()
    totals = join_skewed(
        _sum_pages_per_run(run_counts).filter("pages > 1"), host_stats, "host"
    )
    totals = materialize(totals, "host-runs")
    cross_shard_runs = join_skewed(
        run_counts.filter("pages < 2").drop("pages"), totals, _RUN_KEYS
    )

    pages = F.col("pages")
    host_pages = F.col("host_pages")
    frequent_runs = totals.filter(pages >= (MAX_PAGE_SHARE - _QUIET_SHARE) * host_pages)
    is_below_threshold = (pages < MAX_PAGE_SHARE * host_pages) | (
        pages < MIN_PAGES_IN_ARTICLE
    )
    borderline_runs = frequent_runs.filter(is_below_threshold & ~F.col("has_unmarked"))
    to_recount = borderline_runs.groupBy("host").agg(
        F.collect_list("run").alias("asked")
    )
    to_recount = materialize(
        join_skewed(shard_stats, to_recount, "host"), "runs-in-doubt"
    )
    recounted = _sum_pages_per_run(
        map_shards(shards.join(to_recount, SHARD_KEYS), count_runs, _RUN_COUNT_SCHEMA)
    )

    repeat = F.struct("run", "pages")
    resolved_counts = frequent_runs.select(*recounted.columns).union(recounted)
    host_repeats = resolved_counts.groupBy("host").agg(
        F.collect_list(repeat).alias("repeats")
    )
    shard_repeats = join_skewed(shard_stats, host_repeats, "host").select(
        *SHARD_KEYS, F.inline("repeats")
    )
    all_repeats = shard_repeats.union(cross_shard_runs.select(*shard_repeats.columns))
    return all_repeats.groupBy(*SHARD_KEYS).agg(F.collect_list(repeat).alias("repeats"))


def _sum_pages_per_run(run_counts: DataFrame) -> DataFrame:
    return run_counts.groupBy(*_RUN_KEYS).agg(F.sum("pages").alias("pages"))


def _count_shard_runs(shard: pa.StructScalar, min_repeat: int) -> Columns:
    """Count pages for the runs in `asked` if present, otherwise for all candidate runs."""
    index = ShardIndex(shard, min_repeat)
    runs = index.run_hashes
    page_counts = index.pages_per_run
    if "asked" in shard:
        mask = np.isin(runs, shard["asked"].values)
    else:
        mask = (page_counts > _QUIET_SHARE * len(shard["counted"])) | shard[
            "has_unmarked"
        ].as_py()
    return [
        *(pa.repeat(shard[key], mask.sum()) for key in SHARD_KEYS),
        runs[mask],
        page_counts[mask],
    ]


def _remove_boilerplate(shard: pa.StructScalar, min_repeat: int) -> Columns:
    index = ShardIndex(shard, min_repeat)
    pages_per_run = index.pages_per_run
    if "repeats" in shard and shard["repeats"].is_valid:
        runs, page_counts = (
            shard["repeats"].values.sort("descending", by="pages").flatten()
        )
        host_page_counts = (
            page_counts.take(pc.index_in(index.run_hashes, runs))
            .fill_null(0)
            .to_numpy()
        )
        pages_per_run = np.maximum(pages_per_run, host_page_counts)
    extract_text = partial(main_text, host_pages=shard["host_pages"].as_py())
    results = list(map(extract_text, index.pages, index.pages_per_block(pages_per_run)))
    page_ids, urls, variants = shard["rows"].values.flatten()
    row_results = (
        results[idx] for idx in pc.index_in(variants, index.variants).to_pylist()
    )
    return [page_ids, urls, *map(list, zip(*row_results))]
