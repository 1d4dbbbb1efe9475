"""URL allow/block filtering by rules, falling back to host reputation from the link graph.

Trust propagates from trusted hosts along outgoing links (Gyöngyi, Garcia-Molina and Pedersen 2004),
and distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and
Raj 2006). Both are personalised PageRank scores and are computed in the same loop. Only built-in
Spark functions are used.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.fixed_point import fixed_point
from reelkeep.operators.joins import SaltedTable, join_skewed
from reelkeep.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Also match comments, scripts and styles so that links inside them are skipped.
_ANCHOR = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|a(\s[^<>]*))"
_ABSOLUTE_TARGET = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?(//[^\s"']+)"""
_NOFOLLOW_REL = r"""(?i)\srel\s*=\s*["']?[^"'=]*\b(?:nofollow|ugc|sponsored)\b"""


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The concatenated host and path, such as `example.com/en/`."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    damping: float = 0.85,
    min_distrust: float = 0.05,
) -> DataFrame:
    """Return each `page_id` with its `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    `pages` has `page_id`, `url` and `html`; other columns are ignored. The longest matching rule
    wins, with ties broken by the longer host and then in favour of blocking. If no rule matches, a
    page is blocked when its host's distrust is at least `min_distrust` and exceeds its trust. A
    host is a seed if the rules allow, or block, most of its known URLs (pages and link targets).

    A URL that is null or lacks `://` gets an empty host and path, is excluded from the graph, and
    is allowed. A null `html` has no links. Every input row produces a result, including duplicates
    and rows with a null id.
    """
    parsed = pages.select("page_id", "html", *_parse_host_and_path(F.col("url")))
    url_counts = materialize(_count_url_references(parsed, rules), "host-sightings")
    scores = propagate_trust(
        _build_host_links(url_counts), _select_seed_hosts(url_counts), damping=damping
    )

    with_rules = parsed.select(
        "page_id", "host", "path", _match_rule(rules).alias("fit")
    )
    scored = join_skewed(with_rules, scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("fit.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` that is a seed or a link endpoint.

    `links` has distinct (`source`, `target`) rows, and `seeds` distinct (`host`, `verdict`) rows.
    Each seed contributes 1, and each host splits the fraction `damping` of its score evenly among
    its neighbours. Scores are not normalised to sum to 1, so they do not shrink as the crawl grows.
    """
    both_directions = F.array(
        F.struct(
            _node(F.lit(ALLOW), "source"), _node(F.lit(ALLOW), "target").alias("next")
        ),
        F.struct(
            _node(F.lit(BLOCK), "target"), _node(F.lit(BLOCK), "source").alias("next")
        ),
    )
    edges = materialize(links.select(F.inline(both_directions)), "host-arcs")
    node_dfs = [
        seeds.select(_node(F.col("verdict"), "host"), F.lit(0), F.lit(1.0)),
        edges.select("node", F.lit(1), F.lit(0.0)),
        edges.select("next", F.lit(0), F.lit(0.0)),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("arcs", "value")]
    initial = (
        node_dfs[0].union(node_dfs[1]).union(node_dfs[2]).toDF("node", "arcs", "value")
    )
    initial = materialize(initial.groupBy("node").agg(*sum_exprs), "host-nodes")

    with SaltedTable(edges, "node", "next") as salted_edges:

        def propagate(scores: DataFrame) -> DataFrame:
            share = F.try_divide(damping * F.col("value"), "arcs").alias("share")
            contribs = salted_edges.join(scores.select("node", share)).select(
                "next", F.lit(0), "share"
            )
            return initial.union(contribs).groupBy("node").agg(*sum_exprs)

        converged = fixed_point(initial, propagate, tolerance)
    verdict_by_score = {"trust": ALLOW, "distrust": BLOCK}
    return converged.groupBy(F.col("node.host").alias("host")).agg(
        *(
            F.sum(
                F.when(F.col("node.verdict") == verdict, F.col("value")).otherwise(0.0)
            ).alias(name)
            for name, verdict in verdict_by_score.items()
        )
    )


def _node(verdict: Column, host_col: str) -> Column:
    """Build a host's node key in the trust graph or the reversed distrust graph."""
    return F.struct(verdict.alias("verdict"), F.col(host_col).alias("host")).alias(
        "node"
    )


def _parse_host_and_path(url: Column) -> list[Column]:
    host, path = (
        F.nvl(F.regexp_extract(url, _HOST_AND_PATH, n), F.lit("")) for n in (1, 2)
    )
    return [
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `rule` and `verdict` matching the `host` and `path` columns, or null if none."""
    host, path = F.col("host"), F.col("path")
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the rule for {rule.name} must {ALLOW} or {BLOCK}")
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        best_match = best_match.when(matches, F.struct(*fields))
    return best_match


def _count_url_references(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Count referenced `urls` by `source` host, referenced `host` and rule `verdict`.

    A page references its own URL and its links, except those marked nofollow, ugc or sponsored.
    """
    anchors = F.regexp_extract_all("html", F.lit(_ANCHOR), 2)
    anchors = F.filter(
        anchors, lambda tag: tag.contains("//") & ~tag.rlike(_NOFOLLOW_REL)
    )

    def parse_href(tag: Column) -> Column:
        url = F.concat(F.lit(":"), F.regexp_extract(tag, _ABSOLUTE_TARGET, 1))
        return F.struct(*_parse_host_and_path(url))

    refs = F.array_append(
        F.nvl(F.transform(anchors, parse_href), F.array()), F.struct("host", "path")
    )
    urls = pages.filter("host != ''").select(
        F.col("host").alias("source"), F.inline(refs)
    )
    verdict = _match_rule(rules)["verdict"].alias("verdict")
    per_host = urls.filter("host != ''").groupBy("source", "host", verdict)
    return per_host.agg(F.count("*").alias("urls"))


def _build_host_links(url_counts: DataFrame) -> DataFrame:
    return (
        url_counts.filter("source != host")
        .selectExpr("source", "host AS target")
        .distinct()
    )


def _select_seed_hosts(url_counts: DataFrame) -> DataFrame:
    def is_majority(verdict: str) -> Column:
        return 2 * F.sum(F.when(F.col("verdict") == verdict, F.col("urls"))) > F.sum(
            "urls"
        )

    verdict = F.when(is_majority(ALLOW), ALLOW).when(is_majority(BLOCK), BLOCK)
    return url_counts.groupBy("host").agg(verdict.alias("verdict")).dropna()
