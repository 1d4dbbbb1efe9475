"""Test suffix arrays against a naive sort, and main text extraction on synthetic pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelkeep.llm.html_extraction import extract_main_text
from reelkeep.llm.kernels.html_blocks import Zone, parse_blocks
from reelkeep.llm.kernels.suffix_array import NgramIndex, build_suffix_array
from reelkeep.llm.queries import page_texts
from reelkeep.llm.tables import Corpus
from tests.llm.support import generate_prose, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=20)


def line(seed, num_words=20):
    return " ".join(generate_prose(seed, num_words).split())


def wrap_in_divs(*blocks):
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_page_texts(spark, pages, **options):
    rows = [(n, f"https://{host}/{n}", page) for n, (host, page) in enumerate(pages)]
    result_df = extract_main_text(make_df(spark, PAGES_SCHEMA, rows), **options)
    return [
        text for _, text in sorted(collect_tuples(result_df.select("page_id", "text")))
    ]


@settings(deadline=None, database=None)
@given(TOKEN_LISTS, st.integers(1, 25))
def test_suffix_array_is_sorted_to_requested_depth(tokens, depth):
    suffixes, is_group_start = build_suffix_array(np.array(tokens, np.int64), depth)
    prefixes = [tokens[start : start + depth] for start in suffixes]
    assert prefixes == sorted(
        tokens[start : start + depth] for start in range(len(tokens))
    )
    assert is_group_start.tolist() == [
        a != b for a, b in zip(prefixes, [None, *prefixes])
    ]


@settings(deadline=None, database=None)
@given(st.lists(TOKEN_LISTS, min_size=1, max_size=4), st.integers(1, 5))
def test_ngram_frequency_counts_distinct_pages(pages, ngram_size):
    ngrams_by_page = [
        [page[n : n + ngram_size] for n in range(len(page) - ngram_size + 1)]
        for page in pages
    ]
    expected = [
        max(
            (
                sum(ngram in other for other in ngrams_by_page)
                for ngram in covering_ngrams
            ),
            default=1,
        )
        for page, page_ngrams in zip(pages, ngrams_by_page)
        for covering_ngrams in (
            page_ngrams[max(n - ngram_size + 1, 0) : n + 1] for n in range(len(page))
        )
    ]
    tokens = np.array(sum(pages, []), np.int64)
    lengths = np.array([*map(len, pages)])
    index = NgramIndex(tokens, lengths, ngram_size)
    assert (
        index.most_around(index.pages(np.ones(len(pages), bool))).tolist() == expected
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n <b>b</b>c<br>d &amp;lt; &#233;&nbsp;<p>e", ["a bc d &lt; é", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2</span></div>3', ["1 < 2", "3"]),
        (
            '<p>a <span class="ad">buy</span>b<button>go</button></p><p hidden>c<p>d',
            ["a b", "d"],
        ),
        (
            '<ul><li class="share">a<li>b</ul><div id="topComments"><div>c</div>d</div>e',
            ["b", "e"],
        ),
        ('<body class="sidebar"><div class="has-sidebar header-less">a</div>', ["a"]),
        (
            '<form><p>a</p><main class="x"><svg/><P CLASS=comments-open>b</main></form>',
            ["b"],
        ),
        ("a<![bad x]><?y?>b&#" + "0" * 5000 + "99;&#" + "9" * 5000, ["abc\ufffd"]),
        ("<div>" * 5000 + "deep" + "</i>" * 5000 + "<a href='", ["deep"]),
        *(
            ("cut off" + start * 200_000, ["cut off"])
            for start in ("<a ", "<a b='", "<!--", "</")
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parse_blocks_tolerates_malformed_html(page, expected):
    assert [
        block.text for block in parse_blocks(page) if block.zone < Zone.FURNITURE
    ] == expected


def test_detects_unmarked_boilerplate_by_repetition_within_host(spark):
    def make_page(n):
        return wrap_in_divs(
            line("top"), line(n), "Share", f"{line('legal', 30)} {n}", line(-n - 1)
        )

    pages = [("a.test", make_page(n)) for n in range(6)] + [("b.test", make_page(6))]
    actual = extract_page_texts(spark, pages)
    assert actual[:6] == [f"{line(n)}\n{line(-n - 1)}" for n in range(6)]
    assert actual[6].startswith(line("top"))


def test_excludes_unique_text_outside_headline_content_region(spark):
    def make_page(n):
        sections = wrap_in_divs(
            *(f"<p>{line(f'{n} {size}', size)}</p>" for size in (90, 10))
        )
        story = f"<div><h1>Title {n}</h1><p>Lead {n}</p></div>{sections}"
        return wrap_in_divs(
            line("top"), line(f"teaser {n}"), story, wrap_in_divs(line(f"reply {n}"))
        )

    expected = [
        f"Title {n}\nLead {n}\n{line(f'{n} 90', 90)}\n{line(f'{n} 10', 10)}"
        for n in (0, 1)
    ]
    assert (
        extract_page_texts(spark, [("a.test", make_page(n)) for n in (0, 1)])
        == expected
    )


def test_preserves_text_of_duplicate_and_near_duplicate_pages(spark):
    story = [line(f"story {n}") for n in range(9)]
    bodies = [story, story, [*story, "A late note"], *([line(n)] for n in range(6))]
    pages = [("a.test", wrap_in_divs(line("top", 10), *body)) for body in bodies]
    assert extract_page_texts(spark, pages) == ["\n".join(body) for body in bodies]


def test_removes_repeated_article_text_only_if_on_most_pages(spark):
    bodies = [[f"Title {n}", line(n, 60), *[line("quote")] * (n < 3)] for n in range(8)]
    pages = [
        f"<header>Site</header><nav><a>Home</a></nav><div>{line(-n - 1)}</div><article><h1>{title}"
        f"</h1>{wrap_in_divs(*rest, line('notice'))}<div class=comments>{line(n + 50)}</div></article>"
        for n, (title, *rest) in enumerate(bodies)
    ]
    assert extract_page_texts(spark, [("a.test", page) for page in pages]) == [
        *map("\n".join, bodies)
    ]


def test_large_host_is_split_across_partitions(spark, as_if_large):
    rows = [
        (n, f"http://a.test/{n}", wrap_in_divs(line("top"), line(n)))
        for n in range(400)
    ]
    result_df = extract_main_text(make_df(spark, PAGES_SCHEMA, rows), shard_pages=50)
    assert_same_rows(
        result_df.select("page_id", "text"), [(n, line(n)) for n in range(400)]
    )
    assert result_df.select(F.spark_partition_id()).distinct().count() > 2


@pytest.mark.parametrize("shard_pages", [2, 20])
def test_sharded_extraction_matches_unsharded(spark, as_if_large, shard_pages):
    def make_paired_page(n):
        return wrap_in_divs(line("top"), line(n, 60), line(f"pair {n // 2}"))

    def make_article(n, timestamp=0):
        notices = [
            line(f"{k} notice", 40) for k in range(40) if (n + k) % 40 < 29 + k % 2
        ]
        return f"<nav>{timestamp}</nav><article>{wrap_in_divs(line(n, 300), *notices)}</article>"

    pages = [("a.test", make_paired_page(n)) for n in range(60)] + [
        ("b.test", make_article(n)) for n in range(40)
    ]
    pages += [("b.test", make_article(0, timestamp % 50)) for timestamp in range(100)]
    pages += [("a.test", wrap_in_divs(line("top"), line("copied")))] * 30 + [
        ("a.test", None)
    ] * 30
    actual = extract_page_texts(spark, pages, shard_pages=shard_pages)
    assert actual == extract_page_texts(spark, pages)
    assert actual[:60] == [line(n, 60) for n in range(60)]
    assert actual[200:] == [line("copied")] * 30 + [""] * 30
    notice_counts = [
        sum(line(f"{k} notice", 40) in text for text in actual[60:100])
        for k in range(40)
    ]
    assert notice_counts == [29, 0] * 20


def test_returns_text_for_every_edge_case_row(spark):
    long_text = line("long", 300_000)
    rows = [
        (1, None, None),
        (None, "no host", "plain"),
        (3, "http://a.test", f"<p>{long_text}"),
    ]
    rows += [(4, "http://b.test", "")] * 2
    result_df = extract_main_text(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows))
    )
    expected = [
        (*row[:2], text) for row, text in zip(rows, ["", "plain", long_text, "", ""])
    ]
    assert_same_rows(result_df.select("page_id", "url", "text"), expected)
    assert extract_page_texts(spark, []) == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_tuples(Corpus(spark, sample_dir).pages):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    result_df = page_texts(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_same_rows(result_df, expected)
