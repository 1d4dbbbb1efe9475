"""End-to-end pipeline tests on a synthetic corpus with known bad documents for each filter."""

import pytest

import corpus_pipeline
from reelkeep.workspace import materialize
from tests.llm.support import (
    documents,
    generate_corrupted_text,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

BENCHMARK_ITEM = generate_prose("test item", 40)
CLEAN_DOCS = [
    (n, generate_prose(n, 1 + 4 * n, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 40)
]
LOW_QUALITY_DOCS = [
    (n, generate_corrupted_text(n, n - 150), "aa") for n in range(200, 260)
]
MIXED_LANGUAGE_DOCS = [
    (300, " ".join(generate_prose(300, 60, lang) for lang in ("aa", "bb", "cc")), None)
]
DUPLICATE_DOCS = [(301, *CLEAN_DOCS[50][1:]), (302, f"{CLEAN_DOCS[119][1]} Lle.", "cc")]
CONTAMINATED_DOCS = [
    (303, f"{generate_prose(303, 90)} {BENCHMARK_ITEM} {generate_prose(304, 90)}", "aa")
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + LOW_QUALITY_DOCS]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, data_dir):
    remaining = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + MIXED_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
    )
    docs_df = input_df = with_clashing_columns(documents(spark, remaining))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), rejected in zip(
        filters,
        [LOW_QUALITY_DOCS, MIXED_LANGUAGE_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS],
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        remaining = [row for row in remaining if row not in rejected]
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(docs_df.select("doc_id", "text", "lang"), remaining)
    assert {*collect_tuples(pack(spark, docs_df, data_dir).select("doc_id"))} == {
        row[:1] for row in CLEAN_DOCS
    }


@pytest.mark.parametrize(("stage", "rows"), [*enumerate([11, 7, 7, 11, 11])])
def test_each_stage_handles_edge_case_rows(spark, data_dir, stage, rows):
    result_df = corpus_pipeline.STAGES[stage][1](
        spark, documents(spark, make_edge_case_rows()), data_dir
    )
    assert (result_df.filter("start = 0") if stage == 4 else result_df).count() == rows


def test_pipeline_handles_empty_corpus(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.isEmpty() and "sequence_id" in result_df.columns
