"""Test that the operators' Spark tasks tolerate invalid UTF-8 and executor loss."""

from pyspark.sql import functions as F

from reelkeep import workspace
from reelkeep.llm.language_model import score_documents
from reelkeep.llm.queries import pack_documents
from reelkeep.llm.simhash import cluster_by_simhash
from tests.llm.support import documents, generate_prose
from tests.support import assert_same_rows, make_df, collect_tuples
from tests.test_lost_executors import simulate_executor_loss


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text deliberately contains a truncated UTF-8 sequence.
    corrupted_df = make_df(
        spark, "doc_id long, text binary", [(1, b"cut \xe2\x82 off")]
    )
    corrupted_df = corrupted_df.withColumn("text", F.col("text").cast("string"))
    expected_df = pack_documents(documents(spark, [(1, "cut � off")]))
    assert collect_tuples(pack_documents(corrupted_df)) == collect_tuples(expected_df)


def test_results_are_unchanged_by_executor_loss_after_each_materialization(
    spark, monkeypatch
):
    docs_df = documents(
        spark,
        [
            (n, f"{generate_prose(n % 7, 600)} {generate_prose(n, 2)}")
            for n in range(40)
        ],
    )
    operators = [
        lambda: cluster_by_simhash(docs_df),
        lambda: score_documents(
            docs_df, {}, F.lit(False), fitting_steps=1, broadcast_words=50
        ),
    ]
    expected = [collect_tuples(operator()) for operator in operators]
    write_and_read = workspace._write_and_read

    def materialize_with_executor_loss(*args):
        materialized = write_and_read(*args)
        simulate_executor_loss(spark)
        return materialized

    monkeypatch.setattr(workspace, "_write_and_read", materialize_with_executor_loss)
    for operator, expected_rows in zip(operators, expected):
        assert_same_rows(operator(), expected_rows)
