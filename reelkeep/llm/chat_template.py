r"""Format and parse conversations with a chat template that prevents control token injection.

A turn consists of `<|im_start|>`, the percent-encoded role, a newline, the text, `<|im_end|>` and a
newline. In message text, an extra backslash is inserted wherever `<` and `|` are separated by zero
or more backslashes: `<|` becomes `<\|`. Escaped text therefore never contains a control token, and
all other text is unchanged.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.llm.tasks import prepare_session

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape any sequence that could be parsed as a control token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_turns(
    turns_df: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per conversation with its `keys`, formatted `text` and `loss_spans`.

    `turns_df` must have the key columns, `position`, `role` and `text`. A null role or text is
    treated as empty. Each loss span gives the `start` and `end` of an assistant message as
    zero-based code point offsets. `carried` lists passthrough columns with one value per
    conversation. A conversation's turns are aggregated into a single row, so they must fit in one.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(F.nvl("role", F.lit(""))), F.lit("\n")
    )
    body = escape(F.nvl("text", F.lit("")))
    formatted_df = turns_df.withColumns({"head": header, "body": body})

    ordered_window = Window.partitionBy(*keys).orderBy("position")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(
        running_window
    ) - len(TURN_END)
    turn = F.struct("end", F.concat("head", "body", F.lit(TURN_END)).alias("text"))
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    loss_span = F.when(F.col("role") == LOSS_ROLE, span)
    return (
        formatted_df.withColumn("end", end)
        .groupBy(*keys)
        .agg(
            *(F.min(name).alias(name) for name in carried),
            F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("text"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        body = unescape(F.substr(turn, F.length(header) + 2))
        return F.struct(role.alias("role"), body.alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def with_learned_texts(conversations_df: DataFrame) -> DataFrame:
    """Add a `learned_texts` column with the unescaped text of each span in `loss_spans`.

    Spans are sliced in Python because Spark would rescan the UTF-8 bytes from the start for each.
    """
    prepare_session(conversations_df.sparkSession)
    span_texts = F.arrow_udf(_extract_span_texts, "array<string>")("text", "loss_spans")
    extracted_df = conversations_df.withColumn("learned_texts", span_texts)
    return extracted_df.withColumn(
        "learned_texts", F.transform("learned_texts", unescape)
    )


def _extract_span_texts(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
    span_texts = (
        [text[span["start"] : span["end"]] for span in spans.as_py()]
        for text, spans in zip(map(str, texts), all_spans)
    )
    return pa.array(span_texts, pa.list_(pa.string()))
