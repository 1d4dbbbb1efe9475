"""Score texts by their marginal probability under a unigram model of subword pieces.

The model samples pieces independently until it emits the end token. A text's probability is the
sum over all its segmentations, computed with the forward algorithm in log space. Pieces never
cross word boundaries, so the sum factorises over words and each distinct word in the corpus is
scored once. Every byte is also a piece (byte fallback), so no text has zero probability.

The pieces and their initial scores come from an existing vocabulary. The scores are then fitted
to the corpus by expectation maximisation (EM) over all training words.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.kernels.arrays import lengths_to_offsets
from reelkeep.llm.kernels.lattice import Lattice, PieceTrie
from reelkeep.llm.kernels.words import Words, utf8_bytes
from reelkeep.llm.tasks import MAX_BATCH_BYTES, Columns, map_texts
from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import materialize

# End-of-text token. It is whitespace, so it cannot occur inside a word.
_END_TOKEN = "\n"
_WORD_SLICE_BYTES = 2**17
_MAX_BROADCAST_WORD_LENGTH = 64
_TOTAL_COLUMN_TYPES = {"n_known": "long", "log_counts": "double", "score": "double"}
_PARTIAL_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long,
    n_known long, log_counts double, score double, rare_words array<string>"""


def score_documents(
    documents: DataFrame,
    piece_scores: Mapping[bytes, float],
    held_out: Column,
    *,
    fitting_steps: int = 2,
    broadcast_words: int = 2**19,
) -> DataFrame:
    """Score every row of `documents` (`doc_id`, `text`), training on the rows not `held_out`.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (log10 probability under add-one smoothed token counts) and `score` (log10
    probability under the subword model). With no fitting steps, `piece_scores` is only normalised.

    Up to `broadcast_words` of the most frequent short words are broadcast and the rest are looked
    up with a join, so hot keys are never shuffled. This limit does not affect the results.

    A null text is treated as empty and has only the end token. Every row is counted and scored
    separately, including duplicates and rows with a null id. Rows where `held_out` is null are
    held out. With no training rows, `base_score` is 0. Other columns are not read.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.nvl(held_out, F.lit(True)).alias("held_out"),
        "text",
    )
    counts_df = _count_tokens(texts_df)
    model = _PieceModel.of(counts_df, piece_scores)
    for _ in range(fitting_steps):
        model = model.refitted()
    tokens_df = materialize(model.scored_tokens(), "scored-tokens")

    common_tokens = documents.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(tokens_df, broadcast_words)
    )
    score_batch = partial(_score_common_tokens, common=common_tokens)
    partial_df = map_texts(
        texts_df, score_batch, _PARTIAL_SCORE_SCHEMA, MAX_BATCH_BYTES
    )
    partial_df = materialize(
        partial_df.withColumn("row", F.monotonically_increasing_id()), "partly-scored"
    )
    scored_df = partial_df.join(
        _score_rare_tokens(partial_df, tokens_df), "row", "left"
    ).withColumns(
        {
            name: F.col(name) + F.nvl(f"rare_{name}", F.lit(0))
            for name in _TOTAL_COLUMN_TYPES
        }
    )

    train_tokens, vocab_size = tokens_df.selectExpr(
        "nvl(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    base_score = F.col("log_counts") - F.col("n_tokens") * np.log10(
        train_tokens + vocab_size + 1
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
    )


@dataclass(frozen=True)
class _PieceModel:
    """Subword piece log probabilities and the materialised token counts used to fit them."""

    counts: DataFrame
    trie: Broadcast
    prior: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, scores: Mapping[bytes, float]) -> "_PieceModel":
        """Build a model, dropping multi-word pieces and adding missing bytes at the minimum score."""
        min_score = min(scores.values(), default=0.0)
        pieces = {bytes([byte]): min_score for byte in range(256)}
        pieces |= {
            piece: score for piece, score in scores.items() if b" " not in piece[1:]
        }
        pieces.pop(b"", None)
        log_probs = np.array(list(pieces.values()), np.float64)
        log_probs -= np.logaddexp.reduce(log_probs)
        trie = counts_df.sparkSession.sparkContext.broadcast(PieceTrie(list(pieces)))
        return cls(counts_df, trie, np.exp(log_probs), log_probs)

    def refitted(self) -> "_PieceModel":
        """Return the model after one EM step. The prior's total weight is one count per piece."""
        trie = self.trie
        log_probs = self.log_probabilities

        def compute_expected_counts(batch: pa.RecordBatch) -> Columns:
            lattice = _build_lattice(trie.value, batch["text"])
            piece_counts = lattice.expected_uses(log_probs, batch["trained"].to_numpy())
            return [np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]]

        train_df = self.counts.filter("trained > 0").select("text", "trained")
        expected_df = map_texts(
            train_df,
            compute_expected_counts,
            "piece long, uses double",
            _WORD_SLICE_BYTES,
        )
        piece_ids, totals = expected_df.groupBy("piece").sum("uses").toArrow().columns
        piece_counts = len(self.prior) * self.prior
        piece_counts[piece_ids.to_numpy()] += totals.to_numpy()
        return _PieceModel(
            self.counts, trie, self.prior, np.log(piece_counts / piece_counts.sum())
        )

    def scored_tokens(self) -> DataFrame:
        """Return the token counts with each token's log10 probability added as `score`."""
        trie = self.trie
        log_probs = self.log_probabilities

        def score_batch(batch: pa.RecordBatch) -> Columns:
            log_marginals = _build_lattice(trie.value, batch["text"]).log_marginals(
                log_probs
            )
            return [*batch.columns, log_marginals / np.log(10)]

        schema = "text string, seen long, trained long, score double"
        return map_texts(self.counts, score_batch, schema, _WORD_SLICE_BYTES)


def _build_lattice(trie: PieceTrie, tokens: pa.Array) -> Lattice:
    space_prefixed = pc.if_else(
        pc.equal(tokens, _END_TOKEN), tokens, pc.binary_replace_slice(tokens, 0, 0, " ")
    )
    return trie.lattice(*utf8_bytes(space_prefixed))


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index in it, and the number of tokens per text."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    vocab, codes = words.encode()
    codes = np.insert(codes, words.offsets[1:], len(vocab))
    return pa.concat_arrays([vocab, pa.array([_END_TOKEN])]), codes, words.counts + 1


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    """Count each distinct token (`text`) in all rows (`seen`) and in training rows (`trained`)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        vocab, codes, lengths = _tokens(batch["text"])
        is_train = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), lengths)
        counts = (
            np.bincount(subset, minlength=len(vocab))
            for subset in (codes, codes[is_train])
        )
        return [vocab, *counts]

    schema = "text string, seen long, trained long"
    partial_counts_df = map_texts(
        texts_df.drop("doc_id"), count_batch, schema, MAX_BATCH_BYTES
    )
    counts_df = partial_counts_df.groupBy("text").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )
    return materialize(counts_df, "token-counts")


def _collect_frequent_tokens(tokens_df: DataFrame, max_tokens: int) -> pa.RecordBatch:
    """Collect short tokens seen at least 2^k times, for the smallest k that fits `max_tokens`."""
    short_df = tokens_df.filter(F.octet_length("text") <= _MAX_BROADCAST_WORD_LENGTH)
    count_bits = F.length(F.bin("seen"))
    min_bits, running_total = 65, 0
    for bits, num_tokens in sorted(
        short_df.groupBy(count_bits).count().collect(), reverse=True
    ):
        if (running_total := running_total + num_tokens) > max_tokens:
            break
        min_bits = bits
    frequent = (
        short_df.filter(count_bits >= min_bits)
        .select("text", *_token_totals())
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in frequent.columns], frequent.schema
    )


def _token_totals() -> list[Column]:
    """Return the contribution of one token occurrence to each per-document total."""
    train_count = F.col("trained")
    values = train_count > 0, F.log10(train_count + 1), F.col("score")
    return [
        value.cast(dtype).alias(name)
        for value, (name, dtype) in zip(values, _TOTAL_COLUMN_TYPES.items())
    ]


def _score_common_tokens(batch: pa.RecordBatch, common: Broadcast) -> Columns:
    vocab, codes, lengths = _tokens(batch["text"])
    common_codes = pc.index_in(common.value["text"], vocab)
    matched = common.value.filter(common_codes.is_valid())
    common_codes = common_codes.drop_null().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]

    totals = []
    for name in _TOTAL_COLUMN_TYPES:
        values = matched[name].to_numpy()
        lookup = np.zeros(len(vocab), values.dtype)
        lookup[common_codes] = values
        totals.append(np.add.reduceat(lookup[codes], starts))
    is_rare = np.isin(codes, common_codes, invert=True, kind="table")
    rare_offsets = lengths_to_offsets(np.add.reduceat(is_rare, starts))
    rare_words = pa.ListArray.from_arrays(rare_offsets, vocab.take(codes[is_rare]))
    return [batch["doc_id"], batch["held_out"], lengths, *totals, rare_words]


def _score_rare_tokens(partial_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    rare_df = partial_df.select("row", F.explode("rare_words").alias("text"))
    joined_df = join_skewed(rare_df, tokens_df.drop("seen"), "text").select(
        "row", *_token_totals()
    )
    return joined_df.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _TOTAL_COLUMN_TYPES)
    )
