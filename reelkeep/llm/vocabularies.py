"""Load pretrained tokenizer files. Tokenizers are never trained or modified here."""

import os
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Unigram scores are log probabilities and never get this low, so lower scores are BPE merge ranks.
_MIN_LOG_PROBABILITY = -100


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to `$TOKENIZER_DIR`.

    The file is read on the driver and shipped to the tasks, so executors need no local copy.
    """
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_piece_scores(path: Path | str) -> dict[bytes, float]:
    """Map a SentencePiece model's non-special pieces, encoded as UTF-8, to their log weights.

    The word-start marker is replaced with a space. A BPE model only ranks its pieces, so its ranks
    are converted to weights using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        id for id in range(len(model)) if not any(check(id) for check in special_checks)
    ]
    scores = np.array([model.get_score(id) for id in ids])
    if scores.min() < _MIN_LOG_PROBABILITY:
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    pieces = (model.id_to_piece(id).replace(_WORD_START, " ").encode() for id in ids)
    return dict(zip(pieces, scores.tolist()))
