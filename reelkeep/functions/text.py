"""Name normalization and tokenization. None of these functions applies Unicode normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-space character, or null for null input."""
    return F.trim(text) != ""


def normalize_name(name: Column) -> Column:
    """Lowercase the name and trim leading and trailing spaces."""
    return F.trim(F.lower(name))


def collapse_spaces(text: Column) -> Column:
    """Replace consecutive spaces with a single space."""
    return F.regexp_replace(text, " {2,}", " ")


def words(text: Column) -> Column:
    """Tokenize the lowercased text into maximal runs of letters, marks and numbers, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_WORD_CHARACTERS}]+"), 0)


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase the text and remove everything except letters, marks and numbers."""
    return F.regexp_replace(F.lower(text), f"[^{_WORD_CHARACTERS}]+", "")


def character_ngrams(text: Column, length: int) -> Column:
    """Return all n-grams of `length` code points, in order and including duplicates.

    The lookahead captures overlapping n-grams in a single pass. Taking substrings by position
    would rescan the UTF-8 bytes from the start for each n-gram.
    """
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
