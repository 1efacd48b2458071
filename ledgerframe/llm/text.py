"""Text normalization and word tokenization helpers shared by the corpus operators.

Null text is treated as an empty string. A word is a run of characters other than ASCII whitespace,
matching ``bytes.split()`` on the UTF-8 encoded text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_count,
    split,
    translate,
    xxhash64,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def whole_text(text: Column | str) -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def text_bytes(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return whole_text(text).cast("binary")


def text_key(text: Column | str) -> Column:
    """Return a content hash that distinguishes texts sharing a document id."""
    return xxhash64(whole_text(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return regexp_count(whole_text(text), lit(f"[^{_WHITESPACE_CHARS}]+")).cast("long")


def first_words(text: Column | str, num_words: Column) -> Column:
    """Truncate the text after ``num_words`` words, preserving the original whitespace."""
    spaced_words = split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])")
    return array_join(F.slice(spaced_words, 1, num_words.cast("int")), "")
