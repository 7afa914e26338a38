"""Tokenising helpers, all expressed with Spark's regex split and array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Separators of the topic-model tokeniser: whitespace and . , ! ; ? : " '
WORD_SEPARATORS = r"""[\s.,!;?:"']+"""
# A kept topic-model token: Unicode letters only.
LETTERS_ONLY = r"^\p{L}+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def split_on_spaces(text: ColumnOrName) -> Column:
    """Split on each single space, dropping trailing empty pieces.

    ``''`` gives ``['']``, a text of only spaces gives ``[]``, and leading or
    inner empty pieces stay.  NULL stays NULL.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(trimmed == "", _empty_strings())
        .otherwise(F.split(trimmed, " "))
    )


def split_whitespace_chars(text: ColumnOrName, lower: bool = True) -> Column:
    """Lower-case (optionally) and split at each single whitespace character.

    Empty pieces at the start and between adjacent whitespace stay, trailing
    empty pieces are dropped; ``''`` gives ``['']``.
    """
    t = _col(text)
    if lower:
        t = F.lower(t)
    stripped = F.regexp_replace(t, r"\s+$", "")
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(stripped == "", _empty_strings())
        .otherwise(F.split(stripped, r"\s"))
    )


def split_on_whitespace_runs(text: ColumnOrName) -> Column:
    """Trim, then split on runs of whitespace; a blank text gives ``[]``."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(t.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.filter(F.split(t, r"\s+"), lambda x: x != "")
    )


def letter_tokens(text: ColumnOrName, min_len: int = 3) -> Column:
    """Topic-model tokens: split on whitespace and ``. , ! ; ? : " '``,
    lower-case, keep tokens of Unicode letters only with length >= min_len.

    A token holding a digit, hyphen, ``#`` or ``@`` is dropped whole.
    """
    pieces = F.transform(F.split(_col(text), WORD_SEPARATORS), F.lower)
    return F.filter(pieces, lambda x: x.rlike(LETTERS_ONLY) & (F.length(x) >= min_len))


def term_tokens(text: ColumnOrName) -> Column:
    """Lower-cased tokens split on runs of characters that are neither
    letters nor digits (so ``#Kafka`` and ``Java.`` give kafka and java)."""
    pieces = F.split(F.lower(_col(text)), r"[^\p{L}\p{Nd}]+")
    return F.filter(pieces, lambda x: x != "")
