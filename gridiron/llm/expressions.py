"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: blank, tab, line feed, vertical tab, form feed
#: and carriage return. Everything else belongs to words.
WHITE = r"[\x20\x09-\x0D]+"
_WHITE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the
    body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_WHITE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE))
