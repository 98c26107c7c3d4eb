"""Words as runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def split_words(text: str) -> list[bytes]:
    """UTF-8 words of ``text``; ``bytes.split`` breaks at exactly these characters."""
    return text.encode().split()


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside lambda functions."""
    return F.transform(F.array(value), use)[0]
