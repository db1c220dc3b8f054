"""Splitting texts into words inside Spark."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The runs of characters between ``separators``; an empty array for null and blank texts.

    Splitting a trimmed text is about ten times faster than extracting its words by a pattern.
    """
    inner = F.btrim(text, F.lit(separators))
    between = "[" + "".join(f"\\x{ord(c):02x}" for c in separators) + "]+"
    return F.when(inner != "", F.split(inner, between)).otherwise(F.array().cast("array<string>"))
