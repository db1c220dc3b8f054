"""List functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pluck(array_col: Column | str, field: str) -> Column:
    """One field of every struct in an array, in order; a null element gives a null field."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return c.getField(field)


def list_text(array_col: Column | str) -> Column:
    """A list as text ``[a, b]``: null elements print as ``null``, empty is ``[]``, null stays null.

    The text is lossy on purpose (``['a, b']`` and ``['a', 'b']`` print alike); it is the flat
    form the survey tables store.
    """
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return c.cast("string")
