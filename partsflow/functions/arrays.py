"""Array helpers that are safe under ANSI evaluation (no error past the end)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_item(a: Column, index: int) -> Column:
    """Element at a zero-based index; NULL past the end."""
    return F.get(a, index)


def array_last(a: Column) -> Column:
    """Last element; NULL for an empty or NULL array."""
    return F.try_element_at(a, F.lit(-1))


def array_drop_last(a: Column) -> Column:
    """All but the last element; one element gives an empty array."""
    return F.slice(a, 1, F.greatest(F.array_size(a) - 1, F.lit(0)))


def array_to_text(a: Column, sep: str = " ") -> Column:
    """Join elements with ``sep``; a NULL array gives ``''`` rather than NULL."""
    return F.concat_ws(sep, a)
