"""Lenient parsing of exported text into numbers and dates.

The exports hold numbers and dates as text with noise (``12.0``, `` 7 ``, ``NA``,
``dd/MM/yyyy``). These expressions never raise, whatever the session's ANSI setting:
a value that does not fit the expected shape becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# [sign]digits with an optional fraction; group 1 is the integer part.
LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Plain decimal money: digits, optionally a point and one or two decimals.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
# A calendar date written yyyy-MM-dd, in years 0001 to 9999.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def lenient_int(c: Column) -> Column:
    """Text to int: outer spaces removed, fraction truncated toward zero.

    ``'12.0'`` -> 12, ``'-3.7'`` -> -3, ``'5.'`` -> 5; ``'1e3'``, ``'abc'``, ``''`` and
    values outside the 32-bit range -> NULL.
    """
    # Text of another shape gives '', which is no number.
    return F.regexp_extract(F.trim(c), LENIENT_INT_PATTERN, 1).try_cast("int")


def price_decimal(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """Text to decimal money: outer spaces removed, digits with up to two decimals."""
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(PRICE_PATTERN), trimmed.try_cast(f"decimal({precision},{scale})"))


def float32(c: Column) -> Column:
    """Text to a 32-bit float; NULL when malformed, such as ``'NA'``."""
    return c.try_cast("float")


def iso_date(c: Column) -> Column:
    """Text written yyyy-MM-dd to a date; NULL for other layouts or impossible dates.

    Year 0000 counts as unreadable: it has no place in the calendar the exports use, and
    most consumers (Python's ``datetime`` among them) cannot hold it.
    """
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def month_start(d: Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(d, "month")
