"""Column-level transforms: names that hold any character, and header cleanup.

Headers can hold dots, spaces and accents, so every reference goes through
``quoted`` to stop Spark reading a dot as a struct field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Column by its literal name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def _rename_all(df: DataFrame, fn: Callable[[str], str], what: str) -> DataFrame:
    new_names = [fn(n) for n in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        if new in seen:
            raise ValueError(f"{what} makes headers {seen[new]!r} and {old!r} equal ({new!r})")
        seen[new] = old
    return df.toDF(*new_names)


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer spaces from every header; two headers that become equal are an error."""
    return _rename_all(df, lambda n: n.strip(" "), "trimming")


def rename_headers(df: DataFrame, fn: Callable[[str], str], what: str = "renaming") -> DataFrame:
    """Apply ``fn`` to every header; two headers that become equal are an error."""
    return _rename_all(df, fn, what)
