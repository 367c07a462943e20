"""Chains of single-key equi-joins in USING form.

USING joins keep one copy of the key: for a left join it is the left side's value, for a
full outer join the two sides' values coalesced. NULL keys never match. Repeated keys on
either side multiply rows, which is what the denormalised tables want.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_chain(base: DataFrame, steps: Sequence[tuple[DataFrame, str]], how: str) -> DataFrame:
    """Join ``base`` with each ``(table, key)`` in order, all with the same join type.

    A later key may come from an earlier step's table (a snowflake), as the category id
    of a price tier does.
    """
    out = base
    for table, key in steps:
        out = out.join(table, [key], how)
    return out
