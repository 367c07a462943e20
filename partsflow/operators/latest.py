"""Keep the newest row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]) -> DataFrame:
    """Per ``keys``, all values of the row that is greatest in ``newest_by``.

    One aggregation with a partial step, so a key with very many rows sends one row per
    task. Rows equal in ``keys`` and ``newest_by`` should be copies. Applying it to its own
    results, in any grouping, gives the same rows as applying it once to everything.
    """
    values = [c for c in rows.columns if c not in keys]
    newest = F.max_by(F.struct(*values), F.struct(*newest_by)).alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*").select(*rows.columns)
