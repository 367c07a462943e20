"""Field extraction from free-text columns: addresses, branch codes, quantity tiers.

Each returns plain Columns, so a whole table is split in one projection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from partsflow.functions.arrays import array_drop_last, array_item, array_last, array_to_text
from partsflow.functions.parsing import lenient_int


def split_address(address: Column) -> tuple[Column, Column, Column]:
    """Split ``street, STATE POSTAL`` by position into (postal code, state, rest).

    The address is split on every comma, keeping empty pieces. The last piece, with outer
    spaces removed, is split on single spaces: its last token is the postal code and the
    earlier tokens, joined by one space, are the state (so ``Q. ROO`` stays whole). The
    rest is the earlier comma pieces joined by one space, untouched. Without a comma the
    rest is ``''``. A NULL address gives a NULL postal code and ``''`` for the others.
    """
    pieces = F.split(address, ",")
    tail_tokens = F.split(F.trim(array_last(pieces)), " ")
    postal = array_last(tail_tokens)
    state = array_to_text(array_drop_last(tail_tokens), " ")
    rest = array_to_text(array_drop_last(pieces), " ")
    return postal, state, rest


def prefix_before(c: Column, sep: str = "-") -> Column:
    """Text before the first ``sep``, as it is; the whole value when ``sep`` is absent."""
    return F.substring_index(c, sep, 1)


def range_bounds(c: Column, sep: str = "-") -> tuple[Column, Column]:
    """Split a tier such as ``'26 - 50'`` on every ``sep`` into two lenient ints.

    Only the first two pieces are read, so ``'51+'`` gives (NULL, NULL), ``'76'`` gives
    (76, NULL) and ``'-5 - 10'`` gives (NULL, 5).
    """
    pieces = F.split(c, re.escape(sep))
    return lenient_int(array_item(pieces, 0)), lenient_int(array_item(pieces, 1))
