"""Text cleaning used by the curated layer.

Curation is deliberately narrow: only the ten acute vowels fold and only line feeds are
deleted. ``ñ``, ``ü``, other accents, carriage returns and spaces are kept, and there is
no Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten acute vowels and the plain vowels they fold to, position by position.
ACUTE_VOWELS = "áéíóúÁÉÍÓÚ"
PLAIN_VOWELS = "aeiouAEIOU"
LINE_FEED = "\n"

_CURATE_TABLE = str.maketrans(ACUTE_VOWELS, PLAIN_VOWELS, LINE_FEED)


def curate_text(c: Column) -> Column:
    """Fold acute vowels and delete line feeds in one pass.

    ``translate`` drops characters of its source set that have no counterpart, so one
    call does both jobs. NULL stays NULL. It looks up every character by itself, so text of
    single-byte characters without a line feed, as most ids and numbers are, passes as it is.
    """
    plain = (F.octet_length(c) == F.char_length(c)) & ~F.contains(c, F.lit(LINE_FEED)) & F.is_valid_utf8(c)
    return F.when(plain, c).otherwise(F.translate(c, ACUTE_VOWELS + LINE_FEED, PLAIN_VOWELS))


def curate_name(name: str) -> str:
    """The same cleaning applied to a column header (plain Python, on the driver)."""
    return name.translate(_CURATE_TABLE)


def normalise_label(c: Column) -> Column:
    """Outer spaces removed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(c))
