"""Text keys that merge spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(col: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def without_accents(col: Column) -> Column:
    """The canonical decomposition (NFD) of a text without its combining marks; null stays null.

    The decomposition is done by the Unicode library that Spark's own collations use.
    """
    decomposed = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), F.coalesce(col, F.lit("")),
                               F.lit(False))
    return F.when(col.isNotNull(), F.regexp_replace(decomposed, r"\p{M}+", ""))


def place_key(col: Column) -> Column:
    """Trimmed, lower-cased, accent-free form of a place name."""
    return without_accents(F.lower(trim_space(col)))
