"""Word splitting and small expression helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Words are runs of characters other than the space and the control characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order, as an array."""
    return F.filter(F.split(text, SPACE_RUN, -1), lambda w: w != "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    The optimizer may copy a column's expression into every place that reads it, also into a
    function that runs per array element.  A lambda variable is never copied.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def boxed(docs: DataFrame, **named: Column) -> DataFrame:
    """All columns of ``docs`` as one, ``row``, beside the ``named`` ones, so that no names clash."""
    return docs.select(F.struct("*").alias("row"), *(column.alias(name) for name, column in named.items()))


def unboxed(rows: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """The ``columns`` in ``row``, of which some are ``replaced``, and all that are not in it."""
    new = [column.alias(name) for name, column in replaced.items() if name not in columns]
    return rows.select(*(replaced.get(c, F.col("row").getField(c)).alias(c) for c in columns), *new)
