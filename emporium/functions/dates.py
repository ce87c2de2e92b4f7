"""Calendar labels of purchase times (time stamps without zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """'yyyy-MM' text of a time stamp."""
    return F.date_format(ts, "yyyy-MM")


def year_label(ts: Column) -> Column:
    """'yyyy' text of a time stamp."""
    return F.date_format(ts, "yyyy")


def weekday_number(ts: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(ts) + F.lit(1)


def weekday_name(ts: Column) -> Column:
    """Full English day name, e.g. 'Monday'."""
    return F.date_format(ts, "EEEE")


def month_start(label: Column) -> Column:
    """First day of a 'yyyy-MM' label, as a date."""
    return F.to_date(F.concat(label, F.lit("-01")))


def months_between_labels(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one 'yyyy-MM' label to another."""
    return (F.substring(later, 1, 4).cast("int") * 12 + F.substring(later, 6, 2).cast("int")) - (
        F.substring(earlier, 1, 4).cast("int") * 12 + F.substring(earlier, 6, 2).cast("int"))
