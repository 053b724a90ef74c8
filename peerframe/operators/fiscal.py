"""Fiscal calendar arithmetic on MM-DD year-end labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MMDD = r"^[0-9]{2}-[0-9]{2}$"


def year_end_parts(label: Column) -> tuple[Column, Column, Column]:
    """(valid, month, day) of an 'MM-DD' label; month 1-12 and day 1-31 are valid.

    Month and day are 1 when the label is invalid, so that date arithmetic on
    them can never raise; callers mask the result with `valid`.
    """
    shaped = F.coalesce(label.rlike(_MMDD), F.lit(False))
    month = F.when(shaped, F.substring(label, 1, 2).cast("int"))
    day = F.when(shaped, F.substring(label, 4, 2).cast("int"))
    valid = shaped & month.between(1, 12) & day.between(1, 31)
    return (
        valid,
        F.when(valid, month).otherwise(F.lit(1)),
        F.when(valid, day).otherwise(F.lit(1)),
    )


def cutoff_date(year: Column, valid: Column, month: Column, day: Column) -> Column:
    """The year-end date in `year`; a day past the month's end moves to its last day (02-29 -> 02-28)."""
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(valid, F.make_date(year, month, F.least(day, month_end)))
