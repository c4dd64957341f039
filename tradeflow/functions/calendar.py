"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyyMMdd; NULL for a NULL date."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def iso_day_of_week(d: Column | str) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")

