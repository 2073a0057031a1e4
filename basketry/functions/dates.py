"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text dates of the export: month and day of one or two digits, four-digit year.
MDY_FORMAT = "M-d-yyyy"
MDY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def parse_mdy(text: Column | str) -> Column:
    """``M-d-yyyy`` text to a date; other text, impossible dates and null give null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(MDY_SHAPE), F.try_to_date(text, MDY_FORMAT))


def week_start(day: Column | str) -> Column:
    """The Monday of the week holding ``day``."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def weekday_monday0(day: Column | str) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(day)
