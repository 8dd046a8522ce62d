"""Date expressions: strict yyyy-MM-dd parsing and the date dimension's attributes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The documented spelling of a rating date.
DATE_PATTERN = "yyyy-MM-dd"


def parse_date_strict(text: Column, date_format: str = DATE_PATTERN) -> Column:
    """The date named by ``text`` when it is a real calendar day spelled exactly as
    ``date_format`` says; otherwise null. The format consists of ``yyyy``, ``MM`` and
    ``dd`` once each and of other characters that are not letters, which stand for
    themselves. No trimming, no other spellings, leap years respected.

    Once the shape is known, its numbers are read as an ISO date, which is several times faster
    than parsing by a format."""
    fields = re.findall("[A-Za-z]+", date_format)
    if sorted(fields) != ["MM", "dd", "yyyy"]:
        raise ValueError(f"not a format of yyyy, MM and dd: {date_format!r}")
    shape = "".join(f"[0-9]{{{len(part)}}}" if part in fields else re.escape(part)
                    for part in re.split("([A-Za-z]+)", date_format))
    iso = text if date_format == DATE_PATTERN else F.concat_ws("-", *(
        text.substr(date_format.index(part) + 1, len(part)) for part in ("yyyy", "MM", "dd")))
    return F.when(text.rlike(rf"^{shape}\z"), iso.try_cast("date"))


def date_key(d: Column) -> Column:
    """YYYYMMDD as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_attributes(d: Column) -> list[Column]:
    """The date dimension's columns for a date column ``d``, in table order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.month(d).cast("tinyint").alias("month"),
        F.dayofmonth(d).cast("tinyint").alias("day"),
        # ISO-8601 week, kept beside the calendar year: 2005-01-01 is week 53.
        F.weekofyear(d).cast("tinyint").alias("week_of_year"),
    ]
