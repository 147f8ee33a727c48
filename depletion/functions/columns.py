"""Scalar column expressions used across the jobs.

All are built from Spark's own functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parse_business_day(c: str | Column) -> Column:
    """Type a business day written exactly ``YYYY-MM-DD``.

    Surrounding white space is ignored. Any other spelling, an impossible date
    such as 2024-11-31, a blank or NULL gives NULL instead of failing the job.
    """
    s = strip_blanks(c)
    return F.when(s.rlike(ISO_DAY), F.try_to_date(s, "yyyy-MM-dd")).otherwise(F.lit(None).cast(T.DateType()))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that averages skip it like any missing value."""
    return F.nanvl(col(c), F.lit(None).cast(T.DoubleType()))


def is_zero(c: str | Column) -> Column:
    """True only for a balance of exactly 0; NULL, NaN and negatives are False."""
    return F.coalesce(col(c) == F.lit(0.0), F.lit(False))


def whole_days(c: str | Column) -> Column:
    """Clip a real-valued day count at 0 and round half to even to an int."""
    x = col(c)
    return F.bround(F.when(x < 0, F.lit(0.0)).otherwise(x), 0).cast(T.IntegerType())


def iso_weekday(date_col: str | Column) -> Column:
    """Day of week numbered 1 = Monday to 7 = Sunday."""
    return (F.weekday(col(date_col)) + 1).cast(T.IntegerType())


def normalise_text(c: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one blank."""
    return F.regexp_replace(strip_blanks(c), r"\s+", " ")


def region_key(c: str | Column) -> Column:
    """Upper-cased, trimmed region text; NULL becomes 'UNKNOWN'."""
    return F.coalesce(F.upper(strip_blanks(c)), F.lit("UNKNOWN"))
