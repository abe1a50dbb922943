"""Column-level building blocks, all JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Leading or trailing white space of any Unicode kind (space, tab, no-break space...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(c) -> Column:
    """Remove leading and trailing white space of every kind, not just ASCII spaces."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def normalize_label(c) -> Column:
    """Lower-case a label and strip its edge white space; null stays null."""
    return strip_all(F.lower(col_(c)))


def ratio_pos(num, den) -> Column:
    """``num / den`` when ``den > 0``, else null."""
    den = col_(den)
    return F.when(den > 0, col_(num) / den)


def ratio_nonzero(num, den) -> Column:
    """``num / den`` when ``den`` is non-zero, else null."""
    den = col_(den)
    return F.when(den != 0, col_(num) / den)


def round_half_even(c, digits: int) -> Column:
    """Round by scaling and rounding to the nearest integer, halves to even.

    This rounds the binary value, so 1.015 (stored as 1.01499...) gives 1.01.
    """
    scale = float(10 ** digits)
    return F.rint(col_(c) * scale) / scale


def flag(cond: Column) -> Column:
    """0/1 integer flag that is 0, never null, when the condition is null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def week_start(c) -> Column:
    """Monday of the Monday-to-Sunday week holding the date."""
    return F.trunc(col_(c), "week")


def day_of_week(c) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(col_(c)).cast("int")


def zero_if_null(c) -> Column:
    return F.coalesce(col_(c), F.lit(0))


def week_label(c) -> Column:
    """Monday-to-Sunday week as text, for example ``2025-06-30/2025-07-06``."""
    start = week_start(c)
    return F.concat_ws("/", F.date_format(start, "yyyy-MM-dd"),
                       F.date_format(F.date_add(start, 6), "yyyy-MM-dd"))
