"""Null-safe column expressions.

Spark runs with ANSI mode on, so a division by zero or a bad cast raises. These helpers
return null instead, which is how the jobs mark "no value".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, including null, pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def annual_year(period: str | Column) -> Column:
    """Year of an annual period label, or null for any other label.

    One leading upper-case ``YR`` is removed; what is left must be only the digits 0-9.
    ``YR2019`` and ``2019`` give 2019; ``2019Q3`` and ``YR2019Q3`` give null. The digit
    test deletes digits with ``translate`` instead of running a regular expression,
    which keeps the scan stage cheap.
    """
    p = _col(period)
    stripped = F.when(p.startswith("YR"), F.substring(p, 3, 1 << 20)).otherwise(p)
    digits_only = (F.length(stripped) > 0) & (F.length(F.translate(stripped, "0123456789", "")) == 0)
    return F.when(digits_only, stripped.try_cast("int"))


def clip_negative(c: str | Column) -> Column:
    """Negative values become 0; null stays null (``greatest`` would turn null into 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(_col(num), _col(den))


def split_part(c: str | Column, i: int) -> Column:
    """Part ``i`` (1-based) of a dot-separated code; null when the code has fewer parts."""
    return F.get(F.split(_col(c), "[.]"), i - 1)
