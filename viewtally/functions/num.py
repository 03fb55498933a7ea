"""Exact rounding helpers.

Ratios are divided as decimals, so halves round away from zero exactly as
the reports define, with no binary floating-point drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(22,0)"


def ratio(num: Column, den: Column) -> Column:
    """num / den as an exact decimal; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast(_DEC) / den.cast(_DEC))


def round_ratio(num: Column, den: Column, scale: int = 0) -> Column:
    """round(num / den, scale), halves away from zero; NULL when den is 0."""
    return F.round(ratio(num, den), scale)


def pct_change(cur: Column, prev: Column, scale: int = 0) -> Column:
    """round(100 * (cur - prev) / prev), halves away from zero; NULL when prev is 0."""
    r = round_ratio((cur - prev) * 100, prev, scale)
    return r.cast("int") if scale == 0 else r.cast("double")


def pct_change_half_up(cur: Column, prev: Column) -> Column:
    """Like ``pct_change`` but halves go toward positive infinity."""
    return F.floor(ratio((cur - prev) * 100, prev) + F.lit(0.5).cast("decimal(2,1)")).cast("int")


def share_pct(part: Column, whole: Column, scale: int = 0) -> Column:
    r = round_ratio(part * 100, whole, scale)
    return r.cast("int") if scale == 0 else r.cast("double")
