"""Column expressions shared by the analyses: exact rounded ratios and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds that are not credited to the bowler.
NOT_BOWLER_WICKETS = ["run out", "retired hurt", "obstructing the field"]

# Every dismissal kind the league records.
DISMISSAL_KINDS = [
    "caught", "bowled", "lbw", "run out", "stumped", "caught and bowled",
    "hit wicket", "retired hurt", "obstructing the field",
]

# Every extras type the league records.
EXTRA_TYPES = ["wides", "legbyes", "byes", "noballs", "penalty"]

# Extras that make a delivery illegal and are charged to the bowler.
ILLEGAL_EXTRAS = ["wides", "noballs"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_label(c: Column | str) -> Column:
    """A stored label compared the way the league means it: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def floor_div(num: Column, den: Column) -> Column:
    """Exact integer floor division of longs for a positive divisor.

    ``num - pmod(num, den)`` is an exact multiple of ``den``, so the quotient is exact.
    """
    return ((num - F.pmod(num, den)) / den).cast("long")


def exact_ratio(num: Column | str, den: Column | str, decimals: int, scale: int = 1) -> Column:
    """``round(scale * num / den, decimals)`` rounded half away from zero on the exact rational.

    Rounding the floating-point quotient instead can land on the wrong side of a tie
    (23/160*100 is 14.375 exactly, but 14.37499... as a double). Integer arithmetic avoids it:
    with s = 10^decimals, round(a/b) = (2·a·s + b) div (2·b) for a >= 0, b > 0, and the sign is
    applied separately. NULL when the divisor is 0 or NULL.
    """
    s = 10 ** decimals
    a = _col(num).cast("long") * scale
    b = _col(den).cast("long")
    mag = floor_div(F.abs(a) * (2 * s) + b, b * 2)
    signed = F.when(a < 0, -mag).otherwise(mag)
    return F.when(b > 0, signed / F.lit(float(s))).cast("double")


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """Unrounded ``scale * num / den`` as a double, NULL when the divisor is 0 or NULL."""
    d = _col(den)
    return F.when(d != 0, (_col(num).cast("double") * scale) / d.cast("double"))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_when(cond: Column, value: Column | int = 1) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; 0 when none."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.coalesce(F.sum(F.when(cond, v)), F.lit(0)).cast("long")
