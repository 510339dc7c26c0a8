"""Column expressions for repairing and rounding numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a decimal number: optional sign, digits, optional fraction, optional exponent
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def strip_white(c: Column | str) -> Column:
    """Text without white space at its ends, tabs and line ends included."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both are known; null when either is constant."""
    x, y = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    return F.covar_pop(x, y) / F.nullif(F.stddev_pop(x) * F.stddev_pop(y), F.lit(0.0))


def parse_decimal(c: Column | str) -> Column:
    """Text holding one decimal number (outer white space ignored) as a double, else null."""
    t = strip_white(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_dash_placeholder(c: Column | str) -> Column:
    """True when the whole trimmed cell is a single dash, the placeholder for 'not measured'."""
    t = strip_white(c)
    return F.coalesce(t == F.lit("-"), F.lit(False))


def repair_numeric(c: Column | str, placeholder_value: float = 0.0) -> Column:
    """Whole-cell dash placeholder to ``placeholder_value``; decimals parsed; anything else null.

    Only the whole cell is matched, so a signed number such as ``-5`` keeps its sign.
    """
    return F.when(is_dash_placeholder(c), F.lit(float(placeholder_value))).otherwise(parse_decimal(c))


def sentinel_to_null(c: Column | str, sentinel: float) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col != F.lit(sentinel), col)


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def round_half_even(c: Column | str, places: int) -> Column:
    return F.bround(F.col(c) if isinstance(c, str) else c, places)


def percent_text(share: Column | str, digits: int = 2) -> Column:
    """A share as text in percent, such as ``-3.10%``."""
    return F.format_string(f"%.{digits}f%%", 100 * (F.col(share) if isinstance(share, str) else share))
