"""Numeric roundings and text renderings used in dashboard figures.

Two roundings coexist on purpose:

* shares are scaled by 100 and rounded half to even in binary floating point,
  ``rint(100 * x) / 100``;
* KPIs and reach are *rendered* to a fixed number of decimals from the exact
  binary value of the double (correct rounding, ties to even) and read back.

Spark's ``round`` is neither (it rounds half up on the shortest decimal form),
so neither is used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_round(x: Column) -> Column:
    """Round a percentage to two places, half to even on the double."""
    return F.rint(F.lit(100.0) * x) / F.lit(100.0)


def fixed_text(x: Column, decimals: int) -> Column:
    """``x`` rendered with exactly ``decimals`` places, correctly rounded."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", x.cast("double"), F.lit(pattern))


def fixed_round(x: Column, decimals: int) -> Column:
    """``x`` rendered with ``decimals`` places and read back as a double."""
    return fixed_text(x, decimals).cast("double")


def shortest_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, with at least one fractional digit.

    Tries 1 to 21 fractional digits, each correctly rounded, and keeps the
    first that round-trips (the shortest one is also the closest). A double
    needs at most 17 significant digits, so 21 fractional digits cover every
    value from 1e-4 up, the range written in plain notation; plain notation
    is used at every magnitude.
    """
    xd = x.cast("double")
    candidates = []
    for digits in range(1, 22):
        text = F.call_function("format_number", xd, F.lit("0.0" + "#" * (digits - 1)))
        candidates.append(F.when(text.cast("double") == xd, text))
    return F.when(xd.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(*candidates))


def safe_ratio_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
