"""Exact percent change on decimals.

``(current - previous) * 100 / previous`` rounded half away from zero. Spark's
decimal division rounds its quotient to a fixed scale first, which can turn a
value just below a rounding tie into the tie itself. Here the rounding is done
in integers instead: with ``a`` and ``b`` the unscaled difference and base,
``round(|a| * 100 * 10^s / |b|)`` is ``(2 |a| 100 10^s + |b|) div (2 |b|)``,
an exact integral division, guarded so the quotient always fits in 64 bits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_SAFE = 9_000_000_000_000_000_000


def _unscaled(x: Column, scale: int) -> Column:
    return (x * F.lit(10**scale)).cast("decimal(38,0)")


def percent_change(
    current: Column,
    previous: Column,
    in_scale: int,
    out_precision: int,
    out_scale: int,
    limit: int | None = None,
) -> Column:
    """Percent change from ``previous`` to ``current``, rounded half away from zero.

    Both inputs are decimals of scale ``in_scale``. The result is
    DECIMAL(out_precision, out_scale); null when ``previous`` is null or zero, and
    null when ``limit`` is given and the rounded magnitude reaches it.
    """
    a = _unscaled(current - previous, in_scale)
    b = _unscaled(previous, in_scale)
    num = F.abs(a) * F.lit(2 * 100 * 10**out_scale) + F.abs(b)
    den = F.abs(b) * F.lit(2)
    if limit is None:
        fits = num < F.lit(_LONG_SAFE).cast("decimal(38,0)")
    else:
        # |a| * 100 < (limit + 1) * |b| keeps the quotient below (limit + 1) * 10^s.
        fits = F.abs(a) * F.lit(100) < F.abs(b) * F.lit(limit + 1)
    units = F.call_function("div", num, den)
    # The sign stays integral (signum is floating point, so it only decides the branch).
    signed = F.when((F.signum(a) * F.signum(b)) < 0, -units).otherwise(units)
    # units * 10^-s as DECIMAL(38, s): exact, and wide enough to compare with the limit.
    exact = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-out_scale))
    out_type = f"decimal({out_precision},{out_scale})"
    if limit is None:
        # Beyond 64-bit range: decimal division, exact at the quotient's own scale.
        fallback = ((current - previous) * F.lit(100) / previous).cast(out_type)
        value = F.when(fits, exact.cast(out_type)).otherwise(fallback)
    else:
        value = F.when(fits & (F.abs(exact) < F.lit(limit)), exact.cast(out_type))
    return F.when(previous.isNotNull() & (previous != 0), value)


def exact_ratio_percent(current: Column, previous: Column) -> Column:
    """``(current - previous) * 100 / previous`` to 21 decimal places.

    Used where a mean of many changes is taken and rounded: so many places keep
    a mean that lies exactly between two results where it is.
    """
    return ((current - previous) * F.lit(100)).cast("decimal(24,10)") / previous.cast("decimal(10,2)")
