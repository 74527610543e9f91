"""Exact money and ratio arithmetic as Spark column expressions.

Money is kept as DECIMAL so that sums are exact to the penny. Ratios that are
reported rounded (shares, per-customer values, means) are computed on exact
integers and rounded half away from zero at the requested scale, instead of
rounding a double or an already-rounded decimal quotient (which can round a
value twice). Everything here is a JVM-side expression: no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"
# Unit prices are read through their shortest decimal form (Spark's cast from
# double goes through the double's decimal string), so 1.005 is exactly 1.005.
PRICE_EXACT = "decimal(27,12)"
WHOLE = "decimal(38,0)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity × price computed exactly, rounded half up to pennies."""
    exact = col_of(quantity).cast("decimal(10,0)") * col_of(price).cast(PRICE_EXACT)
    return F.round(exact, 2).cast(MONEY)


def to_units(c: Column | str, places: int = 0) -> Column:
    """An exact decimal as an integer count of 10^-places units (pennies for 2)."""
    value = col_of(c).cast(MONEY_SUM) if places else col_of(c)
    return (value * F.lit(10**places)).cast(WHOLE)


def div_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to `scale` places.

    Both operands must hold whole numbers (use `to_units` for money). The
    result is a double equal to the decimal string of the rounded value, or
    null when the denominator is 0 or either side is null.
    """
    n = numerator.cast(WHOLE)
    d = denominator.cast(WHOLE)
    # A zero denominator becomes null before any division, so no ANSI error.
    two_d = F.when(d != 0, (F.abs(d) * F.lit(2)).cast(WHOLE))
    scaled = (F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)).cast(WHOLE)
    # Floor division on exact decimals: subtract the remainder, then divide.
    q = ((scaled - scaled % two_d).cast(WHOLE) / two_d).cast("bigint")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return (q * sign).cast("double") / F.lit(float(10**scale))


def money_ratio(money: Column, count: Column, scale: int) -> Column:
    """money / count rounded half up, for a DECIMAL(…,2) amount and an integer count."""
    return div_half_up(to_units(money, 2), count.cast(WHOLE) * F.lit(100), scale)


def money_share_pct(part: Column, whole: Column, scale: int) -> Column:
    """100 × part / whole of two money amounts, rounded half up."""
    return div_half_up(to_units(part, 2) * F.lit(100), to_units(whole, 2), scale)


def count_share_pct(part: Column, whole: Column, scale: int) -> Column:
    """100 × part / whole of two counts, rounded half up."""
    return div_half_up(part.cast(WHOLE) * F.lit(100), whole.cast(WHOLE), scale)


def round_double(c: Column, scale: int) -> Column:
    """Half-up rounding of a double (standard deviations, logs, cv)."""
    return F.round(c.cast("double"), scale)


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Double division that yields null on a zero or null denominator, in any ANSI mode."""
    return F.when(
        denominator.isNull() | (denominator == 0), F.lit(None).cast("double")
    ).otherwise(numerator.cast("double") / denominator.cast("double"))
