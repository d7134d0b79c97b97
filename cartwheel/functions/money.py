"""Exact decimal arithmetic for money, ratios and rounded statistics.

Money never passes through floating point. Sums of line revenue stay at six decimal
places; ratios and means are computed on scaled integers and rounded half away from
zero, so a value such as 0.125 always becomes 0.13 however the division is evaluated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)
INT38 = DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity="quantity", unit_price="unit_price", discount="discount_percent") -> Column:
    """quantity x unit_price x (1 - discount/100), exact to six places; null if any input is null.

    The discount is scaled by the decimal literal 0.01 so the product stays a decimal.
    """
    q = _col(quantity).cast(DecimalType(10, 0))
    factor = F.lit(1) - _col(discount) * F.lit(Decimal("0.01"))
    return (q * _col(unit_price) * factor).cast(MONEY)


def round_money(c, scale: int = 2) -> Column:
    """Round a decimal half away from zero to ``scale`` places (decimal(38, scale))."""
    return F.round(_col(c), scale).cast(DecimalType(38, scale))


def _scaled_int(c: Column, digits: int) -> Column:
    return (c.cast(DecimalType(38, digits)) * F.lit(10**digits)).cast(INT38)


def _int_div(a: Column, b: Column) -> Column:
    """Integer quotient of two non-negative whole decimals, without any rounding."""
    return ((a - a % b) / b).cast(INT38)


def exact_ratio(num, den, scale: int = 2, multiplier: int = 1, digits: int = 7) -> Column:
    """multiplier x num / den rounded half away from zero to ``scale`` places.

    Both operands are turned into integers (``digits`` fractional digits are kept,
    enough for every money value here), so the quotient is rounded exactly once.
    Null when either side is null or the denominator is zero.
    """
    n = _scaled_int(_col(num), digits) * F.lit(multiplier)
    d = _scaled_int(_col(den), digits)
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n).cast(INT38), F.abs(d).cast(INT38)
    top = (F.lit(2) * an * F.lit(10**scale) + ad).cast(INT38)
    q = _int_div(top, (F.lit(2) * ad).cast(INT38))
    value = (q * sign.cast(INT38)).cast(INT38) / F.lit(10**scale)
    return F.when(d != 0, value.cast(DecimalType(38, scale)))


def rounded_sqrt_of_ratio(num, den) -> Column:
    """round(sqrt(num / den)) half away from zero, for whole non-negative num and positive den.

    A sample deviation of whole-day gaps is sqrt((n*sum(x^2) - sum(x)^2) / (n*(n-1))).
    A floating-point estimate is corrected with exact integer tests, so a deviation of
    exactly k + 0.5 always rounds up. Null when den is null or not positive.
    """
    a = _col(num).cast(INT38)
    b = _col(den).cast(INT38)
    guess = F.round(F.sqrt(a.cast("double") / b.cast("double"))).cast("long")

    def fits(k: Column) -> Column:
        # True when k - 0.5 <= sqrt(a / b), i.e. b * (2k - 1)^2 <= 4a.
        odd = (F.lit(2) * k - F.lit(1)).cast(INT38)
        return (b * odd * odd) <= (F.lit(4) * a)

    up = guess + F.lit(1)
    down = guess - F.lit(1)
    fixed = F.when(fits(up), up).when(fits(guess) | (guess <= 0), guess).otherwise(down)
    return F.when(b > 0, F.greatest(fixed, F.lit(0)).cast("int"))
