"""Aggregate expressions with exact, engine-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_mean(c: Column | str, scale: int = 2) -> Column:
    """Exact mean rounded half away from zero to ``scale`` places, as a double.

    Values are taken as fixed-point numbers with four more decimals than the
    result, summed as 64-bit integers and divided with integer arithmetic, so
    no floating-point sum can push a mean across a rounding tie: the mean of
    1.00 and 1.01 is 1.01. Nulls are skipped; a NaN or an infinity gives the
    IEEE mean (NaN, or the infinity); no values gives null. Where a value or
    the sum is too large for that, the mean of the doubles is rounded.
    """
    x = _col(c)
    unit, finer = 10 ** scale, 10 ** 4
    special = F.isnan(x) | x.isin(float("inf"), float("-inf"))
    huge = ~special & (F.abs(x) >= 1e18 / (unit * finer))
    # x * unit lies within a rounding error of a whole number, so adding one half
    # and flooring finds it with plain double arithmetic (round() on a double
    # goes through BigDecimal for every row).
    units = F.when(~special & ~huge, F.floor(x * F.lit(float(unit * finer)) + F.lit(0.5)))
    total = F.try_sum(units)
    n = F.count(units).cast("decimal(20,0)") * finer
    # Integral division of non-negative numbers is an exact floor.
    magnitude = F.call_function("div", F.abs(total.cast("decimal(20,0)")) * 2 + n, n * 2)
    rounded = (F.signum(total) * magnitude) / F.lit(float(unit))
    return (F.when(F.count_if(special) > 0, F.avg(x))
            .when(F.count(x) == 0, F.lit(None).cast("double"))
            .when((F.count_if(huge) > 0) | total.isNull(), F.round(F.avg(x), scale))
            .otherwise(rounded))


def sample_stddev(c: Column | str) -> Column:
    """Sample standard deviation (n - 1), null below two values, NaN when any value is NaN."""
    x = _col(c)
    return F.when(F.count(x) >= 2, F.stddev_samp(x))
