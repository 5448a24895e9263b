"""Exact money sums, means and ratios, rounded half away from zero.

Money is ``decimal(12,2)`` and is summed as decimal, so results do not depend
on partitioning or summation order.  Ratios are rounded from exact integer
arithmetic instead of rounding a floating-point quotient: for integers
``a`` and ``b > 0`` the value ``a / b`` rounded half away from zero to two
places is ``sign(a) * floor((200|a| + b) / (2b)) / 100``.  Results are cast
to double last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paid(c: Column | str = "payment_value") -> Column:
    """Payment with NULL counted as 0, as the revenue questions define it."""
    return F.coalesce(_col(c), F.lit(0).cast("decimal(12,2)"))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that is 0, not NULL, when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def _int_div(num: Column, den: Column) -> Column:
    # Exact floor division of a non-negative by a positive decimal(38,0).
    return ((num - num % den) / den).cast(_WIDE)


def exact_ratio(
    num: Column | str,
    den: Column | str,
    factor: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``factor * num / den`` rounded half away from zero to two places, as double.

    ``num`` and ``den`` are exact numbers (integers or decimals) with at most
    ``num_scale`` and ``den_scale`` fractional digits.  NULL when either is
    NULL or ``den`` is 0.
    """
    num, den = _col(num), _col(den)
    p = (num * F.lit(10**num_scale)).cast(_WIDE) * F.lit(100 * factor * 10**den_scale)
    q = (den * F.lit(10**den_scale)).cast(_WIDE) * F.lit(10**num_scale)
    cents = (F.signum(p) * F.signum(q)).cast(_WIDE) * _int_div(F.abs(p) * 2 + F.abs(q), F.abs(q) * 2)
    value = (cents / F.lit(100)).cast("double")
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), value)


def round_money(c: Column | str) -> Column:
    """Round a decimal half away from zero to two places and return a double."""
    return F.round(_col(c), 2).cast("double")


def exact_mean(total: Column | str, count: Column | str, scale: int = 0) -> Column:
    """Mean from an exact total (``scale`` fractional digits) and a count, rounded."""
    return exact_ratio(total, count, num_scale=scale)
