"""Aggregate expressions for means of fixed-scale measures.

Temperatures are kept to hundredths and humidity is an integer, so a mean
is computed from an exact integer sum of scaled values and one division.
The result does not depend on partitioning or on the order in which
partial sums meet, and it stays a cheap map-side (partial) aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_sum(c: str, decimals: int) -> Column:
    """Exact sum of ``c`` in units of 10^-decimals; NaN and infinite values don't count."""
    return F.sum(_scaled(c, decimals))


def _scaled(c: str, decimals: int) -> Column:
    # Finer units need sums beyond 64 bits.
    kind = "bigint" if decimals <= 2 else "decimal(18,0)"
    return F.round(F.col(c) * F.lit(10**decimals)).try_cast(kind)


def mean_from_sums(total: Column, n: Column, decimals: int) -> Column:
    """Mean from an exact scaled sum and a count; NULL when the count is 0."""
    return F.try_divide(total.cast("double"), (n * F.lit(10**decimals)).cast("double"))


def exact_mean(c: str, decimals: int = 2) -> Column:
    """Mean of the non-NULL values of ``c``, which carry at most ``decimals`` places."""
    return mean_from_sums(scaled_sum(c, decimals), F.count(_scaled(c, decimals)), decimals)


def mean_half_even(c: str, decimals: int = 2) -> Column:
    """Exact mean rounded half to even to ``decimals`` places (83.665 gives 83.66)."""
    units = F.try_divide(scaled_sum(c, decimals).cast("double"), F.count(c).cast("double"))
    return F.rint(units) / F.lit(float(10**decimals))


def one_decimal_text(total: Column, n: Column, decimals: int) -> Column:
    """Exact mean from a scaled sum, printed with one decimal, halves away from zero.

    Works in integer tenths, so a mean such as 3.45 always prints 3.5 and a
    value that rounds to zero prints 0.0 with no sign.
    """
    step = n.cast("bigint") * F.lit(10 ** (decimals - 1))
    numer = F.abs(total) * F.lit(2) + step
    denom = step * F.lit(2)
    # numer - pmod(numer, denom) is a multiple of denom, so the division is exact.
    tenths = ((numer - F.pmod(numer, denom)) / denom).cast("bigint")
    last_digit = F.pmod(tenths, F.lit(10))
    sign = F.when((total < 0) & (tenths > 0), F.lit("-")).otherwise(F.lit(""))
    text = F.concat(
        sign,
        ((tenths - last_digit) / F.lit(10)).cast("bigint").cast("string"),
        F.lit("."),
        last_digit.cast("string"),
    )
    return F.when(n > 0, text)
