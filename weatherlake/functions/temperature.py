"""Kelvin conversions as native column expressions.

The arithmetic runs on decimals so that a reading such as 280.00 K gives
exactly 6.85 °C and 44.33 °F; rounding is half away from zero.  A NULL
temperature gives NULL instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Readings carry at most a few decimals; six keep every stored digit while the
# value still fits a 64-bit decimal.
_KELVIN = "decimal(18,6)"
_ZERO_CELSIUS = Decimal("273.15")


def _kelvin(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(_KELVIN)


def to_celsius(c: Column | str) -> Column:
    """K − 273.15, rounded to 2 decimals."""
    return F.round(_kelvin(c) - F.lit(_ZERO_CELSIUS), 2).cast("double")


def to_fahrenheit(c: Column | str) -> Column:
    """(K − 273.15) × 9 / 5 + 32, rounded to 2 decimals."""
    return F.round((_kelvin(c) - F.lit(_ZERO_CELSIUS)) * F.lit(Decimal("1.8")) + F.lit(32), 2).cast(
        "double"
    )


def with_celsius(df: DataFrame, columns: list[str], suffix: str = "_C") -> DataFrame:
    """Adds ``<col>_C`` for every kelvin column given."""
    return df.withColumns({f"{c}{suffix}": to_celsius(c) for c in columns})


def with_fahrenheit(df: DataFrame, columns: list[str], suffix: str = "_F") -> DataFrame:
    """Adds ``<col>_F`` for every kelvin column given."""
    return df.withColumns({f"{c}{suffix}": to_fahrenheit(c) for c in columns})
