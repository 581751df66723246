"""Number parsing and exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Wide enough that sums and differences stay exact until the warehouse rounds them.
STAGING_NUMBER = DecimalType(30, 12)

_MANTISSA = r"^ *+[+-]?+(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)"
_ANY_NUMBER = _MANTISSA + r"(?:[eE][+-]?+[0-9]++)?+ *+\z"
# Spark expands all digits of a number to round it, which takes minutes for a nine-digit exponent.
_EXPANDABLE_NUMBER = _MANTISSA + r"(?:[eE][+-]?+0*[0-9]{1,5})? *+\z"
_ZERO_OR_UNDERFLOW = "^[^1-9eE]*+[eE]|[eE]-0*+[0-9]{6}"

# Conservative bound on the relative error of a few double-precision operations.
_DOUBLE_ERROR = 1e-14


def is_number(text: Column) -> Column:
    """Return whether ``text`` is numeric, allowing a sign, decimal point or comma, and exponent."""
    return text.rlike(_ANY_NUMBER)


def parse_number(text: Column) -> Column:
    """Parse ``text`` to 12 decimals; zero if missing, malformed or at least 1e18 in magnitude."""
    return F.coalesce(_cast_to_staging_decimal(text), F.lit(0))


def try_number(text: Column) -> Column:
    """Like :func:`parse_number`, but return null for missing, malformed or overflowing values."""
    is_zero_or_underflow = is_number(text) & text.rlike(_ZERO_OR_UNDERFLOW)
    return F.coalesce(_cast_to_staging_decimal(text), F.when(is_zero_or_underflow, 0))


def round_decimal(value: Column, scale: int) -> Column:
    """Round half away from zero."""
    return F.round(value, scale)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def rounded_ratio(
    numerator: Column, denominator: Column, result: DecimalType, times: int = 1
) -> Column:
    """Multiply the exact quotient by ``times`` and round half away from zero; null if undefined.

    Decimal division is slow, so the quotient is first computed in double precision. Only values
    that are very large or close to a rounding tie fall back to exact decimal division.
    """
    quotient = safe_divide(numerator.cast("double"), denominator.cast("double"))
    scaled = quotient * float(times * 10**result.scale)
    rounded = F.rint(scaled)
    is_unambiguous = F.abs(scaled - rounded) + F.abs(scaled) * _DOUBLE_ERROR < 0.5
    fast_ratio = (rounded.cast("long") * _power_of_ten(-result.scale)).cast(result)
    exact_ratio = _exact_ratio(numerator, denominator, result, times)
    return F.when(is_unambiguous, fast_ratio).otherwise(exact_ratio)


def total(value: Column | str, result: DataType | str) -> Column:
    """Sum a group's non-null values, returning zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(result)


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group's values differ, without the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def _cast_to_staging_decimal(text: Column) -> Column:
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.when(text.rlike(_EXPANDABLE_NUMBER), normalized).try_cast(STAGING_NUMBER)


def _exact_ratio(
    numerator: Column, denominator: Column, result: DecimalType, times: int
) -> Column:
    """Truncate the quotient one digit past the result scale, then round. Spark already rounds
    decimal quotients, so truncating avoids double-rounding errors near a tie."""
    scale = result.scale + 1
    scaled = numerator * F.lit(Decimal(times * 10**scale))
    truncated = safe_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return (truncated.cast(DecimalType(30, 0)) * _power_of_ten(-scale)).cast(result)


def _power_of_ten(exponent: int) -> Column:
    return F.lit(Decimal(1).scaleb(exponent))
