"""Exact decimal arithmetic for monetary amounts. Rounding is always HALF_UP (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.schemas import MONEY_TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def sum_or_null(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: sum the amounts, optionally filtered by ``where``, returning 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, _to_column(amount))
    return or_zero(sum_or_null(filtered_amount))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two integers and round to ``scale`` decimal places without converting to double."""
    return F.round(
        F.try_divide(dividend.cast("decimal(20,0)"), divisor.cast("decimal(20,0)")),
        scale,
    )


def safe_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0.

    The quotient is rounded to 9 decimal places, then the percentage to 2.
    """
    # These decimal types make Spark divide at a scale of exactly 9; others would cause double rounding.
    quotient = F.try_divide(
        _to_column(numerator).cast("decimal(29,2)"),
        _to_column(denominator).cast(MONEY_TOTAL),
    )
    return (F.round(F.round(quotient, 9), 4) * 100).cast("decimal(27,2)")


def monthly_interest(balance: Column, annual_rate: Column) -> Column:
    """Compute one month's interest, rounded to the cent, for a balance of up to 16 digits and a rate below 1."""
    return F.round(
        balance.cast("decimal(18,2)") * annual_rate.cast("decimal(9,9)") / 12, 2
    )
