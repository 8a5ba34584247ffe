"""Fast, exact fixed-point arithmetic on two-place decimals, using integer hundredths (cents)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallymark.model import TOTAL

Amount = Decimal | int | float | str


def amount_literal(value: Amount, data_type: DecimalType) -> Column:
    """Build a decimal literal from the value's string form, so the float 0.1 is exactly 0.1."""
    return F.lit(Decimal(str(value))).cast(data_type)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers without converting to double, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal of up to 14 digits to integer cents."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.rint(column.cast("double") * 100).cast("bigint")


def from_cents(cents: Column, data_type: DecimalType = TOTAL) -> Column:
    return (cents.cast("decimal(15,0)") * F.lit(Decimal("0.01"))).cast(data_type)


def rounded_quotient(
    cents: Column, count: Column, data_type: DecimalType = TOTAL
) -> Column:
    """Divide a non-negative total by ``count``, rounding once (half up) to two decimal places."""
    return from_cents(int_div(cents * 2 + count, count * 2), data_type)


def rounded_mean(amount: Column | str, data_type: DecimalType = TOTAL) -> Column:
    """Aggregate non-negative amounts to their exact mean, rounded half up to two decimal places.

    ``round(avg(x), 2)`` would round twice, because a decimal average keeps only six places.
    """
    return rounded_quotient(F.sum(to_cents(amount)), F.count(amount), data_type)
