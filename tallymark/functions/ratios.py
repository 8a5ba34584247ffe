"""High-precision sums of fractions with correct rounding.

Grades often lie exactly halfway between two hundredths, where both doubles and Spark's decimal
division can round in the wrong direction. This module splits a number into fixed-point units (a
bigint) and a fractional remainder (a double). Only the remainder is inexact, so a grade is
accurate to about 1e-19 using only ordinary integer and double arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymark.functions.amounts import to_cents, from_cents, int_div

UNITS_PER_RATIO = 1_000_000

# Remainders such as 1/3 + 2/3 may sum to just under a whole unit, so this tolerance (1e-16 of a
# grade point) is added before flooring.
_REMAINDER_TOLERANCE = 1e-8


def score_ratio(score: Column | str = "score") -> Column:
    """Return ``score / max_points`` as a double. Results tie exactly when the fractions do."""
    return to_cents(score) / to_cents("max_points")


@dataclass(frozen=True)
class SplitNumber:
    """A number ``units + leftover``, stored in columns ``<name>_units`` and ``<name>_leftover``."""

    units: Column
    leftover: Column

    @classmethod
    def named(cls, name: str) -> SplitNumber:
        return cls(F.col(f"{name}_units"), F.col(f"{name}_leftover"))

    @classmethod
    def ratio(cls, numerator: Column, denominator: Column) -> SplitNumber:
        """Return the ratio of two bigints, in millionths."""
        scaled = numerator * UNITS_PER_RATIO
        return cls(int_div(scaled, denominator), (scaled % denominator) / denominator)

    def alias(self, name: str) -> tuple[Column, Column]:
        return self.units.alias(f"{name}_units"), self.leftover.alias(
            f"{name}_leftover"
        )

    def map(self, func: Callable[[Column], Column]) -> SplitNumber:
        """Apply an additive function, such as a sum, to both components."""
        return SplitNumber(func(self.units), func(self.leftover))

    def __sub__(self, other: SplitNumber) -> SplitNumber:
        return SplitNumber(self.units - other.units, self.leftover - other.leftover)

    def plus_whole(self, count: Column) -> SplitNumber:
        """Add an integer ``count`` to a sum of ratios, or ``count`` hundredths to grade points."""
        return SplitNumber(self.units + count * UNITS_PER_RATIO, self.leftover)

    def weighted_mean(self, count: Column, weight_cents: Column) -> SplitNumber:
        """Convert a sum of ``count`` ratios to weighted grade points, in millionths of a cent."""
        return SplitNumber(
            weight_cents * int_div(self.units, count),
            weight_cents * (self.units % count + self.leftover) / count,
        )

    def rounded_grade(self) -> Column:
        """Return the grade points rounded half up to two decimal places."""
        units = self.units + F.floor(self.leftover + _REMAINDER_TOLERANCE)
        return from_cents(int_div(units + UNITS_PER_RATIO // 2, UNITS_PER_RATIO))
