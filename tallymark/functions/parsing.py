"""Parse raw strings into their declared field types and classify validation errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from tallymark.model import Field

# Accepted formats. Spark's casts alone would also accept whitespace, exponents and partial dates.
_FORMATS = {
    DecimalType: r"\A-?[0-9]+(\.[0-9]+)?\z",
    IntegerType: r"\A-?[0-9]+\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def _needs_parsing(field: Field) -> bool:
    return type(field.type) in _FORMATS


def _is_well_formed(field: Field) -> Column:
    return F.col(field.name).rlike(_FORMATS[type(field.type)])


def parse_field(field: Field) -> Column:
    """Cast a raw column to its stored type, applying rounding and defaults; null if unparseable."""
    raw = F.col(field.name)
    if not _needs_parsing(field):
        return raw
    value = F.when(_is_well_formed(field), raw.try_cast(field.type))
    if field.omittable:
        value = value.when(raw == "", F.lit(field.default).cast(field.type))
    return value


def too_long(field: Field) -> Column:
    return F.length(field.name) > field.length


def type_problem(field: Field) -> Column | None:
    """Return an error code column: ``too_long``, ``not_a_number``, ``overflow`` or ``bad_date``.

    The code is null for valid values. Returns ``None`` if the field is already typed and needs
    no check.
    """
    if field.length is not None:
        return F.when(too_long(field), "too_long")
    if not _needs_parsing(field):
        return None
    raw = F.col(field.name)
    is_present = raw != "" if field.omittable else raw.isNotNull()
    if isinstance(field.type, DateType):
        error_code = F.lit("bad_date")
    else:
        error_code = F.when(_is_well_formed(field), "overflow").otherwise(
            "not_a_number"
        )
    return F.when(is_present & parse_field(field).isNull(), error_code)


def out_of_range(field: Field, value: Column | None = None) -> Column:
    """Check whether a typed value is outside a bounded field's range; null for null input."""
    value = F.col(field.name) if value is None else value
    return (
        value < field.low
        if field.high is None
        else ~value.between(field.low, field.high)
    )
