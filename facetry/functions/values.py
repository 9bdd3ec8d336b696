"""Numbers read from text, and the text form of typed facet values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.  Words such as "NaN" or "Infinity" and suffixes such as
# "1d" are not numbers here.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, _INTEGRAL + _FRACTIONAL)


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, _INTEGRAL)


def read_number(c: Column, dt: T.DataType | None = None) -> Column:
    """A double from a cell: numbers as they are; text when it reads as a
    decimal number (optional sign, exponent, surrounding spaces), else null.
    "08" is 8 and "16.0" is 16; "0,5" and "n/a" are null."""
    if dt is not None and is_numeric(dt):
        return c.cast("double")
    text = F.trim(c.cast("string"))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def read_as(value: Column, dt: T.DataType) -> Column:
    """Read request text as the column's type; unreadable text gives null."""
    if isinstance(dt, T.StringType):
        return value
    return value.try_cast(dt)


def facet_text(c: Column, dt: T.DataType) -> Column:
    """Text a facet stores for a typed value.

    Numbers in decimal without grouping, booleans ``True``/``False`` and a
    null ``None``, as the portal expects; other types use Spark's cast.
    """
    if isinstance(dt, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dt, T.StringType):
        text = c
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def sort_keys(c: Column, dt: T.DataType) -> tuple[Column, Column, Column]:
    """Typed sort keys ``(integral, fractional, text)`` for ordering values of
    different types in one column of structs; only one is set per type.

    Integral and boolean values order as 64-bit integers, fractional ones
    as doubles, everything else by its text.
    """
    null_long = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")
    null_text = F.lit(None).cast("string")
    if isinstance(dt, T.BooleanType):
        return c.cast("int").cast("bigint"), null_double, null_text
    if is_integral(dt):
        return c.cast("bigint"), null_double, null_text
    if isinstance(dt, _FRACTIONAL):
        return null_long, c.cast("double"), null_text
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return null_long, null_double, c.cast("string")
    return null_long, null_double, c.cast("string")
