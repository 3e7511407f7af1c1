"""Typing of text values, and what counts as a missing value.

Everything here is a Spark ``Column`` expression, evaluated by the JVM inside
whole-stage code generation. Parsing is strict and never raises: text that
does not have the expected shape becomes NULL, so one bad value cannot fail a
job under ANSI mode. Each parser first checks the shape with a regular
expression and only then casts, because Spark's casts alone accept more
(``Infinity``, ``1.5d``, single-digit months) than the export format allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Patterns end in \z: unlike $, it doesn't accept a line break at the end of the text.
# A full timestamp: date, ' ' or 'T', time, and an optional fraction of 1-6 digits.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# A time of day alone, HH:mm:ss with the hour from 00 to 23.
TIME_OF_DAY_PATTERN = r"^([01]\d|2[0-3]):\d{2}:\d{2}\z"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Leading or trailing ASCII white space (Java's \s: space, tab, line breaks, form feed).
EDGE_WHITE_SPACE_PATTERN = r"^\s+|\s+$"

# Text values that mean "no value" in the export, besides NULL.
MISSING_TEXT_MARKERS = ("", "NULL")


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` only strips spaces)."""
    return F.regexp_replace(c, EDGE_WHITE_SPACE_PATTERN, "")


def parse_timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd[ T]HH:mm:ss[.f{1,6}]`` as a ``timestamp_ntz``; anything else NULL.

    Impossible dates and times (month 13, hour 25) are NULL as well.
    """
    return F.when(
        c.rlike(TIMESTAMP_TEXT_PATTERN),
        F.regexp_replace(c, "T", " ").try_cast(T.TimestampNTZType()),
    )


def anchored_timestamp(c: Column, anchor_date: str) -> Column:
    """Like :func:`parse_timestamp_text`, but a bare ``HH:mm:ss`` lands on ``anchor_date``.

    The anchor is a parameter rather than the current date, so the result
    does not depend on the day the job runs.
    """
    anchored = F.concat(F.lit(anchor_date), F.lit(" "), c).try_cast(T.TimestampNTZType())
    return F.when(c.rlike(TIME_OF_DAY_PATTERN), anchored).otherwise(parse_timestamp_text(c))


def parse_decimal_text(c: Column) -> Column:
    """A number written as text, as a double; ``nan`` in any case is NaN.

    Surrounding white space is ignored. Thousands separators, words and
    empty text give NULL.
    """
    t = strip_white_space(c)
    return (
        F.when(F.lower(t) == "nan", F.lit(float("nan")))
        .when(t.rlike(NUMBER_TEXT_PATTERN), t.try_cast(T.DoubleType()))
        .otherwise(F.lit(None).cast(T.DoubleType()))
    )


def parse_integral_text(c: Column, data_type: T.DataType) -> Column:
    """A number written as text, truncated toward zero into ``data_type``.

    ``'3.7'`` gives 3 and ``'100321.0'`` gives 100321. The value goes through
    a wide decimal, so large ids keep every digit; values outside the range of
    the target type give NULL.
    """
    t = strip_white_space(c)
    wide = t.try_cast(T.DecimalType(38, 18))
    return F.when(t.rlike(NUMBER_TEXT_PATTERN), wide.try_cast(data_type)).otherwise(
        F.lit(None).cast(data_type)
    )


def is_present_text(c: Column) -> Column:
    """Text that holds a value: not NULL, not empty and not the word ``NULL``."""
    return c.isNotNull() & ~c.isin(*MISSING_TEXT_MARKERS)


def is_missing(c: Column, data_type: T.DataType) -> Column:
    """Whether a value is missing, by the rules of the column's type.

    NULL is always missing; doubles also count NaN, and strings also count
    exactly ``''`` and ``'NULL'``. Other types (timestamps, integers) count
    NULL only, so no comparison ever casts across types.
    """
    missing = c.isNull()
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(c)
    elif isinstance(data_type, T.StringType):
        missing = missing | c.isin(*MISSING_TEXT_MARKERS)
    return missing
