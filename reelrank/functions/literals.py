"""Checks that reproduce the service's number parsing as Spark column expressions.

The service parses ids with a 32-bit integer parser, timestamps with a 64-bit
integer parser and ratings with a floating-point parser that accepts the
language's literal syntax. All checks below are regular expressions plus
``try_cast`` so they stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only: no spaces, no decimal point, no
# digit separators, no non-ASCII digits. Patterns end in \z, not $, because
# $ would also match before a trailing line terminator such as \r.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"

# A floating literal as the service's parser reads it: optional sign, then a
# decimal number with optional point and exponent, or a hexadecimal number
# with a binary exponent, then an optional d/f type suffix. Surrounding
# characters up to and including the space (U+0000-U+0020) are trimmed first.
FLOAT_LITERAL = (
    r"^[\x00-\x20]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+))"
    r"[fFdD]?[\x00-\x20]*\z"
)


def parse_int32(text: Column) -> Column:
    """The field as INT when it is a valid 32-bit integer literal, else null."""
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """The field as BIGINT when it is a valid 64-bit integer literal, else null."""
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))


def parse_double_literal(text: Column) -> Column:
    """The field as DOUBLE when it is a floating literal, else null.

    The number part (without padding and type suffix) is cast, which keeps
    the value: the suffix does not change how the digits are read. Other text
    has no number part, and the empty string casts to null. The result may be
    infinite when the literal overflows; see :func:`finite`.
    """
    return F.regexp_extract(text, FLOAT_LITERAL, 1).try_cast("double")


def finite(value: Column) -> Column:
    """``value`` when it is a finite number, else null.

    Apply to a column computed in an earlier projection, so the parse
    behind it runs once.
    """
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
