"""Splitting raw lines into fields the way the service's text loader does.

The loader splits on ``::`` scanning left to right without overlap, then drops
trailing empty fields; an empty line yields a single empty field. Spark's
``split`` keeps trailing empty fields, so an even run of colons at the end of
the line (the only way to produce trailing empty fields) is removed first. An
odd run ends in a one-colon field, which is not empty, and stays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# An even-length run of colons that ends the line and is not preceded by
# another colon: exactly the separators that would produce trailing empty
# fields.
_TRAILING_EMPTY_FIELDS = r"(?<!:)(?:::)+\z"


def split_fields(value: Column) -> Column:
    """ARRAY<STRING> of the fields of one raw line."""
    stripped = F.regexp_replace(value, _TRAILING_EMPTY_FIELDS, "")
    # Most lines do not end in a separator, so they need the split alone.
    return (
        F.when(~value.endswith(SEPARATOR), F.split(value, SEPARATOR, -1))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR, -1))
    )


def field(fields: Column, index: int) -> Column:
    """The 0-based field ``index``, or null when the line is shorter."""
    return F.get(fields, index)
