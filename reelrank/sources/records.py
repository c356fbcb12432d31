"""Loading delimited text files of any record type: the caller names the separator, the fields and their types.

A line is accepted only if it has exactly the named fields and each is a value
of its type; the others go to a quarantine with their file and first reason.
Every field counts, also an empty one at the line's end, so that a missing
value is reported by its name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.literals import finite, parse_double_literal, parse_int32, parse_int64
from reelrank.sources.ingest import read_outcome, write_outcomes
from reelrank.sources.text import read_lines

CALENDAR_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# How a field of each type is read; null stands for a text that is no such value.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "INT": parse_int32,
    "BIGINT": parse_int64,
    "DOUBLE": parse_double_literal,
    "DATE": lambda text: F.when(text.rlike(CALENDAR_DATE), text.try_cast("date")),
    "STRING": lambda text: text,
}


def parse_records(lines: DataFrame, separator: str, fields: dict[str, str]) -> DataFrame:
    """``lines`` (``source``, ``value``) with a typed column for each of ``fields`` (name: type) and ``reason``.

    ``separator`` is plain text. ``reason`` is null on accepted lines, else
    ``field_count`` or ``bad_`` and the name of the first field that is not a
    value of its type; the typed columns are then null.
    """
    literal = "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    split = lines.select("source", "value", F.split("value", literal, -1).alias("_f"))
    typed = split.select("source", "value", F.coalesce(F.size("_f"), F.lit(0)).alias("_n"), *[PARSERS[kind](F.get("_f", i)).alias(name) for i, (name, kind) in enumerate(fields.items())])
    values = {name: finite(F.col(name)) if kind == "DOUBLE" else F.col(name) for name, kind in fields.items()}
    typed = typed.select("source", "value", "_n", *[value.alias(name) for name, value in values.items()])
    reasons = [F.when(F.col("_n") != len(fields), "field_count"), *[F.when(F.col(name).isNull(), f"bad_{name}") for name in fields]]
    judged = typed.withColumn("reason", F.coalesce(*reasons))
    return judged.select("source", "value", *[F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in fields], "reason")


def load_records(spark: SparkSession, path: str, separator: str, fields: dict[str, str], out_dir: str) -> DataFrame:
    """The accepted records of a text file or folder; ``out_dir`` receives them and the quarantine in one write."""
    write_outcomes(parse_records(read_lines(spark, path), separator, fields), out_dir)
    return read_outcome(spark, out_dir, "accepted", list(fields), ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """What :func:`load_records` rejected: ``source`` (the file), ``value`` (the line) and ``reason``."""
    return read_outcome(spark, out_dir, "rejected", ["source", "value", "reason"], "source STRING, value STRING, reason STRING")


ORDER_FIELDS = {"order_id": "BIGINT", "customer_id": "BIGINT", "ordered_on": "DATE"}
ORDER_LINE_FIELDS = {"order_id": "BIGINT", "part_id": "BIGINT", "quantity": "DOUBLE"}


def load_purchases(spark: SparkSession, shop_dir: str, out_dir: str) -> DataFrame:
    """A shop's order lines with their order's customer and date, as ratings to learn from.

    ``shop_dir`` holds ``orders.txt``, separated by ``|``, and ``lineitem.txt``,
    separated by tabs. Lines of unknown or rejected orders are left out;
    repeated lines stay.
    """
    orders = load_records(spark, f"{shop_dir}/orders.txt", "|", ORDER_FIELDS, f"{out_dir}/orders")
    lines = load_records(spark, f"{shop_dir}/lineitem.txt", "\t", ORDER_LINE_FIELDS, f"{out_dir}/lineitem")
    return lines.join(orders, "order_id").select("order_id", "customer_id", "ordered_on", "part_id", "quantity")
