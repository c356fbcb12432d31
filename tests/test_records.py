"""Loading text files of any record type."""

from datetime import date

from reelrank.sources import records

FIELDS = {"id": "BIGINT", "day": "DATE", "amount": "DOUBLE", "note": "STRING"}


def parsed(spark, separator, lines):
    given = spark.createDataFrame([("f", line) for line in lines], "source string, value string")
    return [tuple(r)[2:] for r in records.parse_records(given, separator, FIELDS).collect()]


def test_types_and_first_reason(spark):
    rejected = lambda reason: (None, None, None, None, reason)
    lines = {
        "1|2020-02-29|2.5|x": (1, date(2020, 2, 29), 2.5, "x", None),
        "9223372036854775807|0001-01-01|1e3|": (2**63 - 1, date(1, 1, 1), 1000.0, "", None),
        "9223372036854775808|2020-01-01|1|x": rejected("bad_id"),
        "1.0|2020-01-01|1|x": rejected("bad_id"),
        "1|2021-02-29|1|x": rejected("bad_day"),
        "1|2021-2-1|1|x": rejected("bad_day"),
        "1|2021-02-01 |1|x": rejected("bad_day"),
        "1||NaN|x": rejected("bad_day"),
        "1|2021-02-01|NaN|x": rejected("bad_amount"),
        "1|2021-02-01|1e999|x": rejected("bad_amount"),
        "1|2021-02-01|1": rejected("field_count"),
        "1|2021-02-01|1|x|": rejected("field_count"),
        "": rejected("field_count"),
        None: rejected("field_count"),
    }
    assert parsed(spark, "|", lines) == list(lines.values())


def test_separators_are_plain_text(spark):
    for separator in ("\t", ".*", "\\E", "a\\Eb", "$", "::", "[", " "):
        assert parsed(spark, separator, [separator.join(["7", "2020-01-02", "3", "n"])]) == [(7, date(2020, 1, 2), 3.0, "n", None)]


def test_purchases_from_files(spark, out_dir):
    files = {"orders.txt": ["1|10|2020-01-01", "2|11|", "3|12|2020-01-03"], "lineitem.txt": ["1\t5\t2.0", "1\t5\t2.0", "2\t5\t1", "3\t\t1", "3\t6\tx", "4\t6\t1"]}
    for name, lines in files.items():
        spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{out_dir}/shop/{name}")
    bought = records.load_purchases(spark, f"{out_dir}/shop", f"{out_dir}/loaded")
    assert [tuple(r) for r in bought.collect()] == [(1, 10, date(2020, 1, 1), 5, 2.0)] * 2
    bad = {name: {(r.value, r.reason) for r in records.quarantined_lines(spark, f"{out_dir}/loaded/{name}").collect()} for name in ("orders", "lineitem")}
    assert bad == {"orders": {("2|11|", "bad_ordered_on")}, "lineitem": {("3\t\t1", "bad_part_id"), ("3\t6\tx", "bad_quantity")}}
