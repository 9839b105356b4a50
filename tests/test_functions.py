from decimal import Decimal

from pyspark.sql import functions as F

from paceline.functions import bucket_index, chip_seconds, clean_text, duration_seconds, field_value, mean_rounded
from paceline.sources.sinks import delimited_lines


# Values below are made up for the tests.


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_duration_seconds_reads_hours_of_any_width(spark):
    got = _one(spark, [("2:07:57",), ("02:07:57",), ("25:00:01",)], "t string", duration_seconds("t"))
    assert got == [7677, 7677, 90001]


def test_duration_seconds_is_null_for_unreadable_text(spark):
    vals = [("-",), ("",), ("7:57",), ("1:61:00",), (None,), ("1:00:00\n",), (" 1:00:00",), ("1:00:60",)]
    assert _one(spark, vals, "t string", duration_seconds("t")) == [None] * len(vals)


def test_chip_seconds_accepts_minutes_hours_and_fractions(spark):
    vals = [("9:53",), ("9:53.1",), ("1:02:03",), ("1:02:03.5",), ("",), ("1:2:03",), ("x",), ("9:60",)]
    got = _one(spark, vals, "t string", chip_seconds("t"))
    assert got[:4] == [593.0, 593.1, 3723.0, 3723.5]
    assert got[4:] == [None, None, None, None]


def test_bucket_index_truncates(spark):
    got = _one(spark, [(39,), (40,), (99,), (100,), (None,)], "a int", bucket_index("a", 10))
    assert got == [3, 4, 9, 10, None]
    got = _one(spark, [(99,), (100,)], "a int", bucket_index("a", 100))
    assert got == [0, 1]


def test_mean_rounded_is_half_up_from_integers(spark):
    df = spark.createDataFrame([(1, 1)] * 199 + [(1, 2)], "g int, s long")
    assert df.groupBy().agg(mean_rounded("s")).collect()[0][0] == Decimal("1.01")
    # 1.005 exactly: half up, not banker's or binary rounding
    df = spark.createDataFrame([(1, 1), (1, 1)] + [(1, 1)] * 197 + [(1, 2)], "g int, s long")
    assert df.groupBy().agg(mean_rounded("s")).collect()[0][0] == Decimal("1.01")
    empty = spark.createDataFrame([(1, None)], "g int, s long")
    assert empty.groupBy().agg(mean_rounded("s")).collect()[0][0] is None
    hours = spark.createDataFrame([(1, 3600 * 2 + 18)], "g int, s long")  # 2.005 h
    assert hours.groupBy().agg(mean_rounded("s", 3600)).collect()[0][0] == Decimal("2.01")


def test_clean_text_strips_then_replaces_commas(spark):
    vals = [(" a,b, ",), (None,), (" x\n",), ("a, b",)]
    assert _one(spark, vals, "t string", clean_text("t")) == ["a b ", "", "x", "a  b"]


def test_field_value_last_duplicate_wins(spark):
    df = spark.createDataFrame(
        [([("bib", "1"), ("city", "X"), ("bib", "2")],)], "f array<struct<name:string,value:string>>"
    )
    row = df.select(field_value("f", "bib").alias("b"), field_value("f", "age").alias("a")).collect()[0]
    assert row["b"] == "2" and row["a"] is None


def test_delimited_lines_end_every_field_with_a_comma(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert delimited_lines(df).collect()[0][0] == "a,,c,"
    assert F is not None
