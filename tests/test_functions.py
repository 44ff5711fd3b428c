import datetime as dt

from pyspark.sql import functions as F

from tillhouse.functions.dates import batch_id, month_boundaries, sunday_week, year_boundaries
from tillhouse.functions.text import title_case, trim_all


def test_title_case_follows_punctuation_and_digits(spark):
    df = spark.createDataFrame([("o'doyle",), ("4y",), ("  new york ",), ("t-shirt",), ("ÉMILE",), ("西北 abc",),
                                ("emile.0@correio.test",), ("cafe\u0301s e\u0301mile",), (None,)], "s string")
    out = [r[0] for r in df.select(title_case(trim_all(F.col("s")))).collect()]
    assert out == ["O'Doyle", "4y", "New York", "T-Shirt", "Émile", "西北 Abc", "Emile.0@Correio.Test",
                   "Cafe\u0301s E\u0301mile", None]


def test_trim_all_strips_unicode_white_space(spark):
    df = spark.createDataFrame([("\t a b ",), (" x\n",), ("",)], "s string")
    assert [r[0] for r in df.select(trim_all(F.col("s"))).collect()] == ["a b", "x", ""]


def test_batch_id_from_file_name(spark):
    df = spark.createDataFrame([("stores_20240102T030405.csv",), ("a_b_20220101T000000.csv",), ("nostamp.csv",)], "f string")
    assert [r[0] for r in df.select(batch_id(F.col("f"))).collect()] == [1704164645, 1640995200, None]


def test_sunday_week_matches_strftime_u(spark):
    days = [dt.date(1995, 1, 1) + dt.timedelta(days=i) for i in range(0, 12000, 7)] + [dt.date(2024, 1, 6)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(sunday_week(F.col("d"))).collect()]
    assert got == [int(d.strftime("%U")) for d in days]


def test_boundary_counting_differences(spark):
    df = spark.createDataFrame([(dt.date(2022, 12, 31), dt.date(2024, 1, 1)), (dt.date(2006, 12, 31), dt.date(2024, 1, 1))],
                               "a date, b date")
    got = df.select(month_boundaries(F.col("a"), F.col("b")), year_boundaries(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(13, 2), (13 + 12 * 17 - 12, 18)]
