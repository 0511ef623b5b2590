"""Column helpers: amounts, file dates, trimming, names and minute gaps."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bankwatch.functions.scalars import (
    amount_is_valid,
    feed_of_file,
    file_date,
    full_name,
    minutes_between,
    parse_amount,
    parse_trans_date,
    trim_outer,
)


def test_amounts(spark):
    cases = [("1046,40", Decimal("1046.40")), ("500", Decimal("500.00")), ("12.5", Decimal("12.50")),
             ("-3,1", Decimal("-3.10")), ("oops", None), ("12,3,4", None), ("1 046,40", None),
             ("", None), (None, None), ("n/a", None), ("9999999999999", None),
             ("999999999999,99", Decimal("999999999999.99"))]
    df = spark.createDataFrame(cases, "a string, expected decimal(14,2)")
    got = df.select("a", F.when(amount_is_valid("a"), parse_amount("a")).alias("v"), "expected")
    for a, v, expected in got.collect():
        assert v == expected, a


def test_file_dates_and_feeds(spark):
    names = [("transactions_01032025.txt", "transactions", dt.date(2025, 3, 1)),
             ("terminals_28022025.xlsx", "terminals", dt.date(2025, 2, 28)),
             ("passport_blacklist_05032025.xlsx", "passport_blacklist", dt.date(2025, 3, 5)),
             ("Transactions_01032025.TXT", None, dt.date(2025, 3, 1)),
             ("transactions_31022025.txt", "transactions", None),
             ("terminals_2025-02-27.xlsx", None, None),
             ("passport_blacklist_05032025 (1).xlsx", None, None),
             ("~$terminals_28022025.xlsx", None, dt.date(2025, 2, 28)),
             ("transactions_26022025.txt.tmp", None, None)]
    df = spark.createDataFrame(names, "n string, feed string, d date")
    for n, feed, d, got_feed, got_d in df.select(
            "*", feed_of_file("n"), file_date("n")).collect():
        assert got_feed == feed, n
        if feed is not None:
            assert got_d == d, n


def test_trans_dates_trim_and_names(spark):
    df = spark.createDataFrame(
        [("2021-03-02 10:00:00", "  4000 0000 ", "A", "B", "C"),
         ("2021-02-30 10:00:00", "x", "A", "B", None),
         ("02.03.2021 10:00", " y\t", "A", None, "C")],
        "ts string, card string, l string, f string, p string")
    got = df.select(parse_trans_date("ts").alias("t"), trim_outer("card").alias("c"),
                    full_name("l", "f", "p").alias("n")).collect()
    assert got[0]["t"] == dt.datetime(2021, 3, 2, 10, 0)
    assert got[1]["t"] is None and got[2]["t"] is None
    assert [r["c"] for r in got] == ["4000 0000", "x", "y"]
    assert [r["n"] for r in got] == ["A B C", None, None]


def test_minutes_between(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 2, 10, 0), dt.datetime(2021, 3, 2, 10, 59, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    (m,) = df.select(minutes_between("a", "b")).first()
    assert abs(m - (59 + 59 / 60)) < 1e-9
