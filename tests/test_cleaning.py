"""Column cleaning rules on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.functions import cleaning as C


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_transaction_time_layouts(spark):
    got = one_col(spark, [
        "2021-03-04 10:00:00", "2021-01-01T00:30:00+02:00", "2022-04-11T16:06:10.345-01:30",
        "04/03/2021 10:00:00", "n/a", "", None, "2021-02-30 10:00:00", "2021-3-4 10:00:00", " 2021-03-04 10:00:00",
    ], C.parse_transaction_ts)
    assert got == [
        dt.datetime(2021, 3, 4, 10), dt.datetime(2020, 12, 31, 22, 30), dt.datetime(2022, 4, 11, 17, 36, 10, 345000),
        dt.datetime(2021, 3, 4, 10), None, None, None, None, None, None,
    ]


def test_transaction_times_at_the_edges_of_their_layouts(spark):
    got = one_col(spark, [
        "2022-04-11T16:06:10.123456789-00:30", "2022-04-11T16:06:10+19:30", "2022-04-11T16:06:10.+01:00", "2022-04-11T16:06:10",
        "2022-02-30T16:06:10+01:00", "31/12/2021 23:59:59", "31/02/2021 10:00:00", "04/13/2021 10:00:00", "04/03/2021 24:00:00",
    ], C.parse_transaction_ts)
    assert got == [dt.datetime(2022, 4, 11, 16, 36, 10, 123456), dt.datetime(2022, 4, 10, 20, 36, 10), None, None,
                   None, dt.datetime(2021, 12, 31, 23, 59, 59), None, None, None]


def test_trimming_takes_white_space_from_the_edges_only(spark):
    got = one_col(spark, [" a b\t", "\r\n\v\fa\n\n", " \n", "", None, "a \u0085", "a \u2028"], C.trim_ws)
    assert got == ["a b", "a", "", "", None, "a \u0085", "a \u2028"]


def test_amount_defaults_to_zero(spark):
    got = one_col(spark, ["12.50", " 7 ", "-3.1", "259,41", "$5.00", "abc", "", None, "1.234", "12."], C.clean_amount)
    assert got == [Decimal("12.50"), Decimal("7.00"), Decimal("-3.10"), Decimal(0), Decimal(0), Decimal(0),
                   Decimal(0), Decimal(0), Decimal(0), Decimal("12.00")]


def test_declined_flags(spark):
    ints = one_col(spark, ["1", "0", " 1", "0 ", "true", "yes", "", None, "2", "-0"], C.flag_from_integer)
    assert ints == [True, False, True, False, None, None, None, None, True, False]
    words = one_col(spark, ["YES", "0", "junk", None, "True ", " 1"], C.flag_from_words)
    assert words == [True, False, False, None, True, True]


def test_id_lists(spark):
    got = one_col(spark, ["3, 1,3", "1,x", "", None, "5,  6 ,", "1.5,2"], C.split_id_list)
    assert got == [[3, 1, 3], [1], [], None, [5, 6], [2]]


def test_currency_digits_and_dates(spark):
    assert one_col(spark, ["$12.50", "$1,200.50", "12.5", "$ 9.99", "", None], C.clean_currency) == [
        Decimal("12.50"), None, Decimal("12.50"), Decimal("9.99"), None, None]
    assert one_col(spark, ["WH--7", "WH", "wh-12b", None], C.extract_digits) == [7, None, 12, None]
    assert one_col(spark, ["3/4/25", "03/04/69", "03/04/70", "00/00/00", "10/27", None], C.parse_month_first_date) == [
        dt.date(2025, 3, 4), dt.date(2069, 3, 4), dt.date(1970, 3, 4), None, None, None]
    assert one_col(spark, ["Feb 7, 1988", "Feb 07, 1988", "Feb 7 1988", "n/a"], C.parse_month_name_date) == [
        dt.date(1988, 2, 7), dt.date(1988, 2, 7), None, None]


def test_tax_and_currency_text(spark):
    got = one_col(spark, [Decimal("100"), Decimal("0.05"), None], lambda c: C.tax_inclusive(c), "decimal(12,2)")
    assert got == [Decimal("121.000000000"), Decimal("0.061000000"), None]
    assert one_col(spark, [Decimal("1234.5"), Decimal("2.675")], C.format_currency, "decimal(12,3)") == [
        "$1234.50", "$2.68"]


def test_stable_bucket_ignores_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.b for r in df.select("k", C.stable_bucket("k", 50, 3).alias("b")).collect()}
    b = {r.k: r.b for r in df.repartition(7).select("k", C.stable_bucket("k", 50, 3).alias("b")).collect()}
    assert a == b and set(a.values()) <= set(range(50))
