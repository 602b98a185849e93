"""Column expressions on rows built in the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.calendar import elapsed_days, month_name, weekday_name
from salesmart.functions.cleaning import null_if_token
from salesmart.functions.labels import clip_upper, percent_label, pounds_label, segment
from salesmart.functions.parsing import lenient_decimal, lenient_timestamp


def column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_match_exactly(spark):
    got = column(spark, ["NA", " NA", "na", "", "  ", "nan", "-1.#QNAN", "N/A N/A", None, "x"], null_if_token)
    assert got == [None, " NA", "na", None, "  ", None, None, "N/A N/A", None, "x"]


def test_lenient_decimal(spark):
    values = ["2.5", " 6 ", "+5", "5.", ".5", "1e3", "1,250.00", "inf", "NaN", "abc", "0.0000005",
              "-0.0000005", "999999999999.999999", "9999999999999", ".", "-", None]
    got = column(spark, values, lenient_decimal)
    assert got == [Decimal("2.5"), Decimal("6"), Decimal("5"), Decimal("5"), Decimal("0.5"), None, None, None,
                   None, None, Decimal("0.000001"), Decimal("-0.000001"), Decimal("999999999999.999999"), None,
                   None, None, None]


def test_lenient_timestamp(spark):
    values = ["2021-01-05", "2021-01-05 10:00", "2021-01-05 10:00:07", "2021-02-30", "06/21/2021 09:18",
              "not a date", "2021-01-05T10:00:00", "2021-01-05\n", " 2021-01-05", "2021-01-05 24:00:00", None]
    got = column(spark, values, lenient_timestamp)
    assert got == [dt.datetime(2021, 1, 5), dt.datetime(2021, 1, 5, 10), dt.datetime(2021, 1, 5, 10, 0, 7),
                   None, None, None, None, None, None, None, None]


def test_segments_and_clip(spark):
    assert column(spark, [1, 2, 4, 5, 40], segment, "bigint") == ["One-time", "Repeat", "Repeat", "Loyal", "Loyal"]
    assert column(spark, [1, 10, 11, None], lambda c: clip_upper(c, 10), "bigint") == [1, 10, 10, None]


def test_labels_round_half_even(spark):
    got = column(spark, [Decimal("2.50"), Decimal("3.50"), Decimal("1234567.89")], pounds_label, "decimal(24,2)")
    assert got == ["£2", "£4", "£1,234,568"]
    assert column(spark, [47.25, 100.0, 0.0], percent_label, "double") == ["47.2%", "100.0%", "0.0%"]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(elapsed_days(F.col("a"), F.col("b")), month_name(F.to_date("a")), weekday_name(F.to_date("a"))).first()
    assert tuple(row) == (0, "January", "Friday")


def test_calendar_ignores_session_time_zone(spark):
    from salesmart.functions.calendar import date_key, month_key

    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 31, 23, 59),), (dt.datetime(2021, 3, 1, 0, 0),), (dt.datetime(2018, 11, 4, 0, 30),),
         (None,)],
        "t timestamp_ntz",
    )
    exprs = [month_key(F.col("t")), date_key(F.col("t")), weekday_name(F.to_date("t"))]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Sao_Paulo", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in df.select(*exprs).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
    assert results[0][0][0] == "2021-01" and results[0][1][0] == "2021-03"
    assert results[0][3] == (None, None, None)
