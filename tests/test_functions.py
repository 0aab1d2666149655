import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fiscal_quarter, fiscal_year, fiscal_year_bounds, sunday_week, utc_date, week_start


def test_fiscal_year_and_quarter_edges(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 8, 31),), (dt.date(2020, 9, 1),), (None,)], "d date"
    ).select(fiscal_year("d").alias("fy"), fiscal_quarter("d").alias("q"))
    assert [tuple(r) for r in df.collect()] == [(2020, "Q4"), (2021, "Q1"), (None, None)]


def test_fiscal_year_bounds():
    assert fiscal_year_bounds(2024) == (dt.date(2023, 9, 1), dt.date(2024, 8, 31))


def test_sunday_week_examples(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),), (dt.date(2023, 1, 1),)], "d date"
    ).select(sunday_week("d").alias("w"))
    assert [r.w for r in df.collect()] == [0, 1, 1]


def test_sunday_week_matches_strftime_every_day(spark):
    start = dt.date(1999, 1, 1)
    days = spark.range(0, 366 * 12).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in days.select("d", sunday_week("d").alias("w")).collect()}
    for d, w in got.items():
        assert w == int(d.strftime("%U")), d


def test_week_start_is_previous_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 3),), (dt.date(2024, 1, 7),)], "d date")
    assert [r.s for r in df.select(week_start("d").alias("s")).collect()] == [dt.date(2023, 12, 31), dt.date(2024, 1, 7)]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert df.select(utc_date("t").alias("d")).first().d == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shuffle_partitions_for_scales_with_input():
    from ledgerlens.session import shuffle_partitions_for

    assert shuffle_partitions_for(10**6) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600
