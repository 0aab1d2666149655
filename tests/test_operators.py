import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import (
    assign_consecutive_ids,
    covers_all,
    duplicate_keys,
    duplicate_rows,
    exclude_entities,
    first_crossing,
    group_extremes,
    orphan_keys,
    period_growth,
    rolling_ratio,
    share_of_total,
    time_to_nth,
    top_n_per_group,
)
from ledgerlens.operators.quality import column_rule_violations


def test_first_crossing_same_day_rows_share_total(spark):
    rows = [(1, "G", dt.date(2024, 1, 1), 60), (2, "G", dt.date(2024, 1, 2), 30), (3, "G", dt.date(2024, 1, 2), 20)]
    df = spark.createDataFrame(rows, "id int, k string, d date, v int")
    got = sorted((r.id, r.cum) for r in first_crossing(df, ["k"], "d", "v", 100, cumulative="cum").collect())
    assert got == [(2, 110), (3, 110)]


def test_period_growth_uses_time_order(spark):
    rows = [("a", dt.date(2023, 9, 1), 50), ("a", dt.date(2023, 12, 1), 100), ("a", dt.date(2024, 1, 1), 150)]
    df = spark.createDataFrame(rows, "k string, m date, v int")
    jan = period_growth(df, ["k"], "m", "v").filter(F.col("m") == dt.date(2024, 1, 1)).first()
    assert jan.growth_pct == 50.0


def test_rolling_ratio_example(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 10), (dt.date(2024, 1, 2), 30), (dt.date(2024, 1, 2), 30), (dt.date(2024, 1, 2), 30)], "d date, t int")
    day2 = rolling_ratio(df, "d", None, "t", 7).filter(F.col("d") == dt.date(2024, 1, 2)).first()
    assert day2.daily_ratio == 3 / 90 and day2.rolling_ratio == 4 / 100


def test_top_n_per_group_keeps_ties(spark):
    df = spark.createDataFrame([("g", "a", 9), ("g", "b", 9), ("g", "c", 7), ("g", "d", 5)], "g string, k string, v int")
    got = sorted(r.k for r in top_n_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == ["a", "b", "c"]


def test_group_extremes_tie_breaks(spark):
    df = spark.createDataFrame([("c", "Food", 5), ("c", "Bills", 5), ("c", "Fuel", 1), ("c", "Grocery", 1)], "c string, t string, v int")
    r = group_extremes(df, ["c"], "t", "v").first()
    assert (r.highest, r.lowest) == ("Food", "Fuel")


def test_time_to_nth_matches_brute_force(spark):
    rows = [(i, f"c{i % 3}", dt.date(2024, 1, 1) + dt.timedelta(days=(i * 7) % 40)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, c string, d date")
    got = {r.c: (r.first_time, r.nth_time) for r in time_to_nth(df, ["c"], "d", 20).collect()}
    for city in ("c0", "c1", "c2"):
        dates = sorted(d for i, c, d in rows if c == city)
        assert got[city] == (dates[0], dates[19])


def test_share_of_total_sums_to_one(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    out = share_of_total(df, ["k"]).collect()
    assert abs(sum(r.pct for r in out) - 1.0) < 1e-12 and {r.total for r in out} == {4}


def test_share_of_total_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([("a",)] * 1 + [("b",)] * 7, "k string")
    got = {r.k: r.pct for r in share_of_total(df, ["k"], scale=100.0, digits=2).collect()}
    assert got == {"a": 12.5, "b": 87.5}


def test_consecutive_ids_match_row_number(spark):
    rows = [(i % 7, i % 3, f"x{i % 5}") for i in range(300)] + [(1, 1, "x1")] * 5
    df = spark.createDataFrame(rows, "a int, b int, c string").repartition(5)
    got = assign_consecutive_ids(df, ["a", "b", "c"], start=10, id_col="id")
    brute = df.withColumn("id", F.row_number().over(Window.orderBy("a", "b", "c")) + 9)
    assert sorted(tuple(r) for r in got.select("a", "b", "c", "id").collect()) == sorted(
        tuple(r) for r in brute.select("a", "b", "c", "id").collect()
    )


def test_duplicate_rows_match_brute_force(spark):
    rows = [(i % 4, i, f"e{i % 3}") for i in range(60)] + [(0, 0, "e0")] * 3
    df = spark.createDataFrame(rows, "k int, o int, e string")
    got = duplicate_rows(df, ["k"], ["o", "e"])
    w = Window.partitionBy("k").orderBy("o", "e")
    brute = df.withColumn("rownum", F.row_number().over(w)).filter("rownum > 1")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in brute.collect())


def test_duplicate_keys_and_orphans(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, code string")
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [(1, 2)]
    parent = spark.createDataFrame([("a",)], "code string")
    assert sorted(tuple(r) for r in orphan_keys(df, "code", parent, "code").collect()) == [("b", 1), ("c", 1)]


def test_column_rules_report_every_rule(spark):
    df = spark.createDataFrame([(1, "x"), (None, "yy")], "a int, b string")
    got = {r.rule: r.violations for r in column_rule_violations(df, {"a_null": F.col("a").isNull(), "b_long": F.length("b") > 5}).collect()}
    assert got == {"a_null": 1, "b_long": 0}


def test_covers_all_relational_division(spark):
    likes = spark.createDataFrame([(1, "p"), (1, "q"), (1, "q"), (2, "p")], "u int, p string")
    photos = spark.createDataFrame([("p",), ("q",)], "p string")
    assert [tuple(r) for r in covers_all(likes, "u", "p", photos, covered="n").collect()] == [(1, 2)]


def test_exclude_entities_removes_all_rows_of_entity(spark):
    df = spark.createDataFrame([(1, "ok"), (1, "bad"), (2, "ok")], "r int, v string")
    kept = exclude_entities(df, "r", df.filter(F.col("v") == "bad"))
    assert [tuple(r) for r in kept.collect()] == [(2, "ok")]
