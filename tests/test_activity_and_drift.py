"""Stored weekly users, retention, as-of lookups, delivery drift and follower reports on rows made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.temporal import latest_before
from ledgerlens.plans import delivery_drift, ops, social, user_weeks
from ledgerlens.sources.tables import load
from tests.helpers import assert_matches_sql, duck, plan_text


def test_weekly_users_stored_in_parts_equal_one_load(spark, data_root, tmp_path):
    events = load(spark, str(data_root / "sf0.001"), "product_events")
    first = events.filter("occurred_at < '2024-01-10'")
    late = events.filter("occurred_at >= '2024-01-04'")  # overlaps with the first part
    user_weeks.store_weekly_users(spark, first, f"{tmp_path}/t")
    stored = user_weeks.store_weekly_users(spark, late, f"{tmp_path}/t")
    found = user_weeks.rolling_active_users(stored)
    assert_matches_sql(found, duck(data_root / "sf0.001"), user_weeks.ROLLING_ACTIVE_USERS_SQL)


def test_retention_matrix_agrees_with_the_report_of_one_cohort(spark, data_root):
    events = load(spark, str(data_root / "sf0.01"), "product_events")
    matrix = {(str(r.cohort_week), r.week_offset): r for r in user_weeks.retention_matrix(events).collect()}
    for offset in (1, 3):
        cohort = ops.cohort_retention(events, 2024, 5, offset)  # the week from 2024-02-04 on
        size, retained = cohort.agg(F.count("*"), F.sum("retained")).first()
        row = matrix["2024-02-04", offset]
        assert (row.cohort_size, row.retained) == (size, retained)


def test_latest_before_equals_looking_through_all_earlier_rows(spark):
    pick = random.Random(3)
    asked = [(i, pick.choice("abc"), pick.randrange(12)) for i in range(60)]
    past = [(key, year, 100 * year + i) for i, key in enumerate("ab") for year in pick.sample(range(12), 5)]
    found = latest_before(
        spark.createDataFrame(asked, "id int, key string, year int"),
        spark.createDataFrame(past, "key string, year int, price int"),
        ["key"], "year", ["price"],
    )
    for r in found.collect():
        earlier = [(y, p) for k, y, p in past if k == r.key and y < r.year]
        assert (r.last_year, r.last_price) == max(earlier, default=(None, None))
    assert found.count() == len(asked)


def test_a_delivery_ten_times_too_high_is_shifted(spark, data_root, tmp_path):
    deliveries = load(spark, str(data_root / "sf0.01"), "sales_deliveries").filter("delivery_no <= 24")  # the last ones are tiny
    wrong = F.when(F.col("delivery_no") == 20, 10).otherwise(1) * F.col("sold_quantity")
    deliveries = deliveries.withColumn("sold_quantity", wrong)
    delivery_drift.store_summaries(spark, deliveries.filter("delivery_no <= 12"), f"{tmp_path}/t")
    stored = delivery_drift.store_summaries(spark, deliveries, f"{tmp_path}/t")
    found = {r.delivery_no: r for r in delivery_drift.delivery_drift(stored).collect()}
    assert [n for n, r in sorted(found.items()) if r.shifted] == [20]
    rows = deliveries.filter("sold_quantity is not null").dropDuplicates(["line_id", "delivery_no"]).collect()
    for n, r in found.items():
        for values, quantile, got in (
            ([x.sold_quantity for x in rows if x.delivery_no == n], 0.5, r.median),
            ([x.sold_quantity for x in rows if x.delivery_no == n], 0.9, r.p90),
            ([x.sold_quantity for x in rows if x.delivery_no < n], 0.5, r.earlier_median),
            ([x.sold_quantity for x in rows if x.delivery_no < n], 0.9, r.earlier_p90),
        ):
            if not values:
                assert got is None
                continue
            assert sum(v < got for v in values) <= (quantile + 0.02) * len(values)
            assert sum(v <= got for v in values) >= (quantile - 0.02) * len(values)


def test_follower_reports_equal_walking_the_network(spark):
    pick = random.Random(5)
    users = [(i, f"u{i}" if i else None) for i in range(25)]
    pairs = [(pick.randrange(-1, 27), min(pick.randrange(27), pick.randrange(27))) for _ in range(140)]
    pairs += [(None, 1), (1, None), (2, 2), pairs[0]]
    people = spark.createDataFrame(users, "user_id long, username string")
    links = spark.createDataFrame(pairs, "follower_id long, followee_id long")
    known = {(a, b) for a, b in pairs if a is not None and b is not None and a != b and 0 <= a < 25 and 0 <= b < 25}
    follows = {i: {b for a, b in known if a == i} for i, _ in users}
    followed = {i: {a for a, b in known if b == i} for i, _ in users}

    reach = {r.user_id: tuple(r)[2:] for r in social.follow_reach(people, links).collect()}
    for i, _ in users:
        readers = followed[i].union(*(followed[f] for f in followed[i])) - {i}
        assert reach[i] == (len(followed[i]), len(follows[i]), len(followed[i] & follows[i]), len(readers))

    found: dict[int, list] = {}
    for r in social.follow_suggestions(people, links, n=3).orderBy("user_id", "position").collect():
        found.setdefault(r.user_id, []).append((r.suggested_id, r.shared))
    for i, _ in users:
        shared = Counter(c for f in follows[i] for c in follows[f] if c != i and c not in follows[i])
        assert found.get(i, []) == sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:3]


def test_follower_reports_shuffle_lists_not_single_paths(spark):
    people = spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, username string")
    links = spark.createDataFrame([(1, 2), (2, 1)], "follower_id long, followee_id long")
    for report in (social.follow_suggestions, social.follow_reach):
        keys = re.findall(r"hashpartitioning\((\w+)#\w+, (\w+)#\w+,", plan_text(report(people, links)))
        assert not keys  # follows are made distinct as one set for each user, not pair by pair


def test_follow_reach_keeps_repeated_unnamed_and_unconnected_users(spark):
    people = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")], "user_id long, username string")
    links = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (None, 1), (9, 1)], "follower_id long, followee_id long")
    found = sorted(map(tuple, social.follow_reach(people, links).collect()), key=str)
    assert found == [(1, "a", 1, 1, 1, 1), (1, "a", 1, 1, 1, 1), (2, None, 1, 1, 1, 1), (3, "c", 0, 0, 0, 0), (None, "d", 0, 0, 0, 0)]
    assert {tuple(r)[2:] for r in social.follow_reach(people, links.limit(0)).collect()} == {(0, 0, 0, 0)}


@pytest.mark.parametrize("by", ["follower_id", "followee_id"])
def test_known_follows_are_distinct_pairs_of_different_known_users(spark, by):
    people = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "user_id long")
    pairs = [(1, 2), (1, 2), (2, 1), (3, 3), (None, 1), (1, None), (9, 1), (1, 9), (3, 1)]
    links = spark.createDataFrame(pairs, "follower_id long, followee_id long")
    assert sorted(map(tuple, social.known_follows(people, links, by).collect())) == [(1, 2), (2, 1), (3, 1)]
    assert social.known_follows(people, links.limit(0), by).count() == 0
