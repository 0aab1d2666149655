"""Physical-plan shapes the reports rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import card, ops, quality, sales, social
from tests.helpers import plan_text


@pytest.mark.parametrize("n", [3, 5, 6, 40])
def test_extremes_drop_copies_and_limit_each_task_first(spark, data_root, n):
    text = plan_text(card.run_spend_extremes(spark, str(data_root / "sf0.01"), n=n))
    assert text.count("WindowGroupLimit") >= 4 and text.count("FileScan") <= 2
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            assert "HashAggregate" in lines[i + 1]


@pytest.mark.parametrize("report", [card.run_top_city_share, ops.run_language_share])
def test_shares_read_their_table_once(spark, data_root, report):
    assert plan_text(report(spark, str(data_root / "sf0.01"))).count("FileScan") == 1


def test_reconciliation_aggregates_before_every_shuffle(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(sales.run_deduction_reconciliation(spark, str(data_root / "sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = text.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3 and "SortMergeJoin" in text
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1], "\n".join(lines[i : i + 2])


def test_consecutive_ids_avoid_single_partition_window_over_rows(spark, data_root):
    text = plan_text(quality.run_review_surrogate_ids(spark, str(data_root / "sf0.01")))
    assert "BroadcastHashJoin" in text
    assert "Window" not in text.split("BroadcastExchange")[0]


def test_time_windows_run_over_aggregated_rows(spark, data_root):
    base = str(data_root / "sf0.01")
    for df in (ops.run_rolling_throughput(spark, base), ops.run_user_growth(spark, base), card.run_days_to_nth(spark, base)):
        text = plan_text(df)
        window_at = text.index("Window [")
        assert "HashAggregate" in text[window_at:], text


def test_totals_are_sums_of_grouped_rows_not_joins(spark, data_root):
    text = plan_text(card.run_top_city_share(spark, str(data_root / "sf0.01")))
    assert "Subquery" not in text and "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(card.run_top_city_share(spark, str(data_root / "sf0.01")))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", text))
    assert schemas and all(set(re.findall(r"(\w+):", sch.removeprefix("struct<"))) <= {"city", "amount"} for sch in schemas), schemas


def plan_without_broadcasts(spark, report, *columns):
    """The plan of a report on tables with these columns."""
    tables = [spark.range(9).select(*(F.col("id").alias(c) for c in some.split())) for some in columns]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan_text(report(*tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tag_engagement_joins_photos_without_sorting(spark):
    text = plan_without_broadcasts(spark, social.tag_engagement, "tag", "photo_id tag", "user_id photo_id", "user_id photo_id")
    assert "ShuffledHashJoin [photo_id" in text and "SortMergeJoin [photo_id" not in text


def test_user_activity_joins_without_sorting(spark):
    text = plan_without_broadcasts(
        spark, social.user_activity, "user_id username", "photo_id user_id", "user_id photo_id", "user_id photo_id"
    )
    assert "ShuffledHashJoin [user_id" in text and "SortMergeJoin" not in text
