"""Reports on the weeks in which users were active, without a query for each week.

Weekly distinct users are stored as bitmaps, one bit for each user id. Bitmaps of any weeks
and devices can be joined, and the joined bits counted, so distinct users over several
weeks are exact and never need the event log again. Weeks run from Sunday to Saturday in
UTC, over the ends of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import utc_date, week_start
from ledgerlens.plans.loads import overwrite_partitions, overwrite_table, table_exists
from ledgerlens.session import ensure_checkpoint_dir, fresh_dir
from ledgerlens.sources.tables import load, touched_partitions

WEEKLY_USERS_SCHEMA = "week_start date, device string, bucket long, users binary"


def weekly_user_bitmaps(events: DataFrame) -> DataFrame:
    """The engaged users of every week and device, as bitmaps of up to 32,768 user ids each."""
    engaged = events.filter((F.col("event_type") == "engagement") & F.col("user_id").isNotNull())
    return engaged.groupBy(
        week_start(utc_date("occurred_at")).alias("week_start"), "device", F.bitmap_bucket_number("user_id").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))


def store_weekly_users(spark: SparkSession, events: DataFrame, target: str) -> DataFrame:
    """Add events to the stored bitmaps at ``target``, rewriting only their weeks; return all bitmaps.

    Events may be late, repeated or stored before: a bit that is set stays set.
    """
    fresh = weekly_user_bitmaps(events)
    if not table_exists(spark, target):
        overwrite_table(fresh, target, ["week_start"])
    else:
        ensure_checkpoint_dir(spark)
        fresh = fresh.checkpoint(eager=True)
        stored = spark.read.schema(WEEKLY_USERS_SCHEMA).parquet(target)
        both = touched_partitions(stored, fresh.select("week_start").distinct()).unionByName(fresh)
        joined = both.groupBy("week_start", "device", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
        overwrite_partitions(joined.checkpoint(eager=True), target, ["week_start"])
    return spark.read.schema(WEEKLY_USERS_SCHEMA).parquet(target)


def rolling_active_users(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """Distinct users of each week and of it with the ``weeks`` - 1 calendar weeks before, per device and overall.

    A device has a row for the weeks in which it was used, events without a device being a
    group of their own. The rows of all devices together have ``all_devices`` set.
    """
    spread = weekly.select(
        "device", "bucket", "users", F.explode(F.array(*(F.lit(7 * i) for i in range(weeks)))).alias("later"), "week_start"
    ).withColumn("week", F.date_add("week_start", F.col("later")))
    per_device = spread.groupBy("week", "device", "bucket").agg(
        F.bitmap_or_agg(F.when(F.col("later") == 0, F.col("users"))).alias("own"), F.bitmap_or_agg("users").alias("all")
    )
    overall = per_device.groupBy("week", "bucket").agg(F.bitmap_or_agg("own").alias("own"), F.bitmap_or_agg("all").alias("all"))
    both = per_device.withColumn("all_devices", F.lit(False)).unionByName(
        overall.withColumns({"device": F.lit(None).cast("string"), "all_devices": F.lit(True)})
    )
    return (
        both.groupBy(F.col("week").alias("week_start"), "device", "all_devices")
        .agg(F.sum(F.bitmap_count("own")).alias("users_1w"), F.sum(F.bitmap_count("all")).alias(f"users_{weeks}w"))
        .filter("users_1w > 0")
    )


def retention_matrix(events: DataFrame) -> DataFrame:
    """How many users of each sign-up week engaged in each later week.

    The log is reduced to one row for each user, with the weeks they completed a sign-up and
    the weeks they engaged, in which all cohorts and offsets are found at once. Every cohort has a row
    for offset 0; other offsets only if somebody engaged.
    """
    week = week_start(utc_date("occurred_at"))
    completed = (F.col("event_type") == "signup_flow") & (F.col("event_name") == "complete_signup")
    users = events.filter(completed | (F.col("event_type") == "engagement")).groupBy("user_id").agg(
        F.collect_set(F.when(completed, week)).alias("cohorts"),
        F.collect_set(F.when(F.col("event_type") == "engagement", week)).alias("engaged"),
    )
    cohorts = users.select(F.explode("cohorts").alias("cohort_week"), "engaged")
    offsets = F.transform("engaged", lambda w: F.floor(F.datediff(w, "cohort_week") / 7).cast("int"))
    seen = cohorts.withColumn("offsets", F.filter(offsets, lambda i: i >= 0))
    each = seen.select(
        "cohort_week",
        F.explode(F.array_union("offsets", F.array(F.lit(0)))).alias("week_offset"),
        F.array_contains("offsets", 0).alias("at_once"),
    )
    retained = (F.col("week_offset") > 0) | F.col("at_once")
    counts = each.groupBy("cohort_week", "week_offset").agg(F.count("*").alias("n"), F.count_if(retained).alias("retained"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("n"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "week_offset", size.alias("cohort_size"), "retained").withColumn(
        "retained_pct", F.lit(100.0) * F.col("retained") / F.col("cohort_size")
    )


def run_rolling_active_users(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    target = target or f"{fresh_dir(spark, 'weekly_users')}/table"
    return rolling_active_users(store_weekly_users(spark, load(spark, base, "product_events"), target))


def run_retention_matrix(spark: SparkSession, base: str) -> DataFrame:
    return retention_matrix(load(spark, base, "product_events"))


_WEEK = "CAST(date_trunc('day', occurred_at) - INTERVAL 1 DAY * dayofweek(occurred_at) AS DATE)"

ROLLING_ACTIVE_USERS_SQL = f"""
WITH e AS (SELECT DISTINCT {_WEEK} AS w, device, user_id FROM product_events WHERE event_type = 'engagement'),
k AS (SELECT DISTINCT w, device, false AS all_devices FROM e UNION ALL SELECT DISTINCT w, NULL, true FROM e)
SELECT k.w AS week_start, k.device, k.all_devices,
       COUNT(DISTINCT CASE WHEN e.w = k.w THEN e.user_id END) AS users_1w, COUNT(DISTINCT e.user_id) AS users_4w
FROM k JOIN e ON e.w BETWEEN k.w - 21 AND k.w AND (k.all_devices OR e.device IS NOT DISTINCT FROM k.device)
GROUP BY ALL
"""

RETENTION_MATRIX_SQL = f"""
WITH s AS (SELECT DISTINCT {_WEEK} AS c, user_id FROM product_events WHERE event_type = 'signup_flow' AND event_name = 'complete_signup'),
e AS (SELECT DISTINCT {_WEEK} AS w, user_id FROM product_events WHERE event_type = 'engagement'),
n AS (SELECT c, COUNT(*) AS cohort_size FROM s GROUP BY c),
r AS (SELECT c, CAST((w - c) // 7 AS INTEGER) AS k, COUNT(*) AS retained FROM s JOIN e USING (user_id) WHERE w >= c GROUP BY ALL),
o AS (SELECT c, k FROM r UNION SELECT c, 0 FROM n)
SELECT o.c AS cohort_week, o.k AS week_offset, cohort_size, COALESCE(retained, 0) AS retained,
       100.0::DOUBLE * COALESCE(retained, 0) / cohort_size AS retained_pct
FROM o JOIN n ON n.c = o.c LEFT JOIN r ON r.c = o.c AND r.k = o.k
"""
