"""Whether and when people come back to the product after an email, kept current from two streams.

Emails and product events can arrive in any order, however late. Each micro-batch adds its
sends and visits to tables that hold every one once, and then settles the days of sends it
can have changed: those of its own sends and the week before each of its visits. A batch
that runs again adds nothing and settles the same days alike, so a stop at any point is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import utc_date
from ledgerlens.plans.loads import merge_distinct, overwrite_partitions, table_exists
from ledgerlens.session import job_dir
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming.ingest import FILES_A_BATCH, source_progress

SENDS = ("sent_weekly_digest", "sent_reengagement_email")
RETURN_DAYS = 7
SEND_SCHEMA = "user_id long, sent_at timestamp, action string, sent_date date"
VISIT_SCHEMA = "user_id long, visited_at timestamp, visit_date date"
RETURN_COLUMNS = ["user_id", "sent_at", "action", "returned_at"]


def first_returns(sends: DataFrame, visits: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Add to each send the user's earliest later visit, at most ``days`` days on, as ``returned_at``.

    Time is cut into stretches as long as the limit, and a send looks for visits in its own
    stretch and the next. A user's visits are thus sorted a stretch at a time, so one user with
    a large share of all visits does not fill a task.
    """
    limit = days * 86_400_000_000
    asked = sends.withColumn("_at", F.unix_micros("sent_at"))
    stretch = F.floor(F.col("_at") / limit)
    asked = asked.withColumn("_stretch", F.explode(F.array(stretch, stretch + 1)))
    seen = visits.select("user_id", F.unix_micros("visited_at").alias("_at"), F.col("visited_at").alias("_visit"))
    both = asked.unionByName(seen.withColumn("_stretch", stretch), allowMissingColumns=True)
    # from the last on; a visit at the very time of a send comes after it and doesn't count
    later = Window.partitionBy("user_id", "_stretch").orderBy(F.desc("_at"), F.col("_visit").asc_nulls_first())
    later = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_next", F.last("_visit", ignorenulls=True).over(later)).filter("action is not null")
    in_time = F.unix_micros("_next") - F.col("_at") <= limit
    return found.groupBy(*sends.columns).agg(F.min(F.when(in_time, F.col("_next"))).alias("returned_at"))


def settle_returns(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Fold one batch of ``user_id``, ``occurred_at``, ``action`` (null for a visit) into the tables under ``root``."""
    day = utc_date("occurred_at")
    sent = F.col("action").isNotNull()
    sends = batch.filter(sent).select("user_id", F.col("occurred_at").alias("sent_at"), "action", day.alias("sent_date"))
    visits = batch.filter(~sent).select("user_id", F.col("occurred_at").alias("visited_at"), day.alias("visit_date"))
    merge_distinct(spark, sends, f"{root}/sends", ["sent_date"], ["sent_date", "user_id"])
    merge_distinct(spark, visits, f"{root}/visits", ["visit_date"], ["visit_date", "user_id"])
    earlier = F.explode(F.sequence(F.date_sub("visit_date", RETURN_DAYS), F.col("visit_date")))
    touched = sends.select("sent_date").union(visits.select("visit_date").distinct().select(earlier)).distinct()
    days = [r["sent_date"] for r in touched.collect()]
    around = sorted({d + dt.timedelta(days=i) for d in days for i in range(RETURN_DAYS + 1)})
    stored = spark.read.schema(SEND_SCHEMA).parquet(f"{root}/sends").filter(F.col("sent_date").isin(days))
    seen = spark.read.schema(VISIT_SCHEMA).parquet(f"{root}/visits").filter(F.col("visit_date").isin(around))
    overwrite_partitions(first_returns(stored, seen), f"{root}/returns", ["sent_date"], ["sent_date", "user_id"])


def email_returns_stream(
    spark: SparkSession, source: str, root: str, emails: str = "email_events*.parquet",
    events: str = "product_events*.parquet", max_files_per_trigger: int = FILES_A_BATCH,
):
    """Process all delivered email and product event files of ``source``, then stop.

    ``emails`` and ``events`` tell the files apart by name. The next call goes on from there.
    """

    def read(table: str, files: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{source}/{files}")

    sends = read("email_events", emails).filter(F.col("action").isin(*SENDS)).select("user_id", "occurred_at", "action")
    visits = read("product_events", events).filter("event_type = 'engagement'")
    visits = visits.select("user_id", "occurred_at", F.lit(None).cast("string").alias("action"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        settle_returns(batch.sparkSession, kept, root)
        kept.unpersist()

    query = (
        sends.unionByName(visits)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", source_progress(root, source))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_returns(spark: SparkSession, root: str) -> DataFrame:
    """One row for each email sent, with the time its receiver came back or NULL."""
    schema = "user_id long, sent_at timestamp, action string, returned_at timestamp, sent_date date"
    if not table_exists(spark, f"{root}/returns"):
        return spark.createDataFrame([], schema).select(*RETURN_COLUMNS)
    return spark.read.schema(schema).parquet(f"{root}/returns").select(*RETURN_COLUMNS)


def run_email_returns(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Follow the email and event files of ``base``; tables and progress lie in ``root``, found again later."""
    root = root or job_dir(spark, "email_returns", base)
    email_returns_stream(spark, base, root)
    return read_returns(spark, root)


EMAIL_RETURNS_SQL = """
SELECT s.user_id, s.occurred_at AS sent_at, s.action, MIN(p.occurred_at) AS returned_at
FROM (SELECT DISTINCT user_id, occurred_at, action FROM email_events WHERE action IN ('sent_weekly_digest', 'sent_reengagement_email')) s
LEFT JOIN product_events p
  ON p.user_id = s.user_id AND p.event_type = 'engagement'
 AND p.occurred_at > s.occurred_at AND p.occurred_at <= s.occurred_at + INTERVAL 168 HOUR
GROUP BY ALL
"""
