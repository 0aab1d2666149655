"""Distinct engaged users per Sunday week and device, maintained from the event stream.

Streaming aggregation cannot count distinct values, so each micro-batch reduces its
engagement rows to distinct (week_start, device, user_id) members, appends the members
the members table does not hold yet, and recomputes the counts of only the weeks the
batch touched from the members table (dynamic partition overwrite). Copies and late
rows therefore never change a count twice, any lateness is accepted, and a re-run batch
is a no-op for members and rewrites the same counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import utc_date, week_start
from ledgerlens.session import job_dir
from ledgerlens.sources.tables import SCHEMAS, touched_partitions
from ledgerlens.streaming.ingest import FILES_A_BATCH, _table_exists, source_progress

MEMBER_SCHEMA = T.StructType(
    [T.StructField("device", T.StringType()), T.StructField("user_id", T.LongType()), T.StructField("week_start", T.DateType())]
)
COUNT_SCHEMA = T.StructType(
    [T.StructField("device", T.StringType()), T.StructField("engaged_users", T.LongType()), T.StructField("week_start", T.DateType())]
)


def batch_members(batch: DataFrame) -> DataFrame:
    """Distinct (week_start, device, user_id) of the batch's engagement rows."""
    return (
        batch.filter(F.col("event_type") == "engagement")
        .select(week_start(utc_date("occurred_at")).alias("week_start"), "device", "user_id")
        .distinct()
    )


def update_weekly_engagement(spark: SparkSession, batch: DataFrame, members_path: str, counts_path: str) -> None:
    """Fold one batch into the members and counts tables."""
    members = batch_members(batch).persist()
    weeks = members.select("week_start").distinct()
    if _table_exists(spark, members_path):
        stored = touched_partitions(spark.read.schema(MEMBER_SCHEMA).parquet(members_path), weeks)
        s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in ("week_start", "device", "user_id")])
        match = reduce(
            lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in ("week_start", "device", "user_id")]
        )
        added = members.join(s, match, "left_anti")
    else:
        added = members
    (
        added.select("device", "user_id", "week_start")
        .repartitionByRange("week_start", "user_id")
        .write.mode("append")
        .partitionBy("week_start")
        .parquet(members_path)
    )
    all_members = touched_partitions(spark.read.schema(MEMBER_SCHEMA).parquet(members_path), weeks)
    counts = all_members.groupBy("week_start", "device").agg(F.count(F.lit(1)).alias("engaged_users"))
    (
        counts.select("device", "engaged_users", "week_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_start")
        .parquet(counts_path)
    )
    members.unpersist()


def weekly_engagement_stream(
    spark: SparkSession,
    source: str,
    root: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = FILES_A_BATCH,
):
    """Process every delivered event file into ``root``/counts, then stop; progress through
    the files of ``source`` resumes from ``root``/checkpoint on the next call."""
    reader = spark.readStream.schema(SCHEMAS["product_events"]).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{source}/{file_glob}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        update_weekly_engagement(batch.sparkSession, batch, f"{root}/members", f"{root}/counts")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", source_progress(root, source))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The weekly engagement counts, one row per week_start and device."""
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts").select("week_start", "device", "engaged_users")


def run_weekly_engagement(
    spark: SparkSession, base: str, file_glob: str = "product_events*.parquet", root: str | None = None
) -> DataFrame:
    """Maintain the weekly engagement counts from the product event files of ``base``.

    Tables and progress lie in ``root``, by default a folder of this job and ``base`` that
    later sessions find again. Give ``root`` to deliver from several folders.
    """
    root = root or job_dir(spark, "weekly_engagement", base)
    weekly_engagement_stream(spark, base, root, file_glob)
    return read_counts(spark, root)


# Reference SQL (DuckDB): the final counts over the whole event table.
WEEKLY_ENGAGEMENT_SQL = """
SELECT CAST(timezone('UTC', occurred_at) AS DATE) - CAST(dayofweek(CAST(timezone('UTC', occurred_at) AS DATE)) AS INTEGER)
         AS week_start,
       device, COUNT(DISTINCT user_id) AS engaged_users
FROM product_events WHERE event_type = 'engagement' GROUP BY 1, 2
"""
