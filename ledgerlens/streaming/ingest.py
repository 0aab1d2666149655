"""Stream the product event log into an event table without copies.

The source is a folder of Parquet files delivered in ``received_at`` order. Two rows are
the same event when they agree on every column but ``received_at`` (NULLs equal). Each
micro-batch keeps one row per event with its earliest ``received_at``, drops events the
table already holds, and appends the rest partitioned by the UTC ``event_date``.

Restarts are safe: the checkpoint records which files were processed, and a batch that
is re-run after a failure finds its events already stored and appends nothing. A copy
delivered out of order with an earlier ``received_at`` replaces the stored one by
rewriting only its event date. No watermark is used, so no event is ever dropped for
lateness; the lookup of stored events is restricted to the event dates in the batch.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import utc_date
from ledgerlens.session import ensure_checkpoint_dir, job_dir
from ledgerlens.sources.tables import SCHEMAS, touched_partitions

FILES_A_BATCH = 1000  # paces the work; every file is processed in the end
EVENT_KEY = ["user_id", "occurred_at", "event_type", "event_name", "location", "device", "user_type"]
EVENT_COLUMNS = [*EVENT_KEY, "received_at", "event_date"]
EVENT_TABLE_SCHEMA = T.StructType([*SCHEMAS["product_events"].fields, T.StructField("event_date", T.DateType())])


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def first_copies(batch: DataFrame) -> DataFrame:
    """One row per event with its earliest ``received_at`` and its UTC event date."""
    return (
        batch.groupBy(*EVENT_KEY)
        .agg(F.min("received_at").alias("received_at"))
        .withColumn("event_date", utc_date("occurred_at"))
    )


def _stored_for(spark: SparkSession, fresh: DataFrame, target: str) -> DataFrame:
    """Stored events on the event dates of ``fresh`` (partition-pruned)."""
    return touched_partitions(
        spark.read.schema(EVENT_TABLE_SCHEMA).parquet(target), fresh.select("event_date").distinct()
    )


def _matched(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """``fresh`` with the stored copy's received_at (NULL when the event is new)."""
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in EVENT_KEY], F.col("received_at").alias("_s_received_at"))
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in EVENT_KEY])
    return fresh.join(s, match, "left").select(*fresh.columns, "_s_received_at")


def write_events_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Fold one micro-batch into the event table.

    New events are appended. If a batch brings an earlier copy of an event already stored
    (a delivery out of received_at order), the event dates concerned are rewritten with the
    earliest copy of every event instead; a re-run batch changes nothing either way.
    """
    if not _table_exists(spark, target):
        _append(first_copies(batch), target)
        return
    fresh = first_copies(batch).persist()
    stored = _stored_for(spark, fresh, target)
    matched = _matched(fresh, stored).persist()
    earlier = matched.filter(F.col("_s_received_at").isNotNull() & (F.col("received_at") < F.col("_s_received_at")))
    if earlier.limit(1).count() == 0:
        _append(matched.filter(F.col("_s_received_at").isNull()).drop("_s_received_at"), target)
    else:
        dates = earlier.select("event_date").distinct()
        merged = (
            stored.join(dates, "event_date", "left_semi").select(*EVENT_COLUMNS)
            .unionByName(fresh.join(dates, "event_date", "left_semi").select(*EVENT_COLUMNS))
        )
        rewritten = first_copies(merged.drop("event_date"))
        ensure_checkpoint_dir(spark)
        (
            rewritten.select(*EVENT_COLUMNS).checkpoint(eager=True)
            .repartitionByRange("event_date", "user_id")
            .sortWithinPartitions("event_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(target)
        )
        others = matched.join(dates, "event_date", "left_anti")
        _append(others.filter(F.col("_s_received_at").isNull()).drop("_s_received_at"), target)
    matched.unpersist()
    fresh.unpersist()


def _append(rows: DataFrame, target: str) -> None:
    """Append distinct events, range-laid out so each task writes a contiguous span of
    dates (few files per date rather than one per task and date)."""
    (
        rows.select(*EVENT_COLUMNS)
        .repartitionByRange("event_date", "user_id")
        .sortWithinPartitions("event_date")
        .write.mode("append")
        .partitionBy("event_date")
        .parquet(target)
    )


def ingest_product_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = FILES_A_BATCH,
):
    """Run the ingest until every delivered file is processed, then stop.

    ``file_glob`` names files in ``source``, or folders of part files.

    Returns the finished streaming query. Call again after new files arrive; progress
    resumes from ``checkpoint``.
    """
    reader = spark.readStream.schema(SCHEMAS["product_events"]).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{source}/{file_glob}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_events_batch(batch.sparkSession, batch, target)

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def source_progress(root: str, source: str) -> str:
    """Where a job in ``root`` keeps its progress through the files of one source folder."""
    return f"{root}/checkpoint/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"


def read_events(spark: SparkSession, target: str) -> DataFrame:
    """The event table with its declared schema."""
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(target).select(*EVENT_COLUMNS)


def run_product_events_ingest(
    spark: SparkSession, base: str, file_glob: str = "product_events*.parquet", root: str | None = None
) -> DataFrame:
    """Ingest the product event files of folder ``base`` and return the event table.

    The table and the progress lie in ``root``, by default a folder of this job and ``base``
    that later sessions find again. Give ``root`` to deliver from several folders.
    """
    root = root or job_dir(spark, "product_events_ingest", base)
    ingest_product_events(spark, base, f"{root}/table", source_progress(root, base), file_glob)
    return read_events(spark, f"{root}/table")


# Reference SQL (DuckDB): the final event table over the whole log.
PRODUCT_EVENTS_INGEST_SQL = """
SELECT user_id, occurred_at, event_type, event_name, location, device, user_type, MIN(received_at) AS received_at,
       CAST(timezone('UTC', occurred_at) AS DATE) AS event_date
FROM product_events GROUP BY ALL
"""
