"""Streaming jobs: copies dropped, late rows kept, restarts resume without loss."""

import glob
import shutil
import uuid

from pyspark.sql import functions as F

from ledgerlens.sources.tables import load
from ledgerlens.streaming.engagement import WEEKLY_ENGAGEMENT_SQL, read_counts, weekly_engagement_stream
from ledgerlens.streaming.ingest import PRODUCT_EVENTS_INGEST_SQL, ingest_product_events, read_events
from ledgerlens.streaming.returns import EMAIL_RETURNS_SQL, email_returns_stream, first_returns, read_returns
from tests.helpers import assert_matches_sql, duck


def _deliveries(spark, data_root, scratch, parts=4):
    """The event log cut into ``parts`` files in received_at order, as delivered."""
    events = load(spark, str(data_root / "sf0.01"), "product_events")
    staged = events.withColumn("_r", F.unix_micros("received_at").cast("double"))
    bounds = staged.approxQuantile("_r", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    files = []
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_r") >= lo)
        if hi is not None:
            cond = cond & (F.col("_r") < hi)
        out = f"{scratch}/stage-{uuid.uuid4().hex[:8]}"
        staged.filter(cond).drop("_r").coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/part-*.parquet")[0])
    return files


def test_ingest_resumes_after_stop_without_loss_or_copies(spark, data_root, scratch):
    files = _deliveries(spark, data_root, scratch)
    landing = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    root = f"{scratch}/ingest-{uuid.uuid4().hex[:8]}"
    import os

    os.makedirs(landing)
    for i, f in enumerate(files[:2]):
        shutil.copy(f, f"{landing}/events_{i:03d}.parquet")
    ingest_product_events(spark, landing, f"{root}/t", f"{root}/c", max_files_per_trigger=1)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, f"{landing}/events_{i:03d}.parquet")
    ingest_product_events(spark, landing, f"{root}/t", f"{root}/c", max_files_per_trigger=1)
    ingest_product_events(spark, landing, f"{root}/t", f"{root}/c", max_files_per_trigger=1)
    assert_matches_sql(read_events(spark, f"{root}/t"), duck(data_root / "sf0.01"), PRODUCT_EVENTS_INGEST_SQL)


def test_weekly_engagement_updates_weeks_on_late_rows(spark, data_root, scratch):
    files = _deliveries(spark, data_root, scratch, parts=3)
    landing = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    root = f"{scratch}/weekly-{uuid.uuid4().hex[:8]}"
    import os

    os.makedirs(landing)
    shutil.copy(files[0], f"{landing}/events_000.parquet")
    weekly_engagement_stream(spark, landing, root, max_files_per_trigger=1)
    for i, f in enumerate(files[1:], start=1):
        shutil.copy(f, f"{landing}/events_{i:03d}.parquet")
    weekly_engagement_stream(spark, landing, root, max_files_per_trigger=1)
    assert_matches_sql(read_counts(spark, root), duck(data_root / "sf0.01"), WEEKLY_ENGAGEMENT_SQL)


def test_earlier_copy_delivered_late_replaces_stored_copy(spark, scratch):
    import datetime as dt

    from ledgerlens.sources.tables import SCHEMAS
    from ledgerlens.streaming.ingest import write_events_batch

    def at(h):
        return dt.datetime(2024, 1, 5, h, tzinfo=dt.timezone.utc)

    # Made-up events for the test; the second batch re-delivers event 1 with an earlier
    # received_at and brings a new event 2.
    first = spark.createDataFrame([(1, at(1), "engagement", "login", "IN", None, 1, at(5))], SCHEMAS["product_events"])
    second = spark.createDataFrame(
        [(1, at(1), "engagement", "login", "IN", None, 1, at(3)), (2, at(2), "engagement", "login", "IN", "ios", 1, at(4))],
        SCHEMAS["product_events"],
    )
    target = f"{scratch}/events-{uuid.uuid4().hex[:8]}"
    write_events_batch(spark, first, target)
    write_events_batch(spark, second, target)
    write_events_batch(spark, second, target)
    got = sorted((r.user_id, r.received_at.hour) for r in read_events(spark, target).collect())
    assert got == [(1, 3), (2, 4)]


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    from ledgerlens.streaming import engagement, ingest

    base = str(data_root / "sf0.001")
    folder = str(tmp_path / "tables")
    spark.read.parquet(f"{base}/product_events.parquet").repartition(3).write.parquet(f"{folder}/product_events.parquet")
    for run, name in ((ingest.run_product_events_ingest, "events"), (engagement.run_weekly_engagement, "weeks")):
        one = run(spark, base, root=str(tmp_path / f"{name}-file"))
        many = run(spark, folder, root=str(tmp_path / f"{name}-folder"))
        assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
        # the same events from another folder add nothing to a table they were delivered to before
        again = run(spark, folder, root=str(tmp_path / f"{name}-file"))
        assert again.exceptAll(many).isEmpty() and many.exceptAll(again).isEmpty()


def test_email_returns_do_not_depend_on_the_order_of_arrival(spark, data_root, scratch):
    import os

    base = data_root / "sf0.001"
    landing, root = (f"{scratch}/{name}-{uuid.uuid4().hex[:8]}" for name in ("landing", "returns"))
    os.makedirs(landing)
    for name, part in (("product_events", 0), ("email_events", 1), ("email_events", 0), ("product_events", 1)):
        stage = f"{scratch}/stage-{uuid.uuid4().hex[:8]}"
        rows = load(spark, str(base), name).filter(F.pmod(F.xxhash64("user_id", "occurred_at"), F.lit(2)) == part)
        rows.coalesce(1).write.parquet(stage)
        shutil.copy(glob.glob(f"{stage}/part-*.parquet")[0], f"{landing}/{name}_{part}.parquet")
        if name == "email_events":
            email_returns_stream(spark, landing, root)
    email_returns_stream(spark, landing, root)
    assert_matches_sql(read_returns(spark, root), duck(base), EMAIL_RETURNS_SQL)


def test_returns_count_up_to_seven_days_after_the_send(spark):
    # Made-up sends and visits: at the same second, after exactly seven days, a microsecond later.
    times = "timestamp'2024-01-01 10:00:00Z'"
    sends = spark.sql(f"SELECT id AS user_id, {times} AS sent_at, 'sent_weekly_digest' AS action FROM range(4)")
    visits = spark.sql(
        f"""SELECT * FROM VALUES (0L, {times}), (1L, {times} + INTERVAL 7 DAY), (1L, {times} + INTERVAL 8 DAY),
            (2L, {times} + INTERVAL 7 DAY + INTERVAL 0.000001 SECOND), (9L, {times} + INTERVAL 1 DAY) AS v(user_id, visited_at)"""
    )
    found = first_returns(sends, visits).withColumn("hours", F.timestamp_diff("HOUR", "sent_at", "returned_at"))
    assert {r.user_id: r.hours for r in found.collect()} == {0: None, 1: 168, 2: None, 3: None}
