"""Load, merge and append jobs: quarantine, idempotent reruns and merges."""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import loads
from ledgerlens.sources.tables import SCHEMAS, load, load_csv, load_many
from tests.helpers import assert_matches_sql, duck, rows_of


def _fresh(scratch: str, name: str) -> str:
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def test_sales_fact_load_and_batch_merges_equal_full_load(spark, data_root, scratch):
    base = str(data_root / "sf0.01")
    sales, products, customers = load_many(spark, base, "sales_monthly", "sales_products", "sales_customers")
    full_dir = _fresh(scratch, "fact-full")
    full = loads.load_sales_fact(spark, sales, products, customers, f"{full_dir}/t", f"{full_dir}/q")
    assert_matches_sql(full, duck(data_root / "sf0.01"), loads.SALES_FACT_LOAD_SQL)
    full_rows = rows_of(full)
    again = loads.load_sales_fact(spark, sales, products, customers, f"{full_dir}/t", f"{full_dir}/q")
    assert rows_of(again) == full_rows
    reasons = {r.failed_check for r in spark.read.parquet(f"{full_dir}/q").select("failed_check").distinct().collect()}
    assert reasons <= {"sold_quantity", "product_code", "customer_code"} and reasons

    merged_dir = _fresh(scratch, "fact-merge")
    early = sales.filter(F.col("date") < dt.date(2022, 1, 1))
    late = sales.filter(F.col("date") >= dt.date(2022, 1, 1))
    redelivered = sales.filter(F.col("date") == dt.date(2021, 6, 1))
    for batch in (early, late, redelivered, late):
        result = loads.merge_sales_batch(spark, batch, products, customers, f"{merged_dir}/t", f"{merged_dir}/q")
    assert rows_of(result) == full_rows


def test_card_load_quarantines_conflicts_and_upserts(spark, scratch):
    schema = SCHEMAS["card_spend"]
    d = dt.date(2024, 1, 5)
    # Made-up transactions for the test: an exact copy, a txn_id with two differing rows,
    # a NULL and a zero amount.
    first = spark.createDataFrame(
        [
            (1, "A", d, "Gold", "Food", "F", Decimal("10.00")),
            (1, "A", d, "Gold", "Food", "F", Decimal("10.00")),
            (2, "A", d, "Gold", "Food", "F", Decimal("5.00")),
            (2, "B", d, "Gold", "Food", "F", Decimal("5.00")),
            (3, "A", d, "Gold", "Food", None, None),
            (4, "A", d, "Gold", "Food", "M", Decimal("0.00")),
        ],
        schema,
    )
    target = _fresh(scratch, "card")
    out = loads.load_card_spend(spark, first, f"{target}/t", f"{target}/q")
    assert [(r.txn_id, r.month) for r in out.collect()] == [(1, dt.date(2024, 1, 1))]
    q = {(r.txn_id, r.failed_check) for r in spark.read.parquet(f"{target}/q").collect()}
    assert q == {(2, "conflicting_txn_id"), (3, "amount"), (4, "amount")}
    update = spark.createDataFrame([(1, "A", dt.date(2024, 2, 1), "Gold", "Food", "F", Decimal("12.00"))], schema)
    out = loads.load_card_spend(spark, update, f"{target}/t", f"{target}/q")
    out = loads.load_card_spend(spark, update, f"{target}/t", f"{target}/q")
    assert [(r.txn_id, r.amount, r.month) for r in out.collect()] == [(1, Decimal("12.00"), dt.date(2024, 2, 1))]
    other = spark.createDataFrame([(7, "C", d, "Silver", "Fuel", "M", Decimal("3.00"))], schema)
    out = loads.load_card_spend(spark, other, f"{target}/t", f"{target}/q")
    assert sorted((r.txn_id, r.month) for r in out.collect()) == [(1, dt.date(2024, 2, 1)), (7, dt.date(2024, 1, 1))]


def test_job_reviews_late_rows_merge_and_rerun_adds_nothing(spark, data_root, scratch):
    jobs = load(spark, str(data_root / "sf0.01"), "job_reviews")
    target = _fresh(scratch, "reviews")
    first = jobs.filter(F.col("ds") < dt.date(2021, 1, 1))
    loads.load_job_reviews(spark, first, f"{target}/t", f"{target}/q")
    out = loads.load_job_reviews(spark, jobs, f"{target}/t", f"{target}/q")
    q_schema = jobs.withColumn("failed_check", F.lit("")).schema
    quarantined = spark.read.schema(q_schema).parquet(f"{target}/q").count()
    out = loads.load_job_reviews(spark, jobs, f"{target}/t", f"{target}/q")
    assert_matches_sql(out, duck(data_root / "sf0.01"), loads.JOB_REVIEWS_LOAD_SQL)
    assert spark.read.schema(q_schema).parquet(f"{target}/q").count() == quarantined


def test_survey_load_reads_crlf_csv_cities(spark, data_root, scratch):
    base = str(data_root / "sf0.01")
    csv_dir = _fresh(scratch, "cities")
    import os

    os.makedirs(csv_dir)
    rows = load(spark, base, "survey_cities").orderBy("city_id").collect()
    with open(f"{csv_dir}/dim_cities.csv", "w", newline="") as fh:
        fh.write("city_id,city,tier\r\n")
        for r in rows:
            fh.write(f"{r.city_id},{r.city},{r.tier}\r\n")
    cities = load_csv(spark, f"{csv_dir}/dim_cities.csv", "survey_cities")
    assert [tuple(r) for r in cities.orderBy("city_id").collect()] == [tuple(r) for r in rows]
    responses, respondents = load_many(spark, base, "survey_responses", "survey_respondents")
    target = _fresh(scratch, "survey")
    out = loads.load_survey(spark, responses, respondents, cities, f"{target}/t", f"{target}/q")
    assert_matches_sql(out, duck(data_root / "sf0.01"), loads.SURVEY_CLEAN_LOAD_SQL)
    quarantined = spark.read.parquet(f"{target}/q")
    assert quarantined.count() > 0 and quarantined.filter(F.col("current_brands") != "Zyphor").count() == 0
    via_job = loads.run_survey_clean_load(spark, base, f"{target}/t2", f"{target}/q2", cities_csv=f"{csv_dir}/dim_cities.csv")
    assert rows_of(via_job) == rows_of(out)


def test_date_dimension_covers_whole_months(spark, data_root):
    sales = load(spark, str(data_root / "sf0.01"), "sales_monthly")
    dim = loads.date_dimension(sales)
    first, last = dim.agg(F.min("calendar_date"), F.max("calendar_date")).first()
    assert (first, last) == (dt.date(2018, 9, 1), dt.date(2024, 8, 31))
    assert dim.count() == (last - first).days + 1


def test_append_with_defaults_fills_missing_columns(spark, scratch):
    # A made-up review row for the test.
    rows = spark.createDataFrame([(1, 2, "skip", "English", 10, "A", dt.date(2020, 11, 1))], SCHEMAS["job_reviews"])
    target = _fresh(scratch, "append")
    out = loads.append_with_defaults(spark, rows, loads.REVIEW_INGEST_SCHEMA, loads.review_ingest_defaults(), target)
    out = loads.append_with_defaults(spark, rows.drop("org"), loads.REVIEW_INGEST_SCHEMA, loads.review_ingest_defaults(), target)
    got = out.orderBy(F.col("org").asc_nulls_last()).collect()
    assert len(got) == 2 and got[0].source == "review_log" and got[0].loaded_at is not None and got[1].org is None


def test_overwriting_one_partition_keeps_the_others(spark, tmp_path):
    from ledgerlens.sources import save_table

    path = str(tmp_path / "table")
    save_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, partition_by=["k"])
    save_table(spark.createDataFrame([(2, "c")], "k int, v string"), path, partition_by=["k"])
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "c")]


def test_merges_read_only_partitions_within_the_batch(spark, tmp_path):
    from ledgerlens.sources.tables import touched_partitions

    path = str(tmp_path / "table")
    spark.range(100).selectExpr("id", "id % 10 as day").write.partitionBy("day").parquet(path)
    batch = spark.createDataFrame([(3,), (4,)], "day long")
    found = touched_partitions(spark.read.parquet(path), batch)
    assert found.count() == 20
    assert "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().executedPlan().toString()


def test_merges_leave_stored_files_and_add_only_new_rows(spark, tmp_path):
    table = f"{tmp_path}/table"
    first = spark.range(20).selectExpr("nullif(id % 10, 7) as id", "id % 2 as day")
    loads.merge_distinct(spark, first, table, ["day"])
    stored = set(tmp_path.glob("table/day=*/*.parquet"))
    more = spark.range(5, 15).selectExpr("nullif(id, 7) as id", "id % 2 as day")
    for _ in range(2):
        loads.merge_distinct(spark, more.union(more), table, ["day"], ["day", "id"])
    assert stored < set(tmp_path.glob("table/day=*/*.parquet"))
    found = [(r.id, r.day) for r in spark.read.parquet(table).collect()]
    assert sorted(found, key=str) == sorted([(None if i == 7 else i, i % 2) for i in range(15)], key=str)
