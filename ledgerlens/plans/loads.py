"""Batch loading jobs: read raw tables with their declared schemas, check and
de-duplicate them, quarantine failing rows with the reason, and write partitioned
Parquet tables that later batches merge into.

Writes follow two rules so that reruns and lost executors are harmless:

* a full load overwrites its whole table (static partition overwrite), so a rerun
  replaces rather than appends;
* a merge of whole rows appends those that are not stored yet, and an upsert rewrites only
  the partitions it touches (dynamic partition overwrite). Its rows are first cut from their lineage with ``checkpoint()`` into the cluster's
  checkpoint folder, because a partition cannot be overwritten by a plan still reading it.

Output folders come from the caller; nothing here deletes files itself.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import fiscal_quarter, fiscal_year, fiscal_year_of, month_start, sunday_week
from ledgerlens.plans import sales as sales_reports
from ledgerlens.plans.film import film_catalogue
from ledgerlens.plans.survey import RESPONSE_COLUMNS, impossible_condition
from ledgerlens.session import ensure_checkpoint_dir, fresh_dir, job_dir
from ledgerlens.sources.tables import SCHEMAS, load, load_csv, load_many, touched_partitions

SALES_FACT_COLUMNS = ["date", "product_code", "customer_code", "sold_quantity", "fiscal_year"]
# Row layouts of the written tables: each task writes a contiguous span of partitions.
SALES_FACT_LAYOUT = ["date", "customer_code", "product_code"]
REVIEW_LAYOUT = ["ds", "job_id"]
CARD_COLUMNS = ["txn_id", "city", "txn_date", "card_type", "exp_type", "gender", "amount"]
REVIEW_COLUMNS = ["job_id", "actor_id", "event", "language", "time_spent", "org", "ds"]


# ---------------------------------------------------------------- writing helpers


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _laid_out(df: DataFrame, partition_by: list[str], layout: list[str] | None) -> DataFrame:
    """With ``layout`` (partition columns first), range-partition rows so that each task
    holds a contiguous span of table partitions and writes few, large files; otherwise keep
    the current partitioning and only sort within tasks."""
    if layout:
        return df.repartitionByRange(*layout).sortWithinPartitions(*partition_by)
    return df.sortWithinPartitions(*partition_by)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str], layout: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    (
        _laid_out(df, partition_by, layout)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], layout: list[str] | None = None) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        _laid_out(df, partition_by, layout)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read a partitioned table with its schema, columns in ``columns`` order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def merge_distinct(
    spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str], layout: list[str] | None = None
) -> None:
    """Merge ``rows`` into the partitioned table at ``path`` as a set: rows that are not stored
    yet are appended, once each, so merging the same rows again changes nothing. Stored rows
    are compared in the partitions that ``rows`` touch and never written again.

    De-duplication is an aggregation combined in every task before its shuffle, so even a
    huge group of identical copies reaches the shuffle as one row per task; ``layout`` is
    applied afterwards to the new rows only.
    """
    if not table_exists(spark, path):
        overwrite_table(rows.dropDuplicates(), path, partition_by, layout)
        return
    touched = rows.select(*partition_by).distinct()
    stored = touched_partitions(spark.read.schema(rows.schema).parquet(path), touched)
    both = stored.select(*rows.columns, F.lit(True).alias("_stored")).unionByName(rows.withColumn("_stored", F.lit(False)))
    new = both.groupBy(*rows.columns).agg(F.max("_stored").alias("_stored")).filter(~F.col("_stored")).drop("_stored")
    _laid_out(new, partition_by, layout).write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(
    spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str], touched: list[tuple], layout: list[str]
) -> None:
    """Replace the ``touched`` partitions (values of ``partition_by``) of a table by ``rows``.

    Spark's partition-wise overwrite cannot empty a partition. One that gets no rows keeps a
    single row that is NULL in all other columns; readers skip rows without a key. ``rows``
    may read the table: they are written to the checkpoint folder first.
    """
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    filled = {tuple(r) for r in rows.select(*partition_by).distinct().collect()}
    emptied = [values for values in touched if values not in filled]
    if emptied:
        marks = spark.createDataFrame(emptied, rows.select(*partition_by).schema)
        rows = rows.unionByName(marks, allowMissingColumns=True)
    overwrite_partitions(rows, path, partition_by, layout)


def partitions_of_keys(spark: SparkSession, rows: DataFrame, path: str, key: str, partition: str) -> DataFrame:
    """Where the table written by `upsert_by_key` may hold the keys of ``rows``: key and partition."""
    index = spark.read.schema(rows.select(key, partition).schema).parquet(f"{path}_keys")
    low, high = rows.agg(F.min(key), F.max(key)).first()
    return index.filter(F.col(key).between(low, high)).join(rows.select(key), key, "left_semi")


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, key: str, partition: str, values: list | None = None) -> DataFrame:
    """The rows of a table written by `upsert_by_key`, of all its partitions or of those in ``values``."""
    stored = spark.read.schema(schema).parquet(path).filter(F.col(key).isNotNull())
    return stored if values is None else stored.filter(F.col(partition).isin(values))


def upsert_by_key(spark: SparkSession, rows: DataFrame, path: str, key: str, partition: str) -> None:
    """Store ``rows``, one for each ``key``, in a partitioned table in place of earlier rows of their keys.

    The table ``<path>_keys`` lists the partitions each key has been written to. It is as wide
    as two columns and sorted by key, and tells which partitions to open; the others are
    neither read nor written. Its entries are added before the table changes and stay when a
    key moves to another partition, so a run that broke off can simply be repeated.
    """
    layout = [partition, key]
    if not table_exists(spark, path):
        rows.select(key, partition).sort(key).write.mode("overwrite").parquet(f"{path}_keys")
        overwrite_table(rows, path, [partition], layout)
        return
    if not table_exists(spark, f"{path}_keys"):
        read_keyed(spark, path, rows.schema, key, partition).select(key, partition).sort(key).write.parquet(f"{path}_keys")
    known = partitions_of_keys(spark, rows, path, key, partition)
    touched = [tuple(r) for r in known.select(partition).union(rows.select(partition)).distinct().collect()]
    rows.select(key, partition).join(known, [key, partition], "left_anti").sort(key).write.mode("append").parquet(f"{path}_keys")
    stored = read_keyed(spark, path, rows.schema, key, partition, [values[0] for values in touched])
    merged = stored.select(*rows.columns).join(rows.select(key), key, "left_anti").unionByName(rows)
    replace_partitions(spark, merged, path, [partition], touched, layout)


def _first_failure(checks: Mapping[str, Column]) -> Column:
    """Name of the first check whose failure condition holds, else NULL."""
    expr = None
    for name, failed in checks.items():
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


# ---------------------------------------------------------------- sales fact

_FACT_SCHEMA = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_code", T.LongType()),
        T.StructField("sold_quantity", T.LongType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]
)


def classify_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct stored sales rows with ``failed_check``: the first failing check of
    'sold_quantity' (NULL or negative), 'product_code' (unknown) and 'customer_code'
    (unknown), or NULL for a passing row. Codes are compared exactly."""
    known_products = products.select("product_code", F.lit(True).alias("_known_product"))
    known_customers = customers.select("customer_code", F.lit(True).alias("_known_customer"))
    # Exact copies collapse in each task before the shuffle (map-side combine).
    rows = sales.select("date", "product_code", "customer_code", "sold_quantity").dropDuplicates()
    rows = rows.join(known_products, "product_code", "left").join(known_customers, "customer_code", "left")
    failed = _first_failure(
        {
            "sold_quantity": F.col("sold_quantity").isNull() | (F.col("sold_quantity") < 0),
            "product_code": F.col("_known_product").isNull(),
            "customer_code": F.col("_known_customer").isNull(),
        }
    )
    return rows.select(
        "date", "product_code", "customer_code", "sold_quantity",
        fiscal_year("date").alias("fiscal_year"), failed.alias("failed_check"),
    )


def load_sales_fact(
    spark: SparkSession, sales: DataFrame, products: DataFrame, customers: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Full load of the sales fact: one row per distinct passing row, partitioned by
    fiscal year (and month below it, so later merges read single months)."""
    classified = classify_sales(sales, products, customers).persist()
    good = classified.filter(F.col("failed_check").isNull()).drop("failed_check")
    overwrite_table(good, target, ["fiscal_year", "date"], SALES_FACT_LAYOUT)
    overwrite_table(classified.filter(F.col("failed_check").isNotNull()), quarantine, ["fiscal_year"])
    classified.unpersist()
    return read_table(spark, target, _FACT_SCHEMA, SALES_FACT_COLUMNS)


def merge_sales_batch(
    spark: SparkSession, batch: DataFrame, products: DataFrame, customers: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Merge a newly arrived batch (late corrections for past months included) into the
    loaded fact: passing rows that its months don't hold yet are added to them, once each;
    stored rows are not written again. Merging a batch twice changes nothing."""
    if not table_exists(spark, target):
        return load_sales_fact(spark, batch, products, customers, target, quarantine)
    classified = classify_sales(batch, products, customers).persist()
    merge_distinct(spark, classified.filter(F.col("failed_check").isNotNull()), quarantine, ["fiscal_year"])
    new_rows = classified.filter(F.col("failed_check").isNull()).drop("failed_check")
    merge_distinct(spark, new_rows.select(*SALES_FACT_COLUMNS), target, ["fiscal_year", "date"], SALES_FACT_LAYOUT)
    classified.unpersist()
    return read_table(spark, target, _FACT_SCHEMA, SALES_FACT_COLUMNS)


NET_SALES_LAYOUT = ["fiscal_year", "date", "product_code", "customer_code"]


def build_net_sales(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame,
    pre: DataFrame, post: DataFrame, target: str,
) -> DataFrame:
    """Write the gross-to-net sales table partitioned by fiscal year and month and read it back."""
    table = sales_reports.net_sales_table(sales, customers, products, prices, pre, post)
    overwrite_table(table, target, ["fiscal_year", "date"], NET_SALES_LAYOUT)
    return read_net_sales(spark, table.schema, target)


def read_net_sales(spark: SparkSession, schema: T.StructType, target: str) -> DataFrame:
    stored = spark.read.schema(schema).parquet(target).select(*sales_reports.NET_SALES_COLUMNS)
    return stored.filter(F.col("product_code").isNotNull())  # a month without sales keeps an empty row


def months_changed(sales: DataFrame, changes: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct ``date`` values whose net sales depend on changed rows.

    ``changes`` holds the new, corrected and deleted rows of any of 'sales', 'post', 'prices',
    'pre', 'customers' and 'products'. The first two name their months; for the others it is
    the months with sales of the product or customer, in the fiscal year if the row has one.
    """
    months = []
    for name, rows in changes.items():
        if name in ("sales", "post"):
            months.append(rows.select("date"))
            continue
        code = "product_code" if name in ("prices", "products") else "customer_code"
        keys = [code, "fiscal_year"] if "fiscal_year" in rows.columns else [code]
        sold = sales.select("date", code, fiscal_year("date").alias("fiscal_year")).distinct()
        months.append(sold.join(rows.select(*keys).distinct(), keys, "left_semi").select("date"))
    return reduce(DataFrame.union, months).filter("date is not null").distinct()


def update_net_sales(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame,
    pre: DataFrame, post: DataFrame, target: str, changes: Mapping[str, DataFrame],
) -> DataFrame:
    """Bring the table of `build_net_sales` up to date after its inputs changed.

    The tables are given as they are now, with the rows that changed since the last build or
    update in ``changes`` (see `months_changed`). Only the months these rows affect are
    computed and rewritten, sales and deductions being read for those months alone.
    """
    if not changes:
        raise ValueError("name the changed rows of at least one table")
    months = [r["date"] for r in months_changed(sales, changes).collect()]
    now = F.col("date").isin(months)
    table = sales_reports.net_sales_table(sales.filter(now), customers, products, prices, pre, post.filter(now))
    touched = [(fiscal_year_of(month), month) for month in months]
    replace_partitions(spark, table, target, ["fiscal_year", "date"], touched, NET_SALES_LAYOUT)
    return read_net_sales(spark, table.schema, target)


def date_dimension(sales: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar table from the first day of the earliest month to the last day of the
    latest month of ``sales``: fiscal year, fiscal quarter, Sunday week and weekday.

    The span is a one-row aggregate; its days are generated with ``sequence``.
    """
    span = sales.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi")).filter(F.col("_lo").isNotNull())
    days = span.select(
        F.explode(F.sequence(month_start("_lo"), F.last_day("_hi"))).alias("calendar_date")
    )
    return days.select(
        "calendar_date",
        fiscal_year("calendar_date").alias("fiscal_year"),
        fiscal_quarter("calendar_date").alias("fiscal_quarter"),
        sunday_week("calendar_date").alias("week"),
        F.dayofweek("calendar_date").cast("int").alias("day_of_week"),
    )


def write_date_dimension(spark: SparkSession, sales: DataFrame, target: str) -> DataFrame:
    """Write the calendar table over the span of ``sales`` and read it back."""
    dim = date_dimension(sales)
    dim.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.schema(dim.schema).parquet(target)


def match_product_codes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows with an unknown product code, with the product code that was meant.

    Codes match if they are equal but for blanks around them and the case of A to Z. Where
    no product matches, or several do, ``product_code`` is NULL. Exact copies all stay.
    """

    def bare(code: str) -> Column:
        return F.translate(F.trim(code), string.ascii_uppercase, string.ascii_lowercase)

    known = products.select("product_code").filter("product_code is not null").distinct()
    meant = known.groupBy(bare("product_code").alias("_bare")).agg(
        F.count("*").alias("_products"), F.min("product_code").alias("_code")
    )
    unknown = sales.join(known, "product_code", "left_anti").withColumnRenamed("product_code", "stored_code")
    return unknown.join(meant, bare("stored_code") == F.col("_bare"), "left").select(
        "date", "stored_code", F.when(F.col("_products") == 1, F.col("_code")).alias("product_code"),
        "customer_code", "sold_quantity",
    )


def repair_sales_codes(spark: SparkSession, sales: DataFrame, products: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Write sales rows whose product code could be repaired to the new table ``target``, which
    ``merge_sales_batch`` takes as a batch, and the others to ``quarantine``; give both."""
    rows = match_product_codes(sales, products).persist()
    rows.filter("product_code is not null").write.parquet(target)
    rows.filter("product_code is null").write.parquet(quarantine)
    rows.unpersist()
    return spark.read.schema(rows.schema).parquet(target, quarantine)


# ---------------------------------------------------------------- film catalogue


def build_film_catalogue(spark: SparkSession, movies: DataFrame, financials: DataFrame, target: str, rejects: str) -> DataFrame:
    """Write the films with their finances to the new table ``target`` and the financial
    records that match no film, as stored, to ``rejects``; give the films."""
    financials.join(movies, "movie_id", "left_anti").write.parquet(rejects)
    film_catalogue(movies, financials).write.parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- card transactions

_CARD_SCHEMA = T.StructType([*SCHEMAS["card_spend"].fields, T.StructField("month", T.DateType())])


def classify_card(card: DataFrame) -> DataFrame:
    """Distinct transactions with ``failed_check``: 'amount' (NULL or not above 0),
    'conflicting_txn_id' (the txn_id has stored rows that differ) or 'txn_id' (NULL), else NULL.

    Copies collapse in each task before the de-duplication shuffle; the per-txn_id count
    then runs over distinct rows.
    """
    rows = card.select(*CARD_COLUMNS).dropDuplicates()
    versions = F.count(F.lit(1)).over(Window.partitionBy("txn_id"))
    failed = _first_failure(
        {
            "amount": F.col("amount").isNull() | (F.col("amount") <= 0),
            "conflicting_txn_id": versions > 1,
            "txn_id": F.col("txn_id").isNull(),
        }
    )
    return rows.withColumn("failed_check", failed).withColumn("month", month_start("txn_date"))


def load_card_spend(spark: SparkSession, card: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Upsert transactions by txn_id into a table partitioned by month.

    Only months holding an incoming transaction, or a stored row of an incoming txn_id, are
    read and rewritten; there the incoming row replaces any stored row of its txn_id.
    """
    classified = classify_card(card).persist()
    merge_distinct(spark, classified.filter(F.col("failed_check").isNotNull()), quarantine, ["month"])
    incoming = classified.filter(F.col("failed_check").isNull()).select(*CARD_COLUMNS, "month")
    upsert_by_key(spark, incoming, target, "txn_id", "month")
    classified.unpersist()
    return read_keyed(spark, target, _CARD_SCHEMA, "txn_id", "month").select(*CARD_COLUMNS, "month")


# ---------------------------------------------------------------- survey

CLEAN_SURVEY_COLUMNS = [*RESPONSE_COLUMNS, "age", "gender", "city_id", "city", "tier"]


def clean_survey(
    responses: DataFrame, respondents: DataFrame, cities: DataFrame, brand: str = "Zyphor"
) -> tuple[DataFrame, DataFrame]:
    """(cleaned responses with respondent and city attributes, impossible responses).

    Every response of a respondent with an impossible response is removed.
    """
    impossible = responses.filter(impossible_condition(brand))
    bad_ids = impossible.select("respondent_id").distinct()
    kept = responses.join(bad_ids, "respondent_id", "left_anti")
    people = respondents.select("respondent_id", "age", "gender", "city_id")
    places = cities.select("city_id", "city", "tier")
    cleaned = kept.join(people, "respondent_id", "left").join(places, "city_id", "left")
    return cleaned.select(*CLEAN_SURVEY_COLUMNS), impossible.select(*RESPONSE_COLUMNS)


def load_survey(
    spark: SparkSession, responses: DataFrame, respondents: DataFrame, cities: DataFrame, target: str, quarantine: str
) -> DataFrame:
    """Write the cleaned survey responses and quarantine the impossible ones."""
    cleaned, impossible = clean_survey(responses, respondents, cities)
    impossible.write.mode("overwrite").parquet(quarantine)
    cleaned.write.mode("overwrite").parquet(target)
    return spark.read.schema(cleaned.schema).parquet(target).select(*CLEAN_SURVEY_COLUMNS)


# ---------------------------------------------------------------- job reviews

_REVIEW_TABLE_SCHEMA = SCHEMAS["job_reviews"]


def load_job_reviews(spark: SparkSession, batch: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Merge a batch of the review log into a table partitioned by ds.

    Exact copies give one row; rows with a NULL or negative time_spent are quarantined.
    Only rows that the ds partitions of the batch don't hold yet are added, so late rows
    join their day and a repeated batch adds nothing.
    """
    rows = batch.select(*REVIEW_COLUMNS).dropDuplicates().persist()
    bad = F.col("time_spent").isNull() | (F.col("time_spent") < 0)
    merge_distinct(spark, rows.filter(bad).withColumn("failed_check", F.lit("time_spent")), quarantine, ["ds"])
    merge_distinct(spark, rows.filter(~bad), target, ["ds"], REVIEW_LAYOUT)
    rows.unpersist()
    return read_table(spark, target, _REVIEW_TABLE_SCHEMA, REVIEW_COLUMNS)


# ---------------------------------------------------------------- appends with defaults


def with_defaults(rows: DataFrame, schema: T.StructType, defaults: Mapping[str, Column]) -> DataFrame:
    """Complete ``rows`` to ``schema``: absent columns take their declared default
    expression (NULL when none is declared); all columns are cast to the schema's types."""
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def append_with_defaults(
    spark: SparkSession, rows: DataFrame, schema: T.StructType, defaults: Mapping[str, Column], target: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Append rows supplying a subset of columns; the rest take their defaults."""
    writer = with_defaults(rows, schema, defaults).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


# Declared table of ingested reviews: the review columns plus two defaulted ones.
REVIEW_INGEST_SCHEMA = T.StructType(
    [
        *SCHEMAS["job_reviews"].fields,
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def review_ingest_defaults() -> dict[str, Column]:
    """Defaults of the ingested-review table: a source label and the load time."""
    return {"source": F.lit("review_log"), "loaded_at": F.current_timestamp()}


# ---------------------------------------------------------------- jobs on a folder of tables


def _targets(spark: SparkSession, job: str, base: str, target: str | None, quarantine: str | None) -> tuple[str, str]:
    root = job_dir(spark, job, base)
    return target or f"{root}/table", quarantine or f"{root}/quarantine"


def run_sales_fact_load(spark: SparkSession, base: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    target, quarantine = _targets(spark, "sales_fact", base, target, quarantine)
    return load_sales_fact(spark, *load_many(spark, base, "sales_monthly", "sales_products", "sales_customers"), target, quarantine)


def run_net_sales_build(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    target, _ = _targets(spark, "net_sales", base, target, None)
    return build_net_sales(
        spark,
        *load_many(
            spark, base, "sales_monthly", "sales_customers", "sales_products", "gross_prices",
            "pre_invoice_deductions", "post_invoice_deductions",
        ),
        target,
    )


def run_repair_sales_codes(spark: SparkSession, base: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    folder = fresh_dir(spark, "sales_code_repair")
    sales, products = load_many(spark, base, "sales_monthly", "sales_products")
    return repair_sales_codes(spark, sales, products, target or f"{folder}/repaired", quarantine or f"{folder}/quarantine")


def run_build_film_catalogue(spark: SparkSession, base: str, target: str | None = None, rejects: str | None = None) -> DataFrame:
    folder = fresh_dir(spark, "film_catalogue")
    movies, financials = load_many(spark, base, "movies", "financials")
    return build_film_catalogue(spark, movies, financials, target or f"{folder}/films", rejects or f"{folder}/rejects")


def run_date_dimension(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    target, _ = _targets(spark, "date_dimension", base, target, None)
    return write_date_dimension(spark, load(spark, base, "sales_monthly"), target)


def run_card_spend_load(spark: SparkSession, base: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    target, quarantine = _targets(spark, "card_spend", base, target, quarantine)
    return load_card_spend(spark, load(spark, base, "card_spend"), target, quarantine)


def run_survey_clean_load(
    spark: SparkSession, base: str, target: str | None = None, quarantine: str | None = None, cities_csv: str | None = None
) -> DataFrame:
    """Clean the survey of folder ``base``; the city list is read from ``cities_csv`` (a CSV
    with a header, LF or CRLF line ends) when given, else from the folder."""
    target, quarantine = _targets(spark, "survey_clean", base, target, quarantine)
    responses, respondents = load_many(spark, base, "survey_responses", "survey_respondents")
    cities = load_csv(spark, cities_csv, "survey_cities") if cities_csv else load(spark, base, "survey_cities")
    return load_survey(spark, responses, respondents, cities, target, quarantine)


def run_job_reviews_load(spark: SparkSession, base: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    target, quarantine = _targets(spark, "job_reviews", base, target, quarantine)
    return load_job_reviews(spark, load(spark, base, "job_reviews"), target, quarantine)


def run_append_reviews(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Append the review log to a fresh ingested-review table whose source and load-time
    columns take their defaults."""
    target = target or f"{fresh_dir(spark, 'review_ingest')}/table"
    return append_with_defaults(spark, load(spark, base, "job_reviews"), REVIEW_INGEST_SCHEMA, review_ingest_defaults(), target)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_FACT_LOAD_SQL = """
SELECT DISTINCT s.date, s.product_code, s.customer_code, s.sold_quantity,
       CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year
FROM sales_monthly s
WHERE s.sold_quantity IS NOT NULL AND s.sold_quantity >= 0
  AND s.product_code IN (SELECT product_code FROM sales_products)
  AND s.customer_code IN (SELECT customer_code FROM sales_customers)
"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT date_trunc('month', MIN(date)) AS lo, last_day(MAX(date)) AS hi FROM sales_monthly),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM b)
SELECT calendar_date, CAST(year(calendar_date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year,
       'Q' || CAST(quarter(calendar_date + INTERVAL 4 MONTH) AS VARCHAR) AS fiscal_quarter,
       CAST(floor((dayofyear(calendar_date) + 6 - dayofweek(calendar_date)) / 7) AS INTEGER) AS week,
       CAST(dayofweek(calendar_date) + 1 AS INTEGER) AS day_of_week
FROM d
"""

CARD_SPEND_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_spend),
ok AS (SELECT txn_id FROM d GROUP BY txn_id HAVING COUNT(*) = 1)
SELECT d.*, CAST(date_trunc('month', d.txn_date) AS DATE) AS month
FROM d JOIN ok ON ok.txn_id = d.txn_id
WHERE d.amount IS NOT NULL AND d.amount > 0
"""

SURVEY_CLEAN_LOAD_SQL = """
WITH bad AS (
  SELECT DISTINCT respondent_id FROM survey_responses
  WHERE current_brands = 'Zyphor' AND (heard_before = 'No' OR tried_before = 'No')
)
SELECT r.*, p.age, p.gender, p.city_id, c.city, c.tier
FROM survey_responses r
LEFT JOIN survey_respondents p ON p.respondent_id = r.respondent_id
LEFT JOIN survey_cities c ON c.city_id = p.city_id
WHERE r.respondent_id NOT IN (SELECT respondent_id FROM bad)
"""

JOB_REVIEWS_LOAD_SQL = """
SELECT DISTINCT job_id, actor_id, event, language, time_spent, org, ds FROM job_reviews
WHERE time_spent IS NOT NULL AND time_spent >= 0
"""

NET_SALES_BUILD_SQL = sales_reports.NET_SALES_TABLE_SQL

REPAIR_SALES_CODES_SQL = """
WITH p AS (SELECT DISTINCT product_code, lower(trim(product_code, ' ')) AS bare FROM sales_products WHERE product_code IS NOT NULL),
m AS (SELECT bare, MIN(product_code) AS code FROM p GROUP BY bare HAVING COUNT(*) = 1)
SELECT s.date, s.product_code AS stored_code, m.code AS product_code, s.customer_code, s.sold_quantity
FROM sales_monthly s LEFT JOIN m ON m.bare = lower(trim(s.product_code, ' '))
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.product_code = s.product_code)
"""

FILM_CATALOGUE_SQL = """
WITH f AS (
  SELECT movie_id, budget, revenue,
         CASE lower(unit) WHEN 'billions' THEN 1000000000 WHEN 'thousands' THEN 1000 WHEN 'units' THEN 1 ELSE 1000000 END AS factor,
         COALESCE(lower(currency) = 'usd', false) AS usd
  FROM financials
  QUALIFY ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY budget NULLS FIRST, revenue NULLS FIRST, unit NULLS FIRST, currency NULLS FIRST) = 1
),
x AS (  -- amounts in hundred-millionths of a million rupees
  SELECT movie_id,
         CASE WHEN usd THEN (CAST(budget * 100 AS HUGEINT) * factor * 77 + 500000) // 1000000 * 1000000 ELSE CAST(budget * 100 AS HUGEINT) * factor END AS b,
         CASE WHEN usd THEN (CAST(revenue * 100 AS HUGEINT) * factor * 77 + 500000) // 1000000 * 1000000 ELSE CAST(revenue * 100 AS HUGEINT) * factor END AS r
  FROM f
)
SELECT m.*, CAST(b AS DECIMAL(38,0)) * 0.00000001 AS budget_inr_mln, CAST(r AS DECIMAL(38,0)) * 0.00000001 AS revenue_inr_mln,
       CAST(sign(r - b) * ((abs(r - b) * 20000 + b) // NULLIF(2 * b, 0)) AS DECIMAL(36,0)) * 0.01 AS profit_pct
FROM movies m LEFT JOIN x ON x.movie_id = m.movie_id
"""
