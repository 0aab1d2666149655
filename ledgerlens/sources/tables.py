"""Declared schemas and Parquet/CSV loading.

Tables are read with their declared ``StructType`` so that a file with drifted types
fails at the scan rather than deep inside a report, and so that Spark never has to
infer a schema by sampling data. Only the columns a report selects are read: Parquet
column pruning and filter pushdown apply to every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampType()
_DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SURVEY_ANSWER_COLUMNS = [
    "consume_frequency",
    "consume_time",
    "consume_reason",
    "heard_before",
    "brand_perception",
    "general_perception",
    "tried_before",
    "taste_experience",
    "reasons_preventing_trying",
    "current_brands",
    "reasons_for_choosing_brands",
    "improvements_desired",
    "ingredients_expected",
    "health_concerns",
    "interest_in_natural_or_organic",
    "marketing_channels",
    "packaging_preference",
    "limited_edition_packaging",
    "price_range",
    "purchase_location",
    "typical_consumption_situations",
]

SCHEMAS: dict[str, T.StructType] = {
    # sales star schema
    "sales_monthly": _schema(
        ("date", _D), ("product_code", _S), ("customer_code", _L), ("sold_quantity", _L)
    ),
    "sales_customers": _schema(
        ("customer_code", _L), ("customer", _S), ("platform", _S), ("channel", _S),
        ("market", _S), ("sub_zone", _S), ("region", _S),
    ),
    "sales_products": _schema(
        ("product_code", _S), ("division", _S), ("segment", _S), ("category", _S),
        ("product", _S), ("variant", _S),
    ),
    "gross_prices": _schema(
        ("product_code", _S), ("fiscal_year", _I), ("gross_price", T.DecimalType(15, 4))
    ),
    "pre_invoice_deductions": _schema(
        ("customer_code", _L), ("fiscal_year", _I), ("pre_invoice_discount_pct", T.DecimalType(5, 4))
    ),
    "post_invoice_deductions": _schema(
        ("date", _D), ("product_code", _S), ("customer_code", _L),
        ("discounts_pct", T.DecimalType(5, 4)), ("other_deductions_pct", T.DecimalType(5, 4)),
    ),
    # card spend
    "card_spend": _schema(
        ("txn_id", _L), ("city", _S), ("txn_date", _D), ("card_type", _S), ("exp_type", _S),
        ("gender", _S), ("amount", T.DecimalType(12, 2)),
    ),
    # survey
    "survey_cities": _schema(("city_id", _S), ("city", _S), ("tier", _S)),
    "survey_respondents": _schema(
        ("respondent_id", _L), ("name", _S), ("age", _S), ("gender", _S), ("city_id", _S)
    ),
    "survey_responses": _schema(
        ("response_id", _L),
        ("respondent_id", _L),
        *[(c, _I if c == "taste_experience" else _S) for c in SURVEY_ANSWER_COLUMNS],
    ),
    # operations
    "job_reviews": _schema(
        ("job_id", _L), ("actor_id", _L), ("event", _S), ("language", _S),
        ("time_spent", _I), ("org", _S), ("ds", _D),
    ),
    "product_events": _schema(
        ("user_id", _L), ("occurred_at", _TS), ("event_type", _S), ("event_name", _S),
        ("location", _S), ("device", _S), ("user_type", _I), ("received_at", _TS),
    ),
    "sales_deliveries": _schema(
        ("line_id", _L), ("delivery_no", _I), ("date", T.DateType()), ("product_code", _S), ("customer_code", _L),
        ("sold_quantity", _L),
    ),
    "email_events": _schema(("user_id", _L), ("occurred_at", _TS), ("action", _S), ("user_type", _I)),
    # film catalogue
    "movies": _schema(
        ("movie_id", _L), ("title", _S), ("industry", _S), ("release_year", _I),
        ("imdb_rating", T.DecimalType(3, 1)), ("studio", _S), ("language_id", _L),
    ),
    "financials": _schema(
        ("movie_id", _L), ("budget", T.DecimalType(10, 2)), ("revenue", T.DecimalType(10, 2)),
        ("unit", _S), ("currency", _S),
    ),
    "actors": _schema(("actor_id", _L), ("name", _S), ("birth_year", _I)),
    "movie_actor": _schema(("movie_id", _L), ("actor_id", _L)),
    "languages": _schema(("language_id", _L), ("name", _S)),
    # social network
    "users": _schema(("user_id", _L), ("username", _S), ("created_at", _TS)),
    "photos": _schema(("photo_id", _L), ("image_url", _S), ("user_id", _L)),
    "likes": _schema(("user_id", _L), ("photo_id", _L)),
    "comments": _schema(("user_id", _L), ("photo_id", _L)),
    "follows": _schema(("follower_id", _L), ("followee_id", _L)),
    "photo_tags": _schema(("photo_id", _L), ("tag", _S)),
    # shared order-processing tables, from which the social and film catalogues are derived
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _DBL), ("c_mktsegment", _S)
    ),
    "supplier": _schema(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _DBL)),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
        ("p_retailprice", _DBL),
    ),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _DBL),
        ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S),
    ),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", _DBL), ("l_extendedprice", _DBL), ("l_discount", _DBL), ("l_tax", _DBL),
        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", T.TimestampNTZType()),
    ),
    "events": _schema(
        ("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L), ("event_type", _S),
        ("value", _DBL), ("props", _S),
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def load_many(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``base``, in the order given."""
    return [load(spark, base, n) for n in names]


def load_csv(spark: SparkSession, path: str, name_or_schema: str | T.StructType) -> DataFrame:
    """Read a CSV file with a header row and a declared schema.

    Both LF and CRLF line ends are accepted: Spark's CSV reader splits on either and a
    trailing carriage return is stripped from the last field.
    """
    schema = SCHEMAS[name_or_schema] if isinstance(name_or_schema, str) else name_or_schema
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def touched_partitions(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of a partitioned table whose partition columns are among the rows of ``touched``.

    A join alone would read the whole table. The smallest and largest touched values are
    found first, so that only partitions between them are read. A table has few partitions,
    so the touched ones are sent to every task and the stored rows stay where they are.
    """
    edges = touched.agg(*(edge(column) for column in touched.columns for edge in (F.min, F.max))).first()
    for column, low, high in zip(touched.columns, edges[::2], edges[1::2]):
        stored = stored.filter(F.col(column).between(low, high))
    return stored.join(F.broadcast(touched), touched.columns, "left_semi")


def save_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a table at ``path`` and return the path.

    With ``mode="overwrite"`` and partition columns, only the partitions present in ``df``
    are replaced, whatever the session's setting.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path


def save_as_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    location: str | None = None,
) -> str:
    """Create or replace (``mode="overwrite"``) or extend (``"append"``) a catalog table
    ``[database.]name`` from ``df``, creating the database when it does not exist.

    With ``location`` the table's files live there (an external table); otherwise in the
    warehouse directory.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return name


def save_bucketed(
    df: DataFrame,
    name: str,
    by: list[str],
    buckets: int,
    mode: str = "overwrite",
    location: str | None = None,
) -> str:
    """Write ``df`` as catalog table ``[database.]name`` hashed into ``buckets`` buckets on
    ``by`` and sorted on it within each bucket.

    Two tables bucketed on the same columns into the same number of buckets join on those
    columns without a shuffle of either side; use it for the fact-sized tables that are
    joined again and again on one key.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    writer = df.write.mode(mode).format("parquet").bucketBy(buckets, *by).sortBy(*by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return name
