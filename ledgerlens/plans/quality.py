"""Data-quality jobs: declared keys, references and column rules checked as queries.

Parquet tables do not enforce keys or constraints, so each rule a relational schema
would enforce at write time is audited here after the fact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ids import assign_consecutive_ids
from ledgerlens.operators.quality import column_rule_violations, duplicate_keys, orphan_keys
from ledgerlens.plans.ops import REVIEW_COLUMNS
from ledgerlens.sources.tables import load, load_many

GRAIN = ("date", "product_code", "customer_code")
# Allowed values and widths declared for the job review log.
REVIEW_EVENTS = ["skip", "transfer", "decision"]
REVIEW_LANGUAGES = [
    "English", "Arabic", "Persian", "Hindi", "French", "Italian", "Spanish", "Japanese", "Turkish", "Portuguese",
]
REVIEW_LENGTHS = {"event": 20, "language": 20, "org": 10}


def duplicate_grains(post: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Composite keys held by more than one post-invoice deduction row, with counts."""
    return duplicate_keys(post, list(keys))


def sales_orphan_codes(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product codes of the sales fact with no dimension row, with row counts."""
    cust = orphan_keys(sales, "customer_code", customers, "customer_code").select(
        F.lit("customer_code").alias("column_name"), F.col("customer_code").cast("string").alias("value"), "n"
    )
    prod = orphan_keys(sales, "product_code", products, "product_code").select(
        F.lit("product_code").alias("column_name"), F.col("product_code").alias("value"), "n"
    )
    return cust.unionByName(prod)


def review_rules(jobs: DataFrame) -> Mapping[str, Column]:
    """The declared column rules of the job review log as violation conditions."""
    not_null = None
    for c in REVIEW_COLUMNS:
        cond = F.col(c).isNull()
        not_null = cond if not_null is None else (not_null | cond)
    return {
        "not_null": not_null,
        "event_domain": ~F.col("event").isin(REVIEW_EVENTS),
        "language_domain": ~F.col("language").isin(REVIEW_LANGUAGES),
        "event_length": F.length("event") > REVIEW_LENGTHS["event"],
        "language_length": F.length("language") > REVIEW_LENGTHS["language"],
        "org_length": F.length("org") > REVIEW_LENGTHS["org"],
        "time_spent_unsigned": F.col("time_spent") < 0,
    }


def review_rule_violations(jobs: DataFrame) -> DataFrame:
    """Rows of the job review log breaking each declared column rule (all rules listed)."""
    return column_rule_violations(jobs, review_rules(jobs))


def review_surrogate_ids(jobs: DataFrame, start: int = 1) -> DataFrame:
    """Every review row with a consecutive ``review_id`` in (ds, job_id, actor_id, event,
    language, time_spent, org) order, as an auto-increment key would assign."""
    order = ["ds", "job_id", "actor_id", "event", "language", "time_spent", "org"]
    return assign_consecutive_ids(jobs.select(*REVIEW_COLUMNS), order, start=start, id_col="review_id").select(
        "review_id", *REVIEW_COLUMNS
    )


# ---------------------------------------------------------------- jobs on a folder of tables


def run_duplicate_grains(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_grains(load(spark, base, "post_invoice_deductions"))


def run_sales_orphan_codes(spark: SparkSession, base: str) -> DataFrame:
    return sales_orphan_codes(*load_many(spark, base, "sales_monthly", "sales_customers", "sales_products"))


def run_review_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    return review_rule_violations(load(spark, base, "job_reviews"))


def run_review_surrogate_ids(spark: SparkSession, base: str, start: int = 1) -> DataFrame:
    return review_surrogate_ids(load(spark, base, "job_reviews"), start)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_GRAINS_SQL = """
SELECT date, product_code, customer_code, COUNT(*) AS n FROM post_invoice_deductions
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

SALES_ORPHAN_CODES_SQL = """
SELECT 'customer_code' AS column_name, CAST(customer_code AS VARCHAR) AS value, COUNT(*) AS n
FROM sales_monthly s
WHERE customer_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_customers c WHERE c.customer_code = s.customer_code)
GROUP BY customer_code
UNION ALL
SELECT 'product_code', product_code, COUNT(*)
FROM sales_monthly s
WHERE product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales_products p WHERE p.product_code = s.product_code)
GROUP BY product_code
"""

REVIEW_RULE_VIOLATIONS_SQL = """
WITH c AS (
  SELECT
    COUNT(*) FILTER (WHERE job_id IS NULL OR actor_id IS NULL OR event IS NULL OR language IS NULL
                     OR time_spent IS NULL OR org IS NULL OR ds IS NULL) AS not_null,
    COUNT(*) FILTER (WHERE event NOT IN ('skip', 'transfer', 'decision')) AS event_domain,
    COUNT(*) FILTER (WHERE language NOT IN ('English', 'Arabic', 'Persian', 'Hindi', 'French', 'Italian',
                                            'Spanish', 'Japanese', 'Turkish', 'Portuguese')) AS language_domain,
    COUNT(*) FILTER (WHERE length(event) > 20) AS event_length,
    COUNT(*) FILTER (WHERE length(language) > 20) AS language_length,
    COUNT(*) FILTER (WHERE length(org) > 10) AS org_length,
    COUNT(*) FILTER (WHERE time_spent < 0) AS time_spent_unsigned
  FROM job_reviews
)
SELECT 'not_null' AS rule, not_null AS violations FROM c
UNION ALL SELECT 'event_domain', event_domain FROM c
UNION ALL SELECT 'language_domain', language_domain FROM c
UNION ALL SELECT 'event_length', event_length FROM c
UNION ALL SELECT 'language_length', language_length FROM c
UNION ALL SELECT 'org_length', org_length FROM c
UNION ALL SELECT 'time_spent_unsigned', time_spent_unsigned FROM c
"""

REVIEW_SURROGATE_IDS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ds, job_id, actor_id, event, language, time_spent, org) AS BIGINT) AS review_id,
       job_id, actor_id, event, language, time_spent, org, ds
FROM job_reviews
"""
