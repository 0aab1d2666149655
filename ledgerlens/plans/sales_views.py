"""The gross-to-net sales views, stored in the catalog by name.

Each view is defined on the one before it. They read the table files directly, so a later
session that uses the same catalog can query them at once and always sees the current rows.
With a metastore they outlive the application; Spark's built-in catalog keeps them until
it ends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path

# View name -> (its amount column, its query). Tables stand in braces, earlier views by name.
SALES_VIEWS = {
    "gross_sales": (
        "gross_price_total",
        """SELECT s.date, s.product_code, s.customer_code, s.sold_quantity,
                  CAST(year(add_months(s.date, 4)) AS INT) AS fiscal_year, c.market, p.product, p.variant, g.gross_price,
                  CAST(round(g.gross_price * s.sold_quantity, 2) AS DECIMAL(23,2)) AS gross_price_total
           FROM {sales_monthly} s
           JOIN {sales_customers} c ON c.customer_code = s.customer_code
           JOIN {sales_products} p ON p.product_code = s.product_code
           JOIN {gross_prices} g ON g.product_code = s.product_code AND g.fiscal_year = year(add_months(s.date, 4))""",
    ),
    "sales_preinvoice_discount": (
        "gross_price_total",
        """SELECT s.*, d.pre_invoice_discount_pct
           FROM {gross_sales} s
           JOIN {pre_invoice_deductions} d ON d.customer_code = s.customer_code AND d.fiscal_year = s.fiscal_year""",
    ),
    "sales_postinv_discount": (
        "net_invoice_sale",
        """SELECT s.*, s.gross_price_total * (1BD - s.pre_invoice_discount_pct) AS net_invoice_sale,
                  d.discounts_pct, d.other_deductions_pct
           FROM {sales_preinvoice_discount} s
           JOIN {post_invoice_deductions} d
             ON d.date = s.date AND d.product_code = s.product_code AND d.customer_code = s.customer_code""",
    ),
    "net_sales": (
        "net_sales",
        """SELECT *, net_invoice_sale * (1BD - (discounts_pct + other_deductions_pct)) AS net_sales
           FROM {sales_postinv_discount}""",
    ),
}
SOURCES = [
    "sales_monthly", "sales_customers", "sales_products", "gross_prices",
    "pre_invoice_deductions", "post_invoice_deductions",
]


def publish_sales_views(spark: SparkSession, base: str, database: str = "default") -> None:
    """Store the four views over the tables of folder ``base`` in ``database``.

    Views of these names are redefined.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = {name: f"parquet.`{table_path(base, name)}`" for name in SOURCES}
    names |= {name: f"`{database}`.`{name}`" for name in SALES_VIEWS}
    for name, (_, query) in SALES_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {names[name]} AS {query.format_map(names)}")


def summarise_sales_views(spark: SparkSession, database: str = "default") -> DataFrame:
    """Rows and total amount of each stored view."""
    return reduce(
        DataFrame.union,
        (
            spark.table(f"`{database}`.`{name}`").agg(
                F.lit(name).alias("view_name"),
                F.count("*").alias("n_rows"),
                F.sum(F.col(amount).cast("decimal(38,10)")).alias("total"),
            )
            for name, (amount, _) in SALES_VIEWS.items()
        ),
    )


def run_publish_sales_views(spark: SparkSession, base: str, database: str = "default") -> DataFrame:
    """Store the views and sum them up as read by name."""
    publish_sales_views(spark, base, database)
    return summarise_sales_views(spark, database)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_VIEWS_SUMMARY_SQL = """
WITH gross AS (
  SELECT s.*, year(s.date + INTERVAL 4 MONTH) AS fy, ROUND(g.gross_price * CAST(s.sold_quantity AS DECIMAL(18,0)), 2) AS amount
  FROM sales_monthly s
  JOIN sales_customers c USING (customer_code)
  JOIN sales_products p USING (product_code)
  JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = year(s.date + INTERVAL 4 MONTH)
),
pre AS (
  SELECT gross.*, CAST(amount AS DECIMAL(18,2)) * (1 - d.pre_invoice_discount_pct) AS net_invoice
  FROM gross JOIN pre_invoice_deductions d ON d.customer_code = gross.customer_code AND d.fiscal_year = fy
),
post AS (
  SELECT pre.*, CAST(net_invoice AS DECIMAL(24,6)) * (1 - d.discounts_pct - d.other_deductions_pct) AS net
  FROM pre JOIN post_invoice_deductions d
    ON d.date = pre.date AND d.product_code = pre.product_code AND d.customer_code = pre.customer_code
)
SELECT 'gross_sales' AS view_name, COUNT(*) AS n_rows, CAST(SUM(amount) AS DECIMAL(38,10)) AS total FROM gross
UNION ALL SELECT 'sales_preinvoice_discount', COUNT(*), CAST(SUM(amount) AS DECIMAL(38,10)) FROM pre
UNION ALL SELECT 'sales_postinv_discount', COUNT(*), CAST(SUM(net_invoice) AS DECIMAL(38,10)) FROM post
UNION ALL SELECT 'net_sales', COUNT(*), CAST(SUM(net) AS DECIMAL(38,10)) FROM post
"""
