"""Sales totals at all levels of the customer hierarchy, and sales that the totals leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fiscal_year
from ledgerlens.operators.temporal import latest_before
from ledgerlens.plans import sales as sales_reports
from ledgerlens.sources.tables import load_many

# Each level groups by its own column and those before it.
LEVELS = {"year": "fiscal_year", "region": "region", "sub_zone": "sub_zone", "market": "market", "customer": "customer"}


def total_levels(
    sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame, post: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Net sales per fiscal year, region, sub-zone, market and customer name, one row for each group of each level.

    ``level`` tells a group of its own, such as customers without a sub-zone, from a total
    over all: both are NULL in the column. The lines are summed once, to customer names;
    the upper levels come from those sums.
    """
    columns = list(LEVELS.values())
    lines = sales_reports.net_sales_lines(
        sales, customers, products, prices, pre, post, year, customer_cols=columns[1:], product_cols=()
    )
    finest = lines.groupBy(*columns).agg(F.sum("net_sales").cast("decimal(38,10)").alias("net_sales"))
    sets = [[F.col(c) for c in columns[: i + 1]] for i in range(len(columns))]
    totals = finest.groupingSets(sets, *columns).agg(
        F.grouping_id().alias("_summed"), F.sum("net_sales").cast("decimal(38,10)").alias("net_sales")
    )
    # one bit for each column that a total runs over, the last column's the lowest
    names = F.create_map(*(F.lit(x) for i, level in enumerate(LEVELS) for x in (2 ** (len(LEVELS) - 1 - i) - 1, level)))
    return totals.select(names[F.col("_summed").cast("int")].alias("level"), *columns, "net_sales")


def missing_prices(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Products sold in fiscal years without a price, with a worth estimated from the last earlier price.

    Such sales drop out of all priced reports. Codes compare exactly, so mistyped ones show up too.
    """
    sold = sales.groupBy("product_code", fiscal_year("date").alias("fiscal_year")).agg(
        F.count("*").alias("n_sales"), F.sum("sold_quantity").alias("quantity")
    )
    unpriced = sold.join(prices.select("product_code", "fiscal_year"), ["product_code", "fiscal_year"], "left_anti")
    found = latest_before(unpriced, prices, ["product_code"], "fiscal_year", ["gross_price"])
    worth = F.col("quantity").cast("decimal(20,0)") * F.col("last_gross_price")
    return found.select(
        "product_code", "fiscal_year", "n_sales", "quantity",
        F.col("last_gross_price").alias("last_price"),
        F.col("last_fiscal_year").alias("last_price_year"),
        worth.cast("decimal(38,4)").alias("estimated_gross"),
    )


def run_total_levels(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    tables = load_many(
        spark, base, "sales_monthly", "sales_customers", "sales_products", "gross_prices",
        "pre_invoice_deductions", "post_invoice_deductions",
    )
    return total_levels(*tables, year=year)


def run_missing_prices(spark: SparkSession, base: str) -> DataFrame:
    return missing_prices(*load_many(spark, base, "sales_monthly", "gross_prices"))


TOTAL_LEVELS_SQL = f"""
WITH {sales_reports.NET_LINES_SQL},
z AS (SELECT n.*, c.sub_zone FROM n JOIN sales_customers c ON c.customer_code = n.customer_code),
t AS (
  SELECT 'year' AS level, fiscal_year, NULL AS region, NULL AS sub_zone, NULL AS market, NULL AS customer, SUM(net) AS s FROM z GROUP BY fiscal_year
  UNION ALL SELECT 'region', fiscal_year, region, NULL, NULL, NULL, SUM(net) FROM z GROUP BY fiscal_year, region
  UNION ALL SELECT 'sub_zone', fiscal_year, region, sub_zone, NULL, NULL, SUM(net) FROM z GROUP BY fiscal_year, region, sub_zone
  UNION ALL SELECT 'market', fiscal_year, region, sub_zone, market, NULL, SUM(net) FROM z GROUP BY fiscal_year, region, sub_zone, market
  UNION ALL SELECT 'customer', fiscal_year, region, sub_zone, market, customer, SUM(net) FROM z GROUP BY ALL
)
SELECT level, fiscal_year, region, sub_zone, market, customer, CAST(s AS DECIMAL(38,10)) AS net_sales FROM t
"""

MISSING_PRICES_SQL = """
WITH s AS (
  SELECT product_code, CAST(year(date + INTERVAL 4 MONTH) AS INTEGER) AS fiscal_year, COUNT(*) AS n_sales,
         CAST(SUM(sold_quantity) AS BIGINT) AS quantity
  FROM sales_monthly GROUP BY ALL
),
m AS (
  SELECT s.*, (SELECT MAX(p.fiscal_year) FROM gross_prices p WHERE p.product_code = s.product_code AND p.fiscal_year < s.fiscal_year) AS y
  FROM s WHERE NOT EXISTS (SELECT 1 FROM gross_prices p WHERE p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year)
)
SELECT m.product_code, m.fiscal_year, m.n_sales, m.quantity, p.gross_price AS last_price, p.fiscal_year AS last_price_year,
       CAST(CAST(m.quantity AS DECIMAL(20,0)) * p.gross_price AS DECIMAL(38,4)) AS estimated_gross
FROM m LEFT JOIN gross_prices p ON p.product_code = m.product_code AND p.fiscal_year = m.y
"""
