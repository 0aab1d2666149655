"""Net invoice sales kept current while numbered sales deliveries arrive.

Sale lines come in deliveries, and a later delivery can correct a line's quantity or month.
The newest row of every line is stored by month with its net sales, so a delivery opens and
rewrites only the months its lines are in or leave. What it changes is reported as the
month's total before and after.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fiscal_year
from ledgerlens.plans import loads
from ledgerlens.session import ensure_checkpoint_dir, fresh_dir
from ledgerlens.sources.tables import load_many

LINE_COLUMNS = ["line_id", "delivery_no", "date", "net"]
CHANGE_COLUMNS = ["delivery_no", "date", "net_before", "net_after"]
CHANGE_SCHEMA = "delivery_no int, date date, net_before decimal(38,6), net_after decimal(38,6)"


def net_of_lines(deliveries: DataFrame, prices: DataFrame, pre: DataFrame) -> DataFrame:
    """Each line of each delivery once, with its net invoice sales.

    A line without a quantity, or without a price or discount for its fiscal year, counts as 0.
    """
    lines = deliveries.dropDuplicates(["line_id", "delivery_no"]).withColumn("fiscal_year", fiscal_year("date"))
    lines = lines.join(prices.select("product_code", "fiscal_year", "gross_price"), ["product_code", "fiscal_year"], "left")
    discounts = pre.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
    lines = lines.join(discounts, ["customer_code", "fiscal_year"], "left")
    gross = F.round(F.col("gross_price") * F.col("sold_quantity"), 2).cast("decimal(23,2)")
    net = gross * (F.lit(Decimal("1")) - F.col("pre_invoice_discount_pct"))
    return lines.select("line_id", "delivery_no", "date", F.coalesce(net, F.lit(0)).cast("decimal(38,6)").alias("net"))


def monthly_changes(lines: DataFrame, stored: DataFrame, totals: DataFrame) -> DataFrame:
    """What each delivery adds to or takes from the total of each month.

    ``lines`` are delivered lines, ``stored`` the rows they replace and ``totals`` the months'
    totals so far, as ``date`` and ``net_so_far``. Months whose total stays equal are left out.
    """
    versions = lines.withColumn("fresh", F.lit(True)).unionByName(stored.withColumn("fresh", F.lit(False)))
    line = Window.partitionBy("line_id").orderBy("delivery_no")
    versions = versions.withColumn("replaced", F.lag(F.struct("date", (-F.col("net")).alias("net"))).over(line))
    moved = versions.filter("fresh").select("delivery_no", F.inline(F.array(F.struct("date", "net"), F.col("replaced"))))
    changed = moved.filter("date is not null").groupBy("delivery_no", "date").agg(F.sum("net").alias("change"))
    month = Window.partitionBy("date").orderBy("delivery_no")
    after = F.coalesce("net_so_far", F.lit(0)) + F.sum("change").over(month)
    return (
        changed.filter("change <> 0")
        .join(totals, "date", "left")
        .withColumn("net_after", after.cast("decimal(38,6)"))
        .select("delivery_no", "date", (F.col("net_after") - F.col("change")).cast("decimal(38,6)").alias("net_before"), "net_after")
    )


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, prices: DataFrame, pre: DataFrame, root: str) -> DataFrame:
    """Apply the next deliveries to the lines stored under ``root`` and return all changes so far.

    ``deliveries`` must have higher numbers than all that were applied before. Their changes
    are written before the lines are, and are kept if the same deliveries are applied again,
    so a run that broke off can be repeated.
    """
    ensure_checkpoint_dir(spark)
    lines_path, changes_path = f"{root}/lines", f"{root}/changes"
    lines = net_of_lines(deliveries, prices, pre).checkpoint(eager=True)
    first = lines.agg(F.min("delivery_no")).first()[0]
    if first is None:
        return spark.read.schema(CHANGE_SCHEMA).parquet(changes_path).select(*CHANGE_COLUMNS)
    written = f"{changes_path}/first_delivery={first}"
    if not loads.table_exists(spark, f"{written}/_SUCCESS"):
        stored, totals = lines.limit(0), spark.createDataFrame([], "date date, net_so_far decimal(38,6)")
        if loads.table_exists(spark, lines_path):
            known = loads.partitions_of_keys(spark, lines, lines_path, "line_id", "date")
            months = [r["date"] for r in known.select("date").distinct().collect()]
            stored = loads.read_keyed(spark, lines_path, lines.schema, "line_id", "date", months)
            stored = stored.select(*LINE_COLUMNS).join(lines.select("line_id"), "line_id", "left_semi")
            past = spark.read.schema(CHANGE_SCHEMA).parquet(changes_path).filter(F.col("delivery_no") < first)
            totals = past.groupBy("date").agg(F.max_by("net_after", "delivery_no").alias("net_so_far"))
        monthly_changes(lines, stored, totals).coalesce(1).write.mode("overwrite").parquet(written)
    newest = lines.groupBy("line_id").agg(F.max(F.struct("delivery_no", "date", "net")).alias("row"))
    loads.upsert_by_key(spark, newest.select("line_id", "row.*"), lines_path, "line_id", "date")
    return spark.read.schema(CHANGE_SCHEMA).parquet(changes_path).select(*CHANGE_COLUMNS)


def run_sales_restatements(spark: SparkSession, base: str, root: str | None = None, at_once: int = 15) -> DataFrame:
    """Apply all deliveries of a folder in order, ``at_once`` of them at a time, and report their changes."""
    deliveries, prices, pre = load_many(spark, base, "sales_deliveries", "gross_prices", "pre_invoice_deductions")
    root = root or fresh_dir(spark, "sales_restatements")
    numbers = [r[0] for r in deliveries.select("delivery_no").distinct().orderBy("delivery_no").collect()]
    changes = spark.createDataFrame([], CHANGE_SCHEMA)
    for i in range(0, len(numbers), at_once):
        some = deliveries.filter(F.col("delivery_no").between(numbers[i], numbers[i : i + at_once][-1]))
        changes = apply_deliveries(spark, some, prices, pre, root)
    return changes


SALES_RESTATEMENTS_SQL = """
WITH d AS (
  SELECT DISTINCT s.line_id, s.delivery_no, s.date,
         COALESCE(CAST(CAST(ROUND(CAST(p.gross_price * s.sold_quantity AS DECIMAL(34,4)), 2) AS DECIMAL(23,2))
                  * CAST(1 - c.pre_invoice_discount_pct AS DECIMAL(6,4)) AS DECIMAL(38,6)), 0) AS net
  FROM sales_deliveries s
  LEFT JOIN gross_prices p ON p.product_code = s.product_code AND p.fiscal_year = year(s.date + INTERVAL 4 MONTH)
  LEFT JOIN pre_invoice_deductions c ON c.customer_code = s.customer_code AND c.fiscal_year = year(s.date + INTERVAL 4 MONTH)
),
v AS (SELECT *, lag(date) OVER w AS old_date, lag(net) OVER w AS old_net FROM d WINDOW w AS (PARTITION BY line_id ORDER BY delivery_no)),
m AS (SELECT delivery_no, date, net FROM v UNION ALL SELECT delivery_no, old_date, -old_net FROM v WHERE old_date IS NOT NULL),
c AS (SELECT delivery_no, date, SUM(net) AS change FROM m GROUP BY ALL HAVING SUM(net) <> 0)
SELECT delivery_no, date,
       CAST(SUM(change) OVER w - change AS DECIMAL(38,6)) AS net_before, CAST(SUM(change) OVER w AS DECIMAL(38,6)) AS net_after
FROM c WINDOW w AS (PARTITION BY date ORDER BY delivery_no)
"""
