"""Sales analytics over the fiscal-calendar star schema and its gross-to-net waterfall.

The fact ``sales_monthly`` (one row per month, product and customer; copies included)
joins the yearly list price of its product, the customer's yearly pre-invoice discount
and the post-invoice deductions of its exact grain:

    gross_price_total = round(gross_price * sold_quantity, 2)
    net_invoice_sales = gross_price_total * (1 - pre_invoice_discount_pct)
    net_sales         = net_invoice_sales * (1 - discounts_pct - other_deductions_pct)

All money arithmetic is exact decimal. Operands are cast to narrow decimals so that no
product exceeds 38 digits; otherwise Spark would silently reduce the scale.

Fiscal-year filters are turned into date ranges on ``date`` so that they reach the
Parquet scan of the fact (and of the post-invoice deductions), pruning row groups.
No dimension is force-broadcast: customers, prices and deductions grow with the data,
and adaptive execution broadcasts them only when their measured size allows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import fiscal_quarter, fiscal_year, fiscal_year_bounds
from ledgerlens.functions.text import eq_ci, like_pattern
from ledgerlens.operators.ranking import top_n, top_n_per_group
from ledgerlens.sources.tables import load, load_many

DEFAULT_CUSTOMER = 90010001
DEFAULT_FISCAL_YEAR = 2021
GRAIN = ["date", "product_code", "customer_code"]



def _one():
    return F.lit(Decimal("1"))


def _millionth():
    return F.lit(Decimal("0.000001"))


# ---------------------------------------------------------------- building blocks


def in_fiscal_year(df: DataFrame, year: int | None, date_col: str = "date") -> DataFrame:
    """Keep rows of fiscal ``year`` through a date range that Parquet can push down."""
    if year is None:
        return df
    first, last = fiscal_year_bounds(year)
    return df.filter(F.col(date_col).between(F.lit(first), F.lit(last)))


def with_fiscal_year(sales: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``fiscal_year`` unless the table already stores it."""
    if "fiscal_year" in sales.columns:
        return sales
    return sales.withColumn("fiscal_year", fiscal_year(date_col))


def gross_total(price: str = "gross_price", quantity: str = "sold_quantity"):
    """round(gross_price * sold_quantity, 2); NULL quantity gives NULL."""
    return F.round(F.col(price) * F.col(quantity), 2)


def priced_sales(sales: DataFrame, prices: DataFrame, year: int | None = None) -> DataFrame:
    """Sales with the gross price of their product for their fiscal year; unpriced sales drop."""
    s = with_fiscal_year(in_fiscal_year(sales, year))
    p = prices.select("product_code", "fiscal_year", "gross_price")
    if year is not None:
        p = p.filter(F.col("fiscal_year") == year)
    return s.join(p, ["product_code", "fiscal_year"], "inner")


def net_sales_lines(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    pre: DataFrame,
    post: DataFrame,
    year: int | None = None,
    customer_cols: Sequence[str] = ("market", "region"),
    product_cols: Sequence[str] = ("product", "variant"),
) -> DataFrame:
    """The gross-to-net waterfall: one row per stored sale and matching post-invoice row.

    A sale lacking its product, customer, price, pre-invoice fraction or post-invoice row
    drops out; two post-invoice rows give two lines. The post-invoice join is on the full
    grain, which spreads even a dominant customer evenly over shuffle partitions.
    """
    # The fact-sized join on the grain comes first: when the fact and the deductions are
    # stored bucketed by the grain (see ``sources.save_bucketed``) it needs no shuffle, and
    # the dimension joins that follow keep that layout when they are broadcast.
    post_sel = in_fiscal_year(post, year).select(*GRAIN, "discounts_pct", "other_deductions_pct")
    lines = in_fiscal_year(sales, year).join(post_sel, GRAIN)
    lines = priced_sales(lines, prices, year)
    lines = lines.join(customers.select("customer_code", *customer_cols), "customer_code")
    lines = lines.join(products.select("product_code", *product_cols), "product_code")
    pre_sel = pre.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
    if year is not None:
        pre_sel = pre_sel.filter(F.col("fiscal_year") == year)
    lines = lines.join(pre_sel, ["customer_code", "fiscal_year"])
    gt = gross_total().cast("decimal(23,2)")
    net_invoice = gt * (_one() - F.col("pre_invoice_discount_pct"))
    post_pct = F.col("discounts_pct") + F.col("other_deductions_pct")
    return lines.withColumns(
        {
            "gross_price_total": gt,
            "net_invoice_sales": net_invoice,
            "post_invoice_discount_pct": post_pct,
            "net_sales": net_invoice * (_one() - post_pct),
        }
    )


def millions_rounded_first(total_col: str):
    """round(sum, 2) / 1e6, exact, as decimal(38,8)."""
    return (F.round(F.col(total_col), 2).cast("decimal(30,2)") * _millionth()).cast("decimal(38,8)")


def millions_scaled_first(total_col: str):
    """round(sum / 1e6, 2), exact, as decimal(38,2)."""
    return F.round(F.col(total_col).cast("decimal(31,10)") * _millionth(), 2).cast("decimal(38,2)")


# ---------------------------------------------------------------- reports


def customer_lookup(customers: DataFrame, pattern: str = "mart", market: str = "india") -> DataFrame:
    """Distinct customers whose name contains ``pattern`` and whose market equals
    ``market``, both regardless of case (the market also regardless of accents)."""
    return customers.filter(
        F.contains(F.lower(F.col("customer")), F.lower(F.lit(pattern))) & eq_ci("market", market)
    ).distinct()


def product_detail(
    sales: DataFrame, products: DataFrame, prices: DataFrame,
    customer: int = DEFAULT_CUSTOMER, year: int = DEFAULT_FISCAL_YEAR,
) -> DataFrame:
    """One customer's priced sales in one fiscal year with product, variant and gross total."""
    s = sales.filter(F.col("customer_code") == customer)
    lines = priced_sales(s, prices, year).join(products.select("product_code", "product", "variant"), "product_code")
    return lines.select(
        "date", "product_code", "product", "variant", "sold_quantity", "gross_price",
        gross_total().cast("decimal(38,2)").alias("gross_price_total"),
    ).orderBy("date")


def yearly_gross(sales: DataFrame, prices: DataFrame, customer: int = DEFAULT_CUSTOMER) -> DataFrame:
    """Gross sales of one customer per fiscal year, summed unrounded and rounded once."""
    s = sales.filter(F.col("customer_code") == customer)
    return (
        priced_sales(s, prices)
        .groupBy("fiscal_year")
        .agg(F.round(F.sum(F.col("gross_price") * F.col("sold_quantity")), 2).cast("decimal(38,2)").alias("gross_sales"))
    )


def monthly_gross(sales: DataFrame, prices: DataFrame, customers: Sequence[int] = (DEFAULT_CUSTOMER,)) -> DataFrame:
    """Combined gross sales per month for one or several customer codes."""
    codes = sorted(set(customers))
    s = sales.filter(F.col("customer_code").isin(codes))
    return (
        priced_sales(s, prices)
        .groupBy("date")
        .agg(F.round(F.sum(F.col("gross_price") * F.col("sold_quantity")), 2).cast("decimal(38,2)").alias("gross_sales"))
    )


def market_badge(
    sales: DataFrame, customers: DataFrame, markets: Sequence[str] = ("India",),
    year: int = DEFAULT_FISCAL_YEAR, threshold: int = 5_000_000, default_market: str = "India",
) -> DataFrame:
    """'Gold' for markets whose quantity sold in the fiscal year exceeds ``threshold``,
    else 'Silver' (also when nothing sold). An empty market name means ``default_market``."""
    wanted = sorted({m if m != "" else default_market for m in markets})
    requested = sales.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in wanted])).alias("market"))
    cust = customers.filter(F.col("market").isin(wanted)).select("customer_code", "market")
    totals = (
        in_fiscal_year(sales, year)
        .join(cust, "customer_code")
        .groupBy("market")
        .agg(F.sum("sold_quantity").alias("q"))
    )
    return requested.join(totals, "market", "left").select(
        "market",
        F.coalesce(F.col("q"), F.lit(0)).cast("long").alias("total_quantity"),
        F.when(F.coalesce(F.col("q"), F.lit(0)) > threshold, "Gold").otherwise("Silver").alias("badge"),
    )


def fiscal_quarter_rows(
    sales: DataFrame, customer: int = DEFAULT_CUSTOMER, year: int = DEFAULT_FISCAL_YEAR, quarter: str = "Q4"
) -> DataFrame:
    """One customer's stored sales rows in a fiscal year and quarter, latest first."""
    first, _ = fiscal_year_bounds(year)
    q = int(quarter.strip().upper().lstrip("Q"))
    start = _add_months(first, 3 * (q - 1))
    end = _add_months(start, 3) - dt.timedelta(days=1)
    return (
        sales.filter((F.col("customer_code") == customer) & F.col("date").between(F.lit(start), F.lit(end)))
        .filter((fiscal_year("date") == year) & (fiscal_quarter("date") == f"Q{q}"))
        .select("date", "product_code", "customer_code", "sold_quantity")
        .orderBy(F.col("date").desc())
    )


def _add_months(d: dt.date, months: int) -> dt.date:
    total = d.year * 12 + (d.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def discount_detail(
    sales: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame,
    customer: int = DEFAULT_CUSTOMER, year: int = DEFAULT_FISCAL_YEAR,
    via: str = "formula", date_table: DataFrame | None = None,
) -> DataFrame:
    """One customer's priced sales in a fiscal year with the pre-invoice discount fraction.

    The fiscal year comes from the formula (``via="formula"``), from a date table joined on
    the date (``"date_table"``) or from a stored ``fiscal_year`` column (``"stored"``); all
    three give the same rows.
    """
    s = in_fiscal_year(sales.filter(F.col("customer_code") == customer), year)
    if via == "date_table":
        if date_table is None:
            raise ValueError("via='date_table' needs date_table")
        dates = date_table.select(F.col("calendar_date").alias("date"), "fiscal_year")
        s = s.drop("fiscal_year") if "fiscal_year" in s.columns else s
        s = s.join(dates, "date")
    elif via == "stored":
        if "fiscal_year" not in s.columns:
            raise ValueError("via='stored' needs a fiscal_year column")
    elif via == "formula":
        s = s.withColumn("fiscal_year", fiscal_year("date"))
    else:
        raise ValueError(f"unknown fiscal-year source {via!r}")
    s = s.filter(F.col("fiscal_year") == year)
    p = prices.filter(F.col("fiscal_year") == year).select("product_code", "fiscal_year", "gross_price")
    lines = (
        s.join(p, ["product_code", "fiscal_year"])
        .join(products.select("product_code", "product", "variant"), "product_code")
        .join(pre.filter(F.col("fiscal_year") == year).select("customer_code", "fiscal_year", "pre_invoice_discount_pct"),
              ["customer_code", "fiscal_year"])
    )
    return lines.select(
        "date", "product_code", "product", "variant", "sold_quantity", "gross_price",
        gross_total().cast("decimal(38,2)").alias("gross_price_total"),
        "pre_invoice_discount_pct",
    ).orderBy("date")


def net_invoice(
    sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame,
    customer: int | None = None, year: int | None = None,
) -> DataFrame:
    """Net invoice sales per sale line: gross total less the pre-invoice discount."""
    s = sales if customer is None else sales.filter(F.col("customer_code") == customer)
    lines = priced_sales(s, prices, year)
    lines = lines.join(customers.select("customer_code", "market"), "customer_code")
    lines = lines.join(products.select("product_code", "product", "variant"), "product_code")
    pre_sel = pre.select("customer_code", "fiscal_year", "pre_invoice_discount_pct")
    if year is not None:
        pre_sel = pre_sel.filter(F.col("fiscal_year") == year)
    lines = lines.join(pre_sel, ["customer_code", "fiscal_year"])
    gt = gross_total().cast("decimal(23,2)")
    return lines.select(
        "date", "fiscal_year", "customer_code", "market", "product_code", "product", "variant", "sold_quantity",
        gt.cast("decimal(38,2)").alias("gross_price_total"),
        "pre_invoice_discount_pct",
        (gt * (_one() - F.col("pre_invoice_discount_pct"))).cast("decimal(38,6)").alias("net_invoice_sales"),
    )


NET_SALES_COLUMNS = [
    "date", "fiscal_year", "product_code", "customer_code", "market", "region", "product", "variant",
    "sold_quantity", "gross_price", "gross_price_total", "pre_invoice_discount_pct", "net_invoice_sales",
    "post_invoice_discount_pct", "net_sales",
]


def net_sales_table(
    sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame, post: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """The gross-to-net table with its declared column types."""
    lines = net_sales_lines(sales, customers, products, prices, pre, post, year)
    return lines.select(
        "date", "fiscal_year", "product_code", "customer_code", "market", "region", "product", "variant",
        "sold_quantity", "gross_price",
        F.col("gross_price_total").cast("decimal(38,2)").alias("gross_price_total"),
        "pre_invoice_discount_pct",
        F.col("net_invoice_sales").cast("decimal(38,6)").alias("net_invoice_sales"),
        F.col("post_invoice_discount_pct").cast("decimal(6,4)").alias("post_invoice_discount_pct"),
        F.col("net_sales").cast("decimal(38,10)").alias("net_sales"),
    )


def top_markets(
    sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame, post: DataFrame,
    year: int = DEFAULT_FISCAL_YEAR, n: int = 5,
) -> DataFrame:
    """Top ``n`` markets of a fiscal year by net sales in millions (rounded, then scaled)."""
    lines = net_sales_lines(sales, customers, products, prices, pre, post, year, customer_cols=("market",), product_cols=())
    agg = lines.groupBy("market").agg(F.sum("net_sales").alias("_net"))
    agg = agg.select("market", millions_rounded_first("_net").alias("net_sales_mln"))
    return top_n(agg, [F.col("net_sales_mln").desc(), F.col("market").asc()], n)


def top_products(
    sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame, post: DataFrame,
    year: int = DEFAULT_FISCAL_YEAR, n: int = 5,
) -> DataFrame:
    """Top ``n`` product names (variants merged) of a fiscal year by net sales in millions."""
    lines = net_sales_lines(sales, customers, products, prices, pre, post, year, customer_cols=(), product_cols=("product",))
    agg = lines.groupBy("product").agg(F.sum("net_sales").alias("_net"))
    agg = agg.select("product", millions_scaled_first("_net").alias("net_sales_mln"))
    return top_n(agg, [F.col("net_sales_mln").desc(), F.col("product").asc()], n)


def top_customers(
    sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame, post: DataFrame,
    year: int = DEFAULT_FISCAL_YEAR, market: str | None = None, n: int = 5,
) -> DataFrame:
    """Top ``n`` customer names of a fiscal year, optionally in one market, by net millions."""
    cust = customers if market is None else customers.filter(F.col("market") == market)
    lines = net_sales_lines(sales, cust, products, prices, pre, post, year, customer_cols=("customer",), product_cols=())
    agg = lines.groupBy("customer").agg(F.sum("net_sales").alias("_net"))
    agg = agg.select("customer", millions_rounded_first("_net").alias("net_sales_mln"))
    return top_n(agg, [F.col("net_sales_mln").desc(), F.col("customer").asc()], n)


def region_share(
    sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame, post: DataFrame,
    year: int = DEFAULT_FISCAL_YEAR,
) -> DataFrame:
    """Each customer name's net sales in millions and its percentage of its region's total.

    The region total is a window over the aggregated (region, customer) rows only.
    """
    lines = net_sales_lines(
        sales, customers, products, prices, pre, post, year, customer_cols=("region", "customer"), product_cols=()
    )
    agg = lines.groupBy("region", "customer").agg(F.sum("net_sales").alias("_net"))
    agg = agg.select("region", "customer", millions_scaled_first("_net").alias("net_sales_mln"))
    region_total = F.sum("net_sales_mln").over(Window.partitionBy("region"))
    return agg.withColumn(
        "pct_share",
        F.try_divide(F.lit(100.0) * F.col("net_sales_mln").cast("double"), F.nullif(region_total, F.lit(0)).cast("double")),
    )


def top_products_per_division(
    sales: DataFrame, products: DataFrame, year: int = DEFAULT_FISCAL_YEAR, n: int = 3
) -> DataFrame:
    """Per division, the product names with the ``n`` highest quantities sold (dense rank)."""
    s = in_fiscal_year(sales, year).filter(fiscal_year("date") == year)
    agg = (
        s.join(products.select("product_code", "division", "product"), "product_code")
        .groupBy("division", "product")
        .agg(F.sum("sold_quantity").cast("long").alias("total_qty"))
    )
    return top_n_per_group(agg, ["division"], [F.col("total_qty").desc()], n).withColumn(
        "drank", F.col("drank").cast("int")
    )


def top_markets_per_region(
    sales: DataFrame, customers: DataFrame, prices: DataFrame, year: int = DEFAULT_FISCAL_YEAR, n: int = 2
) -> DataFrame:
    """Per region, markets with the ``n`` highest gross sales in millions (dense rank).

    Prices join on product and fiscal year together, so each sale counts once.
    """
    lines = priced_sales(sales, prices, year).join(customers.select("customer_code", "region", "market"), "customer_code")
    agg = lines.groupBy("region", "market").agg(F.sum(gross_total()).alias("_gross"))
    agg = agg.select("region", "market", millions_scaled_first("_gross").alias("gross_sales_mln"))
    return top_n_per_group(agg, ["region"], [F.col("gross_sales_mln").desc()], n).withColumn(
        "drank", F.col("drank").cast("int")
    )


def market_year_grid(
    sales: DataFrame, customers: DataFrame, first_year: int = 2019, last_year: int = 2024
) -> DataFrame:
    """Every market with every fiscal year in range and its quantity sold, 0 where none.

    Years are generated per market with ``sequence``/``explode`` rather than a cross join.
    """
    first, _ = fiscal_year_bounds(first_year)
    _, last = fiscal_year_bounds(last_year)
    totals = (
        sales.filter(F.col("date").between(F.lit(first), F.lit(last)))
        .join(customers.select("customer_code", "market"), "customer_code")
        .groupBy("market", fiscal_year("date").alias("fiscal_year"))
        .agg(F.sum("sold_quantity").alias("_q"))
    )
    grid = customers.select("market").distinct().withColumn(
        "fiscal_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    )
    return grid.join(totals, ["market", "fiscal_year"], "left").select(
        "market", F.col("fiscal_year").cast("int"), F.coalesce("_q", F.lit(0)).cast("long").alias("total_quantity")
    )


def deduction_reconciliation(sales: DataFrame, post: DataFrame) -> DataFrame:
    """Sales grains matched with post-invoice rows both ways, duplicate output rows collapsed.

    Both sides are aggregated before they are shuffled: the grain totals by a map-side
    combined sum (their output is already partitioned on the grain for the join), the
    deductions by a map-side combined de-duplication, so a large group of repeated rows
    reaches any shuffle as one row per task.
    """
    grains = sales.groupBy(*GRAIN).agg(F.sum("sold_quantity").alias("sold_quantity")).withColumn("_in_sales", F.lit(True))
    deductions = (
        post.select(*GRAIN, "discounts_pct", "other_deductions_pct")
        .dropDuplicates()
        .withColumn("_in_ded", F.lit(True))
    )
    joined = grains.join(deductions, GRAIN, "full")
    return joined.select(
        *GRAIN, "sold_quantity", "discounts_pct", "other_deductions_pct",
        F.coalesce("_in_sales", F.lit(False)).alias("in_sales"),
        F.coalesce("_in_ded", F.lit(False)).alias("in_deductions"),
    )


def customer_row_counts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Stored sales rows per customer, 0 for customers without sales.

    Sales are counted per code first (combined map-side), then joined to the customers.
    """
    counts = sales.groupBy("customer_code").agg(F.count(F.lit(1)).alias("_n"))
    return customers.select("customer_code", "customer").join(counts, "customer_code", "left").select(
        "customer_code", "customer", F.coalesce("_n", F.lit(0)).cast("long").alias("n_sales")
    )


def product_search(products: DataFrame, pattern: str = "%Mouse%", negate: bool = False) -> DataFrame:
    """Products whose name matches a LIKE pattern regardless of case, or does not match."""
    m = like_pattern("product", pattern, ignore_case=True)
    cond = F.col("product").isNotNull() & (~m if negate else m)
    return products.filter(cond)


def net_waterfall(
    sales: DataFrame, customers: DataFrame, products: DataFrame, prices: DataFrame, pre: DataFrame, post: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Gross-to-net waterfall per fiscal year and region: gross sales, pre-invoice
    deductions, net invoice sales, post-invoice deductions and net sales, exact, so that
    each step reconciles to the cent; plus net sales as a percentage of gross."""
    lines = net_sales_lines(sales, customers, products, prices, pre, post, year, customer_cols=("region",), product_cols=())
    # Sums are narrowed to 30 digits so differences between them keep their full scale.
    agg = lines.groupBy("fiscal_year", "region").agg(
        F.sum("gross_price_total").cast("decimal(30,2)").alias("gross_sales"),
        F.sum("net_invoice_sales").cast("decimal(30,6)").alias("net_invoice_sales"),
        F.sum("net_sales").cast("decimal(30,10)").alias("net_sales"),
    )
    return agg.select(
        F.col("fiscal_year").cast("int"),
        "region",
        F.col("gross_sales").cast("decimal(38,2)").alias("gross_sales"),
        (F.col("gross_sales") - F.col("net_invoice_sales")).cast("decimal(38,6)").alias("pre_invoice_deductions"),
        F.col("net_invoice_sales").cast("decimal(38,6)").alias("net_invoice_sales"),
        (F.col("net_invoice_sales") - F.col("net_sales")).cast("decimal(38,10)").alias("post_invoice_deductions"),
        F.col("net_sales").cast("decimal(38,10)").alias("net_sales"),
        F.try_divide(F.lit(100.0) * F.col("net_sales").cast("double"), F.nullif("gross_sales", F.lit(0)).cast("double")).alias(
            "net_to_gross_pct"
        ),
    )


def top_discount_customers(
    customers: DataFrame, pre: DataFrame, year: int = DEFAULT_FISCAL_YEAR, market: str = "India", n: int = 5
) -> DataFrame:
    """The ``n`` customer names of a market with the highest average pre-invoice discount
    fraction in a fiscal year (averaged over the name's customer codes; ties by name)."""
    codes = customers.filter(F.col("market") == market).select("customer_code", "customer")
    rates = pre.filter(F.col("fiscal_year") == year).select("customer_code", "pre_invoice_discount_pct")
    per_name = codes.join(rates, "customer_code").groupBy("customer").agg(
        F.avg(F.col("pre_invoice_discount_pct").cast("double")).alias("avg_discount_pct"),
        F.count(F.lit(1)).alias("codes"),
    )
    return top_n(per_name, [F.col("avg_discount_pct").desc(), F.col("customer").asc()], n)


# ---------------------------------------------------------------- jobs on a folder of tables

_NET_TABLES = (
    "sales_monthly", "sales_customers", "sales_products", "gross_prices",
    "pre_invoice_deductions", "post_invoice_deductions",
)


def run_customer_lookup(spark: SparkSession, base: str, pattern: str = "mart", market: str = "india") -> DataFrame:
    return customer_lookup(load(spark, base, "sales_customers"), pattern, market)


def run_product_detail(spark: SparkSession, base: str, customer: int = DEFAULT_CUSTOMER, year: int = DEFAULT_FISCAL_YEAR) -> DataFrame:
    return product_detail(*load_many(spark, base, "sales_monthly", "sales_products", "gross_prices"), customer, year)


def run_yearly_gross(spark: SparkSession, base: str, customer: int = DEFAULT_CUSTOMER) -> DataFrame:
    return yearly_gross(*load_many(spark, base, "sales_monthly", "gross_prices"), customer)


def run_monthly_gross(spark: SparkSession, base: str, customers: Sequence[int] = (DEFAULT_CUSTOMER,)) -> DataFrame:
    return monthly_gross(*load_many(spark, base, "sales_monthly", "gross_prices"), customers)


def run_market_badge(
    spark: SparkSession, base: str, markets: Sequence[str] = ("India",), year: int = DEFAULT_FISCAL_YEAR,
    threshold: int = 5_000_000,
) -> DataFrame:
    return market_badge(*load_many(spark, base, "sales_monthly", "sales_customers"), markets, year, threshold)


def run_fiscal_quarter_rows(
    spark: SparkSession, base: str, customer: int = DEFAULT_CUSTOMER, year: int = DEFAULT_FISCAL_YEAR, quarter: str = "Q4"
) -> DataFrame:
    return fiscal_quarter_rows(load(spark, base, "sales_monthly"), customer, year, quarter)


def run_discount_detail(
    spark: SparkSession, base: str, customer: int = DEFAULT_CUSTOMER, year: int = DEFAULT_FISCAL_YEAR, via: str = "formula"
) -> DataFrame:
    sales, products, prices, pre = load_many(spark, base, "sales_monthly", "sales_products", "gross_prices", "pre_invoice_deductions")
    date_table = None
    if via == "date_table":
        from ledgerlens.plans.loads import date_dimension

        date_table = date_dimension(sales)
    elif via == "stored":
        sales = with_fiscal_year(sales)
    return discount_detail(sales, products, prices, pre, customer, year, via, date_table)


def run_net_invoice(spark: SparkSession, base: str, customer: int | None = None, year: int | None = None) -> DataFrame:
    return net_invoice(
        *load_many(spark, base, "sales_monthly", "sales_customers", "sales_products", "gross_prices", "pre_invoice_deductions"),
        customer, year,
    )


def run_top_markets(spark: SparkSession, base: str, year: int = DEFAULT_FISCAL_YEAR, n: int = 5) -> DataFrame:
    return top_markets(*load_many(spark, base, *_NET_TABLES), year, n)


def run_top_products(spark: SparkSession, base: str, year: int = DEFAULT_FISCAL_YEAR, n: int = 5) -> DataFrame:
    return top_products(*load_many(spark, base, *_NET_TABLES), year, n)


def run_top_customers(
    spark: SparkSession, base: str, year: int = DEFAULT_FISCAL_YEAR, market: str | None = None, n: int = 5
) -> DataFrame:
    return top_customers(*load_many(spark, base, *_NET_TABLES), year, market, n)


def run_net_waterfall(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    return net_waterfall(*load_many(spark, base, *_NET_TABLES), year)


def run_top_discount_customers(
    spark: SparkSession, base: str, year: int = DEFAULT_FISCAL_YEAR, market: str = "India", n: int = 5
) -> DataFrame:
    return top_discount_customers(*load_many(spark, base, "sales_customers", "pre_invoice_deductions"), year, market, n)


def run_region_share(spark: SparkSession, base: str, year: int = DEFAULT_FISCAL_YEAR) -> DataFrame:
    return region_share(*load_many(spark, base, *_NET_TABLES), year)


def run_top_products_per_division(spark: SparkSession, base: str, year: int = DEFAULT_FISCAL_YEAR, n: int = 3) -> DataFrame:
    return top_products_per_division(*load_many(spark, base, "sales_monthly", "sales_products"), year, n)


def run_top_markets_per_region(spark: SparkSession, base: str, year: int = DEFAULT_FISCAL_YEAR, n: int = 2) -> DataFrame:
    return top_markets_per_region(*load_many(spark, base, "sales_monthly", "sales_customers", "gross_prices"), year, n)


def run_market_year_grid(spark: SparkSession, base: str) -> DataFrame:
    return market_year_grid(*load_many(spark, base, "sales_monthly", "sales_customers"))


def run_deduction_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return deduction_reconciliation(*load_many(spark, base, "sales_monthly", "post_invoice_deductions"))


def run_customer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return customer_row_counts(*load_many(spark, base, "sales_customers", "sales_monthly"))


def run_product_search(spark: SparkSession, base: str, pattern: str = "%Mouse%", negate: bool = False) -> DataFrame:
    return product_search(load(spark, base, "sales_products"), pattern, negate)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations of the reports above over views named like the tables, with
# the default parameters. Tests run them in DuckDB and compare with the Spark results.

_FY = "CAST(year(s.date + INTERVAL 4 MONTH) AS INTEGER)"

NET_LINES_SQL = f"""
l AS (
  SELECT s.date, {_FY} AS fiscal_year, s.product_code, s.customer_code, c.market, c.region, c.customer,
         p.product, p.variant, s.sold_quantity, g.gross_price,
         CAST(ROUND(g.gross_price * s.sold_quantity, 2) AS DECIMAL(23,2)) AS gt,
         pre.pre_invoice_discount_pct AS pre_pct, d.discounts_pct, d.other_deductions_pct
  FROM sales_monthly s
  JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = {_FY}
  JOIN sales_customers c ON c.customer_code = s.customer_code
  JOIN sales_products p ON p.product_code = s.product_code
  JOIN pre_invoice_deductions pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = {_FY}
  JOIN post_invoice_deductions d
    ON d.date = s.date AND d.product_code = s.product_code AND d.customer_code = s.customer_code
),
n AS (
  SELECT *, gt * CAST(1 - pre_pct AS DECIMAL(6,4)) * CAST(1 - (discounts_pct + other_deductions_pct) AS DECIMAL(7,4)) AS net
  FROM l
)"""

CUSTOMER_LOOKUP_SQL = """
SELECT DISTINCT * FROM sales_customers
WHERE contains(lower(customer), 'mart') AND strip_accents(lower(market)) = 'india'
"""

PRODUCT_DETAIL_SQL = f"""
SELECT s.date, s.product_code, p.product, p.variant, s.sold_quantity, g.gross_price,
       CAST(ROUND(g.gross_price * s.sold_quantity, 2) AS DECIMAL(38,2)) AS gross_price_total
FROM sales_monthly s
JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = {_FY}
JOIN sales_products p ON p.product_code = s.product_code
WHERE s.customer_code = 90010001 AND {_FY} = 2021
"""

YEARLY_GROSS_SQL = f"""
SELECT g.fiscal_year, CAST(ROUND(SUM(g.gross_price * s.sold_quantity), 2) AS DECIMAL(38,2)) AS gross_sales
FROM sales_monthly s
JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = {_FY}
WHERE s.customer_code = 90010001
GROUP BY g.fiscal_year
"""

MONTHLY_GROSS_SQL = f"""
SELECT s.date, CAST(ROUND(SUM(g.gross_price * s.sold_quantity), 2) AS DECIMAL(38,2)) AS gross_sales
FROM sales_monthly s
JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = {_FY}
WHERE s.customer_code IN (90010001)
GROUP BY s.date
"""

MARKET_BADGE_SQL = f"""
WITH req AS (SELECT 'India' AS market),
tot AS (
  SELECT c.market, SUM(s.sold_quantity) AS q
  FROM sales_monthly s JOIN sales_customers c ON c.customer_code = s.customer_code
  WHERE {_FY} = 2021
  GROUP BY c.market
)
SELECT r.market, CAST(COALESCE(t.q, 0) AS BIGINT) AS total_quantity,
       CASE WHEN COALESCE(t.q, 0) > 5000000 THEN 'Gold' ELSE 'Silver' END AS badge
FROM req r LEFT JOIN tot t ON t.market = r.market
"""

FISCAL_QUARTER_ROWS_SQL = f"""
SELECT s.date, s.product_code, s.customer_code, s.sold_quantity
FROM sales_monthly s
WHERE s.customer_code = 90010001 AND {_FY} = 2021
  AND 'Q' || CAST(quarter(s.date + INTERVAL 4 MONTH) AS VARCHAR) = 'Q4'
"""

DISCOUNT_DETAIL_SQL = f"""
SELECT s.date, s.product_code, p.product, p.variant, s.sold_quantity, g.gross_price,
       CAST(ROUND(g.gross_price * s.sold_quantity, 2) AS DECIMAL(38,2)) AS gross_price_total,
       pre.pre_invoice_discount_pct
FROM sales_monthly s
JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = {_FY}
JOIN sales_products p ON p.product_code = s.product_code
JOIN pre_invoice_deductions pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = {_FY}
WHERE s.customer_code = 90010001 AND {_FY} = 2021
"""

NET_INVOICE_SQL = f"""
SELECT s.date, {_FY} AS fiscal_year, s.customer_code, c.market, s.product_code, p.product, p.variant,
       s.sold_quantity,
       CAST(ROUND(g.gross_price * s.sold_quantity, 2) AS DECIMAL(38,2)) AS gross_price_total,
       pre.pre_invoice_discount_pct,
       CAST(CAST(ROUND(g.gross_price * s.sold_quantity, 2) AS DECIMAL(23,2))
            * CAST(1 - pre.pre_invoice_discount_pct AS DECIMAL(6,4)) AS DECIMAL(38,6)) AS net_invoice_sales
FROM sales_monthly s
JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = {_FY}
JOIN sales_customers c ON c.customer_code = s.customer_code
JOIN sales_products p ON p.product_code = s.product_code
JOIN pre_invoice_deductions pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = {_FY}
"""

NET_SALES_TABLE_SQL = f"""
WITH {NET_LINES_SQL}
SELECT date, fiscal_year, product_code, customer_code, market, region, product, variant, sold_quantity,
       gross_price, CAST(gt AS DECIMAL(38,2)) AS gross_price_total, pre_pct AS pre_invoice_discount_pct,
       CAST(gt * CAST(1 - pre_pct AS DECIMAL(6,4)) AS DECIMAL(38,6)) AS net_invoice_sales,
       CAST(discounts_pct + other_deductions_pct AS DECIMAL(6,4)) AS post_invoice_discount_pct,
       CAST(net AS DECIMAL(38,10)) AS net_sales
FROM n
"""

TOP_MARKETS_SQL = f"""
WITH {NET_LINES_SQL}
SELECT market,
       CAST(CAST(ROUND(SUM(net), 2) AS DECIMAL(30,2)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,8)) AS net_sales_mln
FROM n WHERE fiscal_year = 2021
GROUP BY market
ORDER BY net_sales_mln DESC, market ASC
LIMIT 5
"""

TOP_PRODUCTS_SQL = f"""
WITH {NET_LINES_SQL}
SELECT product,
       CAST(ROUND(CAST(SUM(net) AS DECIMAL(31,10)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DECIMAL(38,2)) AS net_sales_mln
FROM n WHERE fiscal_year = 2021
GROUP BY product
ORDER BY net_sales_mln DESC, product ASC
LIMIT 5
"""

TOP_CUSTOMERS_SQL = f"""
WITH {NET_LINES_SQL}
SELECT customer,
       CAST(CAST(ROUND(SUM(net), 2) AS DECIMAL(30,2)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,8)) AS net_sales_mln
FROM n WHERE fiscal_year = 2021
GROUP BY customer
ORDER BY net_sales_mln DESC, customer ASC
LIMIT 5
"""

REGION_SHARE_SQL = f"""
WITH {NET_LINES_SQL},
a AS (
  SELECT region, customer,
         CAST(ROUND(CAST(SUM(net) AS DECIMAL(31,10)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS DECIMAL(38,2)) AS net_sales_mln
  FROM n WHERE fiscal_year = 2021
  GROUP BY region, customer
),
t AS (SELECT region, SUM(net_sales_mln) AS region_total FROM a GROUP BY region)
SELECT a.region, a.customer, a.net_sales_mln,
       100.0 * CAST(a.net_sales_mln AS DOUBLE) / CAST(NULLIF(t.region_total, 0) AS DOUBLE) AS pct_share
FROM a JOIN t ON t.region = a.region
"""

TOP_PRODUCTS_PER_DIVISION_SQL = f"""
WITH a AS (
  SELECT p.division, p.product, CAST(SUM(s.sold_quantity) AS BIGINT) AS total_qty
  FROM sales_monthly s JOIN sales_products p ON p.product_code = s.product_code
  WHERE {_FY} = 2021
  GROUP BY p.division, p.product
),
r AS (SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY division ORDER BY total_qty DESC NULLS LAST) AS INTEGER) AS drank FROM a)
SELECT division, product, total_qty, drank FROM r WHERE drank <= 3
"""

TOP_MARKETS_PER_REGION_SQL = f"""
WITH a AS (
  SELECT c.region, c.market,
         CAST(ROUND(CAST(SUM(ROUND(g.gross_price * s.sold_quantity, 2)) AS DECIMAL(31,10)) * CAST(0.000001 AS DECIMAL(7,6)), 2)
              AS DECIMAL(38,2)) AS gross_sales_mln
  FROM sales_monthly s
  JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = {_FY}
  JOIN sales_customers c ON c.customer_code = s.customer_code
  WHERE {_FY} = 2021
  GROUP BY c.region, c.market
),
r AS (SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY region ORDER BY gross_sales_mln DESC NULLS LAST) AS INTEGER) AS drank FROM a)
SELECT region, market, gross_sales_mln, drank FROM r WHERE drank <= 2
"""

MARKET_YEAR_GRID_SQL = f"""
WITH m AS (SELECT DISTINCT market FROM sales_customers),
y AS (SELECT CAST(range AS INTEGER) AS fiscal_year FROM range(2019, 2025)),
t AS (
  SELECT c.market, {_FY} AS fiscal_year, SUM(s.sold_quantity) AS q
  FROM sales_monthly s JOIN sales_customers c ON c.customer_code = s.customer_code
  GROUP BY 1, 2
)
SELECT m.market, y.fiscal_year, CAST(COALESCE(t.q, 0) AS BIGINT) AS total_quantity
FROM m CROSS JOIN y LEFT JOIN t ON t.market = m.market AND t.fiscal_year = y.fiscal_year
"""

DEDUCTION_RECONCILIATION_SQL = """
WITH g AS (
  SELECT date, product_code, customer_code, SUM(sold_quantity) AS sold_quantity
  FROM sales_monthly GROUP BY 1, 2, 3
),
d AS (SELECT DISTINCT date, product_code, customer_code, discounts_pct, other_deductions_pct FROM post_invoice_deductions)
SELECT DISTINCT COALESCE(g.date, d.date) AS date, COALESCE(g.product_code, d.product_code) AS product_code,
       COALESCE(g.customer_code, d.customer_code) AS customer_code, CAST(g.sold_quantity AS BIGINT) AS sold_quantity,
       d.discounts_pct, d.other_deductions_pct,
       g.date IS NOT NULL AS in_sales, d.date IS NOT NULL AS in_deductions
FROM g FULL OUTER JOIN d
  ON g.date = d.date AND g.product_code = d.product_code AND g.customer_code = d.customer_code
"""

CUSTOMER_ROW_COUNTS_SQL = """
SELECT c.customer_code, c.customer, CAST(COUNT(s.customer_code) AS BIGINT) AS n_sales
FROM sales_customers c LEFT JOIN sales_monthly s ON s.customer_code = c.customer_code
GROUP BY c.customer_code, c.customer
"""

PRODUCT_SEARCH_SQL = r"""
SELECT * FROM sales_products WHERE product ILIKE '%Mouse%' ESCAPE '\'
"""

NET_WATERFALL_SQL = f"""
WITH {NET_LINES_SQL},
a AS (
  SELECT fiscal_year, region, SUM(gt) AS g, SUM(gt * CAST(1 - pre_pct AS DECIMAL(6,4))) AS ni, SUM(net) AS ns
  FROM n GROUP BY fiscal_year, region
)
SELECT fiscal_year, region, CAST(g AS DECIMAL(38,2)) AS gross_sales,
       CAST(g - ni AS DECIMAL(38,6)) AS pre_invoice_deductions, CAST(ni AS DECIMAL(38,6)) AS net_invoice_sales,
       CAST(ni - ns AS DECIMAL(38,10)) AS post_invoice_deductions, CAST(ns AS DECIMAL(38,10)) AS net_sales,
       100.0 * CAST(ns AS DOUBLE) / CAST(NULLIF(g, 0) AS DOUBLE) AS net_to_gross_pct
FROM a
"""

TOP_DISCOUNT_CUSTOMERS_SQL = """
SELECT c.customer, AVG(CAST(p.pre_invoice_discount_pct AS DOUBLE)) AS avg_discount_pct, COUNT(*) AS codes
FROM sales_customers c JOIN pre_invoice_deductions p ON p.customer_code = c.customer_code
WHERE c.market = 'India' AND p.fiscal_year = 2021
GROUP BY c.customer
ORDER BY avg_discount_pct DESC, c.customer
LIMIT 5
"""
