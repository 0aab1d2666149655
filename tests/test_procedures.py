"""Reports called from SQL return what their DataFrame forms return."""

import pytest

from ledgerlens.plans import procedures, sales
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def sql_session(spark, data_root):
    base = str(data_root / "sf0.01")
    procedures.register_tables(spark, base)
    procedures.register_sql_reports(spark)
    return spark, base


def test_sql_scalar_fiscal_functions(sql_session):
    spark, _ = sql_session
    row = spark.sql("SELECT fiscal_year(DATE'2023-09-01') AS y, fiscal_quarter(DATE'2023-08-31') AS q").first()
    assert (row.y, row.q) == (2024, "Q4")


@pytest.mark.parametrize(
    "sql, run, kwargs",
    [
        ("SELECT * FROM sales_top_markets(2021, 5)", sales.run_top_markets, {"year": 2021, "n": 5}),
        ("SELECT * FROM sales_top_products(2022, 4)", sales.run_top_products, {"year": 2022, "n": 4}),
        ("SELECT * FROM sales_top_customers('India', 2021, 3)", sales.run_top_customers, {"year": 2021, "market": "India", "n": 3}),
        ("SELECT * FROM sales_top_customers(NULL, 2021, 3)", sales.run_top_customers, {"year": 2021, "n": 3}),
        ("SELECT * FROM sales_top_products_per_division(2021, 2)", sales.run_top_products_per_division, {"year": 2021, "n": 2}),
        ("SELECT * FROM sales_monthly_gross(90010001)", sales.run_monthly_gross, {"customers": [90010001]}),
        ("SELECT * FROM sales_monthly_gross_multi('90010001,90010002')", sales.run_monthly_gross, {"customers": [90010001, 90010002]}),
        ("SELECT * FROM sales_market_badge('', 2021, 5000000)", sales.run_market_badge, {"markets": [""], "year": 2021}),
    ],
)
def test_sql_report_equals_dataframe_report(sql_session, sql, run, kwargs):
    spark, base = sql_session
    assert rows_of(spark.sql(sql)) == rows_of(run(spark, base, **kwargs))


def test_call_report_by_name(sql_session):
    spark, base = sql_session
    assert rows_of(procedures.call_report(spark, base, "card_city_breakdown", city="Varanpur")) == rows_of(
        procedures.REPORTS["card_city_breakdown"](spark, base, city="Varanpur")
    )
    with pytest.raises(ValueError):
        procedures.call_report(spark, base, "no_such_report")


def test_stacked_views_end_in_the_net_sales_table(sql_session):
    spark, base = sql_session
    procedures.register_sales_views(spark, base)
    via_views = spark.sql(
        "SELECT market, SUM(net_sales) AS s FROM sales_net WHERE fiscal_year = 2021 GROUP BY market"
    )
    tables = sales.load_many(spark, base, *sales._NET_TABLES)
    direct = sales.net_sales_table(*tables, year=2021).groupBy("market").agg(sales.F.sum("net_sales").alias("s"))
    assert rows_of(via_views) == rows_of(direct)
