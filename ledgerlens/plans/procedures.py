"""Named reports callable from SQL or from a job submission.

* From SQL: ``register_sql_reports(spark)`` defines SQL functions over views named like
  the tables (``register_tables``): the scalar ``fiscal_year(date)`` and
  ``fiscal_quarter(date)``, and table functions such as
  ``SELECT * FROM sales_top_markets(2021, 5)``. A SQL table function cannot take a
  ``LIMIT`` argument, so top-N functions filter on a row number instead.
* From a job: ``call_report(spark, base, name, **params)`` runs any report of
  ``REPORTS`` by name; ``python -m ledgerlens`` wraps it for spark-submit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import (
    card,
    delivery_drift,
    film,
    loads,
    ops,
    quality,
    restatements,
    sales,
    sales_totals,
    sales_views,
    social,
    survey,
    user_weeks,
)
from ledgerlens.sources.tables import load, load_many
from ledgerlens.streaming import run_email_returns, run_product_events_ingest, run_weekly_engagement

SALES_TABLES = (
    "sales_monthly", "sales_customers", "sales_products", "gross_prices",
    "pre_invoice_deductions", "post_invoice_deductions",
)


def _over(report: Callable[..., DataFrame], *tables: str) -> Callable[..., DataFrame]:
    """A report that takes DataFrames, as one over the tables of a folder."""

    def run(spark: SparkSession, base: str, **params) -> DataFrame:
        return report(*load_many(spark, base, *tables), **params)

    return run


REPORTS: dict[str, Callable[..., DataFrame]] = {
    "sales_customer_lookup": sales.run_customer_lookup,
    "sales_product_detail": sales.run_product_detail,
    "sales_yearly_gross": sales.run_yearly_gross,
    "sales_monthly_gross": sales.run_monthly_gross,
    "sales_market_badge": sales.run_market_badge,
    "sales_fiscal_quarter_rows": sales.run_fiscal_quarter_rows,
    "sales_discount_detail": sales.run_discount_detail,
    "sales_net_invoice": sales.run_net_invoice,
    "sales_top_markets": sales.run_top_markets,
    "sales_top_products": sales.run_top_products,
    "sales_top_customers": sales.run_top_customers,
    "sales_region_share": sales.run_region_share,
    "sales_top_products_per_division": sales.run_top_products_per_division,
    "sales_top_markets_per_region": sales.run_top_markets_per_region,
    "sales_market_year_grid": sales.run_market_year_grid,
    "sales_deduction_reconciliation": sales.run_deduction_reconciliation,
    "sales_customer_row_counts": sales.run_customer_row_counts,
    "sales_product_search": sales.run_product_search,
    "sales_net_waterfall": sales.run_net_waterfall,
    "sales_top_discount_customers": sales.run_top_discount_customers,
    "sales_restatements": restatements.run_sales_restatements,
    "sales_total_levels": sales_totals.run_total_levels,
    "sales_missing_prices": sales_totals.run_missing_prices,
    "sales_fact_load": loads.run_sales_fact_load,
    "sales_net_sales_build": loads.run_net_sales_build,
    "sales_date_dimension": loads.run_date_dimension,
    "card_top_city_share": card.run_top_city_share,
    "card_peak_month": card.run_peak_month,
    "card_threshold_crossing": card.run_threshold_crossing,
    "card_lowest_type_share": card.run_lowest_type_share,
    "card_expense_extremes": card.run_expense_extremes,
    "card_city_breakdown": card.run_city_breakdown,
    "card_gender_share": card.run_gender_share,
    "card_mom_growth": card.run_mom_growth,
    "card_weekend_ratio": card.run_weekend_ratio,
    "card_days_to_nth": card.run_days_to_nth,
    "card_spend_extremes": card.run_spend_extremes,
    "card_spend_page": card.run_spend_page,
    "card_city_card_type_matrix": card.run_city_card_type_matrix,
    "card_spend_load": loads.run_card_spend_load,
    "survey_anomaly_counts": survey.run_anomaly_counts,
    "survey_impossible_rows": survey.run_impossible_rows,
    "survey_demographic_share": survey.run_demographic_share,
    "survey_segment_channels": survey.run_segment_channels,
    "survey_taste_by_age": survey.run_taste_by_age,
    "survey_answer_share": survey.run_answer_share,
    "survey_channel_effectiveness": survey.run_channel_effectiveness,
    "survey_brand_rating": survey.run_brand_rating,
    "survey_city_awareness": survey.run_city_awareness,
    "survey_purchase_factors": survey.run_purchase_factors,
    "survey_reason_by_brand": survey.run_reason_by_brand,
    "survey_cardinality_profile": survey.run_cardinality_profile,
    "survey_cardinality_profile_approx": survey.run_cardinality_profile_approx,
    "survey_clean_load": loads.run_survey_clean_load,
    "ops_review_rate": ops.run_review_rate,
    "ops_rolling_throughput": ops.run_rolling_throughput,
    "ops_language_share": ops.run_language_share,
    "ops_duplicate_keys": ops.run_duplicate_keys,
    "ops_duplicate_rows": ops.run_duplicate_rows,
    "ops_weekly_active_users": ops.run_weekly_active_users,
    "ops_weekly_active_users_approx": ops.run_weekly_active_users_approx,
    "ops_user_growth": ops.run_user_growth,
    "ops_cohort_retention": ops.run_cohort_retention,
    "ops_device_engagement": ops.run_device_engagement,
    "ops_rolling_active_users": user_weeks.run_rolling_active_users,
    "ops_retention_matrix": user_weeks.run_retention_matrix,
    "job_reviews_load": loads.run_job_reviews_load,
    "product_events_ingest": run_product_events_ingest,
    "weekly_engagement_stream": run_weekly_engagement,
    "email_return_visits": run_email_returns,
    "dq_duplicate_grains": quality.run_duplicate_grains,
    "dq_orphan_keys": quality.run_sales_orphan_codes,
    "dq_column_rules": quality.run_review_rule_violations,
    "dq_delivery_drift": delivery_drift.run_delivery_drift,
    "review_surrogate_ids": quality.run_review_surrogate_ids,
    "append_with_defaults": loads.run_append_reviews,
    "sales_code_repair": loads.run_repair_sales_codes,
    "sales_views_publish": sales_views.run_publish_sales_views,
    "signup_funnel": ops.run_signup_funnel,
    "email_send_outcomes": ops.run_email_outcomes,
    "ops_email_rates": _over(ops.email_rates, "email_events"),
    "social_oldest_users": _over(social.oldest_users, "users"),
    "social_never_posted": _over(social.never_posted, "users", "photos"),
    "social_most_liked": _over(social.most_liked, "users", "photos", "likes"),
    "social_top_tags": _over(social.top_tags, "photo_tags"),
    "social_signup_weekday": _over(social.signup_weekday, "users"),
    "social_posts_per_user": _over(social.posts_per_user, "users", "photos"),
    "social_bots": _over(social.bots, "users", "photos", "likes"),
    "social_user_activity": _over(social.user_activity, "users", "photos", "likes", "comments"),
    "social_follow_suggestions": _over(social.follow_suggestions, "users", "follows"),
    "social_follow_reach": _over(social.follow_reach, "users", "follows"),
    "film_catalogue_build": loads.run_build_film_catalogue,
    "film_currency_convert": _over(film.currency_convert, "financials"),
    "film_unit_normalise": _over(film.unit_normalise, "financials"),
    "film_profit_percent": _over(film.profit_percent, "financials"),
    "film_profit_ranking": _over(film.profit_ranking, "movies", "financials"),
    "film_language_counts": _over(film.language_counts, "movies", "languages"),
    "film_revenue_by_language": _over(film.revenue_by_language, "movies", "languages", "financials"),
    "film_cast_list": _over(film.cast_list, "movies", "actors", "movie_actor"),
    "film_filmography": _over(film.filmography, "movies", "actors", "movie_actor"),
    "film_actor_age_band": _over(film.actor_age_band, "actors"),
    "film_profitable_low_rated": _over(film.profitable_low_rated, "movies", "financials"),
    "film_recent_high_profit": _over(film.recent_high_profit, "movies", "financials"),
    "film_year_pattern": _over(film.year_pattern, "movies"),
    "film_missing_values": _over(film.missing_values, "movies"),
    "film_rating_extremes": _over(film.rating_extremes, "movies"),
    "film_rating_vs_mean": _over(film.rating_vs_mean, "movies"),
    "film_rating_equals_any": _over(film.rating_equals_any, "movies"),
    "film_rating_above_any": _over(film.rating_above_any, "movies"),
    "film_with_financials": _over(film.with_financials, "movies", "financials"),
    "film_financials_full_match": _over(film.financials_full_match, "movies", "financials"),
    "film_actor_counts": _over(film.actor_counts, "movies", "actors", "movie_actor"),
}


def call_report(spark: SparkSession, base: str, name: str, **params) -> DataFrame:
    """Run the report ``name`` over the tables in ``base`` with keyword parameters."""
    try:
        report = REPORTS[name]
    except KeyError:
        raise ValueError(f"unknown report {name!r}; known: {', '.join(sorted(REPORTS))}") from None
    return report(spark, base, **params)


def register_tables(spark: SparkSession, base: str, names: Iterable[str] = SALES_TABLES) -> None:
    """Expose tables of ``base`` as temporary views under their own names."""
    for name in names:
        load(spark, base, name).createOrReplaceTempView(name)


def register_sales_views(spark: SparkSession, base: str) -> None:
    """Register the gross-to-net chain as stacked temporary views, each defined on the
    previous one: ``sales_gross`` (priced lines with customer and product),
    ``sales_pre_invoice`` (plus the customer's pre-invoice fraction and net invoice sales),
    ``sales_post_invoice`` (plus matching post-invoice deductions) and ``sales_net``."""
    s, c, p, g, pre, post = (load(spark, base, n) for n in SALES_TABLES)
    gross = (
        sales.priced_sales(s, g)
        .join(c.select("customer_code", "customer", "market", "region"), "customer_code")
        .join(p.select("product_code", "product", "variant"), "product_code")
        .withColumn("gross_price_total", sales.gross_total().cast("decimal(23,2)"))
    )
    gross.createOrReplaceTempView("sales_gross")
    pre_invoice = (
        spark.table("sales_gross")
        .join(pre.select("customer_code", "fiscal_year", "pre_invoice_discount_pct"), ["customer_code", "fiscal_year"])
        .withColumn("net_invoice_sales", F.col("gross_price_total") * (F.lit(Decimal("1")) - F.col("pre_invoice_discount_pct")))
    )
    pre_invoice.createOrReplaceTempView("sales_pre_invoice")
    post_invoice = (
        spark.table("sales_pre_invoice")
        .join(post.select(*sales.GRAIN, "discounts_pct", "other_deductions_pct"), sales.GRAIN)
        .withColumn("post_invoice_discount_pct", F.col("discounts_pct") + F.col("other_deductions_pct"))
    )
    post_invoice.createOrReplaceTempView("sales_post_invoice")
    net = spark.table("sales_post_invoice").withColumn(
        "net_sales", F.col("net_invoice_sales") * (F.lit(Decimal("1")) - F.col("post_invoice_discount_pct"))
    )
    net.createOrReplaceTempView("sales_net")


_NET_LINES = """
  SELECT c.market, c.customer, p.product,
         CAST(ROUND(g.gross_price * s.sold_quantity, 2) AS DECIMAL(23,2))
           * (1BD - pre.pre_invoice_discount_pct)
           * (1BD - (d.discounts_pct + d.other_deductions_pct)) AS net
  FROM sales_monthly s
  JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = fy
  JOIN sales_customers c ON c.customer_code = s.customer_code
  JOIN sales_products p ON p.product_code = s.product_code
  JOIN pre_invoice_deductions pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = fy
  JOIN post_invoice_deductions d
    ON d.date = s.date AND d.product_code = s.product_code AND d.customer_code = s.customer_code
  WHERE s.date BETWEEN make_date(fy - 1, 9, 1) AND make_date(fy, 8, 31)
    AND d.date BETWEEN make_date(fy - 1, 9, 1) AND make_date(fy, 8, 31)"""

SQL_REPORTS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION fiscal_year(d DATE) RETURNS INT
       RETURN CAST(year(add_months(d, 4)) AS INT)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION fiscal_quarter(d DATE) RETURNS STRING
       RETURN concat('Q', CAST(quarter(add_months(d, 4)) AS STRING))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION sales_monthly_gross(customer BIGINT)
       RETURNS TABLE (date DATE, gross_sales DECIMAL(38,2))
       RETURN SELECT s.date, CAST(ROUND(SUM(g.gross_price * s.sold_quantity), 2) AS DECIMAL(38,2)) AS gross_sales
              FROM sales_monthly s
              JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = fiscal_year(s.date)
              WHERE s.customer_code = customer
              GROUP BY s.date""",
    """CREATE OR REPLACE TEMPORARY FUNCTION sales_monthly_gross_multi(customers STRING)
       RETURNS TABLE (date DATE, gross_sales DECIMAL(38,2))
       RETURN SELECT s.date, CAST(ROUND(SUM(g.gross_price * s.sold_quantity), 2) AS DECIMAL(38,2)) AS gross_sales
              FROM sales_monthly s
              JOIN gross_prices g ON g.product_code = s.product_code AND g.fiscal_year = fiscal_year(s.date)
              WHERE find_in_set(CAST(s.customer_code AS STRING), customers) > 0
              GROUP BY s.date""",
    """CREATE OR REPLACE TEMPORARY FUNCTION sales_market_badge(mkt STRING, fy INT, threshold BIGINT)
       RETURNS TABLE (market STRING, total_quantity BIGINT, badge STRING)
       RETURN SELECT m.market, CAST(COALESCE(SUM(s.sold_quantity), 0) AS BIGINT) AS total_quantity,
                     CASE WHEN COALESCE(SUM(s.sold_quantity), 0) > threshold THEN 'Gold' ELSE 'Silver' END AS badge
              FROM (SELECT CASE WHEN mkt = '' THEN 'India' ELSE mkt END AS market) m
              LEFT JOIN sales_customers c ON c.market = m.market
              LEFT JOIN sales_monthly s ON s.customer_code = c.customer_code
                   AND s.date BETWEEN make_date(fy - 1, 9, 1) AND make_date(fy, 8, 31)
              GROUP BY m.market""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION sales_top_markets(fy INT, n INT)
       RETURNS TABLE (market STRING, net_sales_mln DECIMAL(38,8))
       RETURN WITH l AS ({_NET_LINES}),
              a AS (SELECT market,
                           CAST(CAST(ROUND(SUM(net), 2) AS DECIMAL(30,2)) * 0.000001BD AS DECIMAL(38,8)) AS net_sales_mln
                    FROM l GROUP BY market)
              SELECT market, net_sales_mln FROM (
                SELECT *, row_number() OVER (ORDER BY net_sales_mln DESC, market) AS rn FROM a) WHERE rn <= n""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION sales_top_products(fy INT, n INT)
       RETURNS TABLE (product STRING, net_sales_mln DECIMAL(38,2))
       RETURN WITH l AS ({_NET_LINES}),
              a AS (SELECT product,
                           CAST(ROUND(CAST(SUM(net) AS DECIMAL(31,10)) * 0.000001BD, 2) AS DECIMAL(38,2)) AS net_sales_mln
                    FROM l GROUP BY product)
              SELECT product, net_sales_mln FROM (
                SELECT *, row_number() OVER (ORDER BY net_sales_mln DESC, product) AS rn FROM a) WHERE rn <= n""",
    f"""CREATE OR REPLACE TEMPORARY FUNCTION sales_top_customers(mkt STRING, fy INT, n INT)
       RETURNS TABLE (customer STRING, net_sales_mln DECIMAL(38,8))
       RETURN WITH l AS ({_NET_LINES}),
              a AS (SELECT customer,
                           CAST(CAST(ROUND(SUM(net), 2) AS DECIMAL(30,2)) * 0.000001BD AS DECIMAL(38,8)) AS net_sales_mln
                    FROM l WHERE mkt IS NULL OR market = mkt GROUP BY customer)
              SELECT customer, net_sales_mln FROM (
                SELECT *, row_number() OVER (ORDER BY net_sales_mln DESC, customer) AS rn FROM a) WHERE rn <= n""",
    """CREATE OR REPLACE TEMPORARY FUNCTION sales_top_products_per_division(fy INT, n INT)
       RETURNS TABLE (division STRING, product STRING, total_qty BIGINT, drank INT)
       RETURN SELECT division, product, total_qty, drank FROM (
                SELECT *, CAST(dense_rank() OVER (PARTITION BY division ORDER BY total_qty DESC) AS INT) AS drank
                FROM (SELECT p.division, p.product, CAST(SUM(s.sold_quantity) AS BIGINT) AS total_qty
                      FROM sales_monthly s JOIN sales_products p ON p.product_code = s.product_code
                      WHERE s.date BETWEEN make_date(fy - 1, 9, 1) AND make_date(fy, 8, 31)
                      GROUP BY p.division, p.product))
              WHERE drank <= n""",
]


def register_sql_reports(spark: SparkSession) -> None:
    """Define the SQL functions of the sales reports in this session."""
    for statement in SQL_REPORTS:
        spark.sql(statement)


def run_report_call_entry(spark: SparkSession, base: str, year: int = 2021, n: int = 5) -> DataFrame:
    """Call the top-markets report from SQL with arguments, as a stored procedure is called."""
    register_tables(spark, base)
    register_sql_reports(spark)
    return spark.sql("SELECT * FROM sales_top_markets(:year, :n)", args={"year": year, "n": n})


# Reference SQL (DuckDB): the same result as the top-markets report.
REPORT_CALL_ENTRY_SQL = sales.TOP_MARKETS_SQL
