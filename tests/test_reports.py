"""Reports against their reference SQL on the shared test tables, plus hand-built edge
cases, invariants and plan shape."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import card, ops, procedures, quality, sales, survey
from ledgerlens.sources.tables import SCHEMAS
from tests.helpers import assert_matches_sql, duck, plan_text, rows_of

CASES = [
    (sales.run_customer_lookup, sales.CUSTOMER_LOOKUP_SQL),
    (sales.run_product_detail, sales.PRODUCT_DETAIL_SQL),
    (sales.run_yearly_gross, sales.YEARLY_GROSS_SQL),
    (sales.run_monthly_gross, sales.MONTHLY_GROSS_SQL),
    (sales.run_market_badge, sales.MARKET_BADGE_SQL),
    (sales.run_fiscal_quarter_rows, sales.FISCAL_QUARTER_ROWS_SQL),
    (sales.run_discount_detail, sales.DISCOUNT_DETAIL_SQL),
    (sales.run_net_invoice, sales.NET_INVOICE_SQL),
    (sales.run_top_markets, sales.TOP_MARKETS_SQL),
    (sales.run_top_products, sales.TOP_PRODUCTS_SQL),
    (sales.run_top_customers, sales.TOP_CUSTOMERS_SQL),
    (sales.run_region_share, sales.REGION_SHARE_SQL),
    (sales.run_top_products_per_division, sales.TOP_PRODUCTS_PER_DIVISION_SQL),
    (sales.run_top_markets_per_region, sales.TOP_MARKETS_PER_REGION_SQL),
    (sales.run_market_year_grid, sales.MARKET_YEAR_GRID_SQL),
    (sales.run_deduction_reconciliation, sales.DEDUCTION_RECONCILIATION_SQL),
    (sales.run_customer_row_counts, sales.CUSTOMER_ROW_COUNTS_SQL),
    (sales.run_product_search, sales.PRODUCT_SEARCH_SQL),
    (sales.run_net_waterfall, sales.NET_WATERFALL_SQL),
    (sales.run_top_discount_customers, sales.TOP_DISCOUNT_CUSTOMERS_SQL),
    (card.run_top_city_share, card.TOP_CITY_SHARE_SQL),
    (card.run_peak_month, card.PEAK_MONTH_SQL),
    (card.run_threshold_crossing, card.THRESHOLD_CROSSING_SQL),
    (card.run_lowest_type_share, card.LOWEST_TYPE_SHARE_SQL),
    (card.run_expense_extremes, card.EXPENSE_EXTREMES_SQL),
    (card.run_city_breakdown, card.CITY_BREAKDOWN_SQL),
    (card.run_gender_share, card.GENDER_SHARE_SQL),
    (card.run_mom_growth, card.MOM_GROWTH_SQL),
    (card.run_weekend_ratio, card.WEEKEND_RATIO_SQL),
    (card.run_days_to_nth, card.DAYS_TO_NTH_SQL),
    (card.run_spend_extremes, card.SPEND_EXTREMES_SQL),
    (card.run_spend_page, card.SPEND_PAGE_SQL),
    (card.run_city_card_type_matrix, card.CITY_CARD_TYPE_MATRIX_SQL),
    (survey.run_anomaly_counts, survey.ANOMALY_COUNTS_SQL),
    (survey.run_impossible_rows, survey.IMPOSSIBLE_ROWS_SQL),
    (survey.run_demographic_share, survey.DEMOGRAPHIC_SHARE_SQL),
    (survey.run_segment_channels, survey.SEGMENT_CHANNELS_SQL),
    (survey.run_taste_by_age, survey.TASTE_BY_AGE_SQL),
    (survey.run_answer_share, survey.ANSWER_SHARE_SQL),
    (survey.run_channel_effectiveness, survey.CHANNEL_EFFECTIVENESS_SQL),
    (survey.run_brand_rating, survey.BRAND_RATING_SQL),
    (survey.run_city_awareness, survey.CITY_AWARENESS_SQL),
    (survey.run_purchase_factors, survey.PURCHASE_FACTORS_SQL),
    (survey.run_reason_by_brand, survey.REASON_BY_BRAND_SQL),
    (survey.run_cardinality_profile, survey.CARDINALITY_PROFILE_SQL),
    (ops.run_review_rate, ops.REVIEW_RATE_SQL),
    (ops.run_rolling_throughput, ops.ROLLING_THROUGHPUT_SQL),
    (ops.run_language_share, ops.LANGUAGE_SHARE_SQL),
    (ops.run_duplicate_keys, ops.DUPLICATE_KEYS_SQL),
    (ops.run_duplicate_rows, ops.DUPLICATE_ROWS_SQL),
    (ops.run_weekly_active_users, ops.WEEKLY_ACTIVE_USERS_SQL),
    (ops.run_user_growth, ops.USER_GROWTH_SQL),
    (ops.run_cohort_retention, ops.COHORT_RETENTION_SQL),
    (ops.run_device_engagement, ops.DEVICE_ENGAGEMENT_SQL),
    (quality.run_duplicate_grains, quality.DUPLICATE_GRAINS_SQL),
    (quality.run_sales_orphan_codes, quality.SALES_ORPHAN_CODES_SQL),
    (quality.run_review_rule_violations, quality.REVIEW_RULE_VIOLATIONS_SQL),
    (quality.run_review_surrogate_ids, quality.REVIEW_SURROGATE_IDS_SQL),
    (procedures.run_report_call_entry, procedures.REPORT_CALL_ENTRY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[f"{r.__module__.split('.')[-1]}.{r.__name__}" for r, _ in CASES])
def test_report_matches_reference_sql(spark, data_root, run, sql, scale):
    base = data_root / scale
    if not base.is_dir():
        pytest.skip(f"no {scale} tables")
    df = run(spark, str(base))
    assert_matches_sql(df, duck(base), sql)


def test_headline_reports_are_not_empty(spark, data_root):
    base = str(data_root / "sf0.01")
    for run in (sales.run_top_markets, sales.run_region_share, card.run_threshold_crossing, survey.run_answer_share):
        assert run(spark, base).count() > 0


# ---------------------------------------------------------------- hand-built sales chain


def _sales_frames(spark):
    # Made-up rows for the test: one sale of 10 units at 20, a 10% pre-invoice and a
    # 15% + 5% post-invoice deduction, plus a product priced in two fiscal years.
    sales_rows = spark.createDataFrame(
        [(dt.date(2021, 1, 1), "P1", 1, 10), (dt.date(2021, 2, 1), "P2", 1, None)],
        "date date, product_code string, customer_code bigint, sold_quantity bigint",
    )
    customers = spark.createDataFrame(
        [(1, "Acme", "E-Commerce", "Retailer", "India", None, "APAC")],
        "customer_code bigint, customer string, platform string, channel string, market string, sub_zone string, region string",
    )
    products = spark.createDataFrame(
        [("P1", "D", "S", "C", "Mouse X", "v1"), ("P2", "D", "S", "C", "Mouse Y", None)],
        "product_code string, division string, segment string, category string, product string, variant string",
    )
    prices = spark.createDataFrame(
        [("P1", 2021, Decimal("20.0000")), ("P1", 2022, Decimal("25.0000")), ("P2", 2021, Decimal("3.0000"))],
        "product_code string, fiscal_year int, gross_price decimal(15,4)",
    )
    pre = spark.createDataFrame([(1, 2021, Decimal("0.1000"))], "customer_code bigint, fiscal_year int, pre_invoice_discount_pct decimal(5,4)")
    post = spark.createDataFrame(
        [(dt.date(2021, 1, 1), "P1", 1, Decimal("0.1500"), Decimal("0.0500"))],
        "date date, product_code string, customer_code bigint, discounts_pct decimal(5,4), other_deductions_pct decimal(5,4)",
    )
    return sales_rows, customers, products, prices, pre, post


def test_waterfall_gross_net_invoice_net(spark):
    s, c, p, g, pre, post = _sales_frames(spark)
    line = sales.net_sales_table(s, c, p, g, pre, post).first()
    assert (line.gross_price_total, line.net_invoice_sales, line.net_sales) == (
        Decimal("200.00"), Decimal("180.000000"), Decimal("144.0000000000")
    )


def test_price_of_two_years_counts_sale_once(spark):
    s, c, _, g, _, _ = _sales_frames(spark)
    got = sales.top_markets_per_region(s, c, g, 2021, 2).first()
    assert got.gross_sales_mln == Decimal("0.00") and got.drank == 1
    assert sales.priced_sales(s, g).filter(F.col("product_code") == "P1").count() == 1


def test_market_badge_threshold_edges(spark):
    _, c, _, _, _, _ = _sales_frames(spark)
    cust = c.unionByName(spark.createDataFrame([(2, "B", "x", "x", "Chile", None, "LATAM")], c.schema))
    s = spark.createDataFrame(
        [(dt.date(2021, 1, 1), "P1", 1, 5_000_000), (dt.date(2021, 1, 1), "P1", 2, 5_000_001)],
        "date date, product_code string, customer_code bigint, sold_quantity bigint",
    )
    got = {r.market: (r.total_quantity, r.badge) for r in sales.market_badge(s, cust, ["", "Chile", "Peru"], 2021).collect()}
    assert got == {"India": (5_000_000, "Silver"), "Chile": (5_000_001, "Gold"), "Peru": (0, "Silver")}


def test_monthly_gross_list_equals_sum_of_members(spark, data_root):
    base = str(data_root / "sf0.01")
    codes = [r.customer_code for r in sales.run_customer_row_counts(spark, base).orderBy("customer_code").limit(3).collect()]
    both = {r.date: r.gross_sales for r in sales.run_monthly_gross(spark, base, codes).collect()}
    s, g = sales.load_many(spark, base, "sales_monthly", "gross_prices")
    per = sales.priced_sales(s.filter(F.col("customer_code").isin(codes)), g).groupBy("date").agg(
        F.sum(F.col("gross_price") * F.col("sold_quantity")).alias("raw")
    )
    for r in per.collect():
        assert both[r.date] == (None if r.raw is None else r.raw.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_three_fiscal_year_routes_agree(spark, data_root):
    base = str(data_root / "sf0.01")
    results = [rows_of(sales.run_discount_detail(spark, base, via=v)) for v in ("formula", "date_table", "stored")]
    assert results[0] == results[1] == results[2] and results[0]


def test_region_share_sums_to_hundred(spark, data_root):
    df = sales.run_region_share(spark, str(data_root / "sf0.01"))
    for r in df.groupBy("region").agg(F.sum("pct_share").alias("s")).collect():
        assert abs(r.s - 100.0) < 1e-6


def test_waterfall_steps_reconcile(spark, data_root):
    for r in sales.run_net_waterfall(spark, str(data_root / "sf0.01")).collect():
        assert r.gross_sales - r.pre_invoice_deductions == r.net_invoice_sales
        assert r.net_invoice_sales - r.post_invoice_deductions == r.net_sales
        assert r.net_sales <= r.gross_sales


def test_net_never_exceeds_gross(spark, data_root):
    base = str(data_root / "sf0.01")
    tables = sales.load_many(spark, base, *sales._NET_TABLES)
    t = sales.net_sales_table(*tables)
    assert t.filter(F.col("net_sales") > F.col("gross_price_total")).count() == 0


def test_results_do_not_depend_on_partition_count(spark, data_root):
    base = str(data_root / "sf0.01")
    before = sorted(map(tuple, sales.run_top_markets(spark, base, n=50).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, sales.run_top_markets(spark, base, n=50).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


# ---------------------------------------------------------------- card, survey, ops edges


def test_threshold_filters_apply_after_crossing(spark):
    rows = [(1, "Ar", dt.date(2024, 1, 1), "Gold", "Food", "F", Decimal("60.00")),
            (2, "Ar", dt.date(2024, 1, 2), "Gold", "Fuel", "M", Decimal("30.00")),
            (3, "Ar", dt.date(2024, 1, 2), "Gold", "Food", "F", Decimal("20.00"))]
    df = spark.createDataFrame(rows, "txn_id bigint, city string, txn_date date, card_type string, exp_type string, gender string, amount decimal(12,2)")
    assert sorted(r.txn_id for r in card.threshold_crossing(df, 100).collect()) == [2, 3]
    assert [r.txn_id for r in card.threshold_crossing(df, 100, exp_type="Food").collect()] == [3]
    assert card.threshold_crossing(df, 1000).count() == 0


def test_spend_extremes_count_copies_once(spark):
    rows = [(i, "c", dt.date(2024, 1, 1), "Gold", "Food", "F", Decimal(i)) for i in range(1, 8)]
    rows += [rows[0], rows[0], (99, "c", dt.date(2024, 1, 1), "Gold", "Food", "F", None)]
    df = spark.createDataFrame(rows, "txn_id bigint, city string, txn_date date, card_type string, exp_type string, gender string, amount decimal(12,2)")
    assert sorted(r.txn_id for r in card.spend_extremes(df, 3).collect()) == [1, 2, 3, 5, 6, 7]
    assert sorted(r.txn_id for r in card.spend_extremes(df, 5).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted(r.txn_id for r in card.spend_extremes(df, 20).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert card.spend_extremes(df.limit(0), 3).count() == 0


def test_respondent_with_impossible_response_is_removed_entirely(spark):
    # Made-up survey answers for the test.
    cols = ["response_id", "respondent_id", *survey.SURVEY_ANSWER_COLUMNS]
    base = {c: None for c in cols}

    def resp(rid, who, heard, tried, brand):
        r = dict(base, response_id=rid, respondent_id=who, heard_before=heard, tried_before=tried, current_brands=brand)
        return tuple(r[c] for c in cols)

    schema = SCHEMAS["survey_responses"]
    df = spark.createDataFrame(
        [resp(1, 10, "Yes", "Yes", "Zyphor"), resp(2, 10, "No", "No", "Zyphor"), resp(3, 11, "No", "Yes", "Kryx")], schema
    )
    assert [r.response_id for r in survey.cleaned(df).collect()] == [3]
    assert survey.cleaned(survey.cleaned(df)).count() == 1
    counts = survey.anomaly_counts(df).first()
    assert (counts.tried_not_heard, counts.prefers_not_heard, counts.prefers_not_tried) == (1, 1, 1)


def test_cohort_retention_across_year_end(spark):
    def ts(text):
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)

    rows = [
        (1, ts("2023-12-27 10:00:00"), "signup_flow", "complete_signup"),
        (1, ts("2024-01-02 10:00:00"), "engagement", "login"),
        (2, ts("2023-12-28 10:00:00"), "signup_flow", "complete_signup"),
    ]
    events = spark.createDataFrame(rows, "user_id bigint, occurred_at timestamp, event_type string, event_name string")
    got = {r.user_id: (r.weeks_joined, r.retained) for r in ops.cohort_retention(events, 2023, 52, 1).collect()}
    assert got == {1: (1, 1), 2: (1, 0)}


def test_email_rates_without_sent_are_null(spark):
    log = spark.createDataFrame([("email_open",), ("email_clickthrough",)], "action string")
    r = ops.email_rates(log).first()
    assert (r.sent, r.opens, r.clicks, r.open_rate, r.click_rate) == (0, 1, 1, None, None)


def test_approximate_counts_within_five_percent(spark, data_root):
    base = str(data_root / "sf0.1")
    exact = {(r.year, r.week): r.active_users for r in ops.run_weekly_active_users(spark, base).collect()}
    approx = {(r.year, r.week): r.active_users_est for r in ops.run_weekly_active_users_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    ex = {r.column_name: r.distinct_count for r in survey.run_cardinality_profile(spark, base).collect()}
    ap = {r.column_name: r.distinct_est for r in survey.run_cardinality_profile_approx(spark, base).collect()}
    assert all(abs(ap[k] - v) <= 0.05 * v for k, v in ex.items())


def test_not_in_with_null_returns_nothing_in_sql(spark):
    spark.createDataFrame([(1,), (2,)], "k int").createOrReplaceTempView("t_outer")
    spark.createDataFrame([(1,), (None,)], "k int").createOrReplaceTempView("t_inner")
    assert spark.sql("SELECT * FROM t_outer WHERE k NOT IN (SELECT k FROM t_inner)").count() == 0


# ---------------------------------------------------------------- plan shape


def test_plans_have_no_python_udf_or_cartesian_product(spark, data_root):
    base = str(data_root / "sf0.01")
    for run, _ in CASES:
        text = plan_text(run(spark, base))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text


def test_fiscal_year_filter_reaches_parquet_scan(spark, data_root):
    df = sales.run_top_markets(spark, str(data_root / "sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-09-01), LessThanOrEqual(date,2021-08-31)" in text


def test_event_reports_do_not_depend_on_session_time_zone(spark, data_root):
    base = str(data_root / "sf0.01")
    reports = (ops.run_weekly_active_users, ops.run_device_engagement, ops.run_cohort_retention, ops.run_user_growth)
    results = []
    for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            results.append([sorted(map(str, run(spark, base).collect())) for run in reports])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]


def test_channel_effectiveness_of_another_brand(spark):
    # Made-up answers; the second respondent prefers the surveyed brand without having heard of it.
    columns = [f.name for f in SCHEMAS["survey_responses"].fields]
    base = {"heard_before": "Yes", "tried_before": "No", "brand_perception": "Positive", "marketing_channels": "Online"}
    rows = [
        base | {"response_id": 1, "respondent_id": 1, "current_brands": "Kryx"},
        base | {"response_id": 2, "respondent_id": 2, "current_brands": "Zyphor", "heard_before": "No"},
        base | {"response_id": 3, "respondent_id": 3, "current_brands": "Voltara"},
    ]
    answers = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS["survey_responses"])
    row = survey.channel_effectiveness(answers, "Kryx").first()
    assert (row.aware_positive, row.prefers) == (2, 1)


def test_city_matrix_sums_to_its_total_with_a_new_card_type(spark):
    rows = [(1, "A", None, "Gold", "Food", "F", 10), (2, "A", None, "Bronze", "Food", "F", 5), (3, "A", None, None, "Food", "F", 1)]
    columns = "txn_id long, city string, txn_date date, card_type string, exp_type string, gender string, amount int"
    row = card.city_card_type_matrix(spark.createDataFrame(rows, columns)).first()
    assert (row.gold, row.other, row.total) == (10, 6, 16)
