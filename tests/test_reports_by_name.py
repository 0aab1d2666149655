"""Reports and jobs on folders of tables that the tests write, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import film, loads, ops, sales_totals, sales_views, social, user_weeks
from ledgerlens.plans.procedures import call_report
from ledgerlens.sources.tables import SCHEMAS, load
from tests.helpers import assert_matches_sql, duck, rows_of


def _table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _at(day, hour):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "run, sql",
    [
        (ops.run_signup_funnel, ops.SIGNUP_FUNNEL_SQL),
        (ops.run_email_outcomes, ops.EMAIL_OUTCOMES_SQL),
        (loads.run_repair_sales_codes, loads.REPAIR_SALES_CODES_SQL),
        (loads.run_build_film_catalogue, loads.FILM_CATALOGUE_SQL),
        (sales_views.run_publish_sales_views, sales_views.SALES_VIEWS_SUMMARY_SQL),
        (sales_totals.run_total_levels, sales_totals.TOTAL_LEVELS_SQL),
        (sales_totals.run_missing_prices, sales_totals.MISSING_PRICES_SQL),
        (user_weeks.run_rolling_active_users, user_weeks.ROLLING_ACTIVE_USERS_SQL),
        (user_weeks.run_retention_matrix, user_weeks.RETENTION_MATRIX_SQL),
    ],
)
def test_job_matches_reference_sql(spark, data_root, run, sql, scale):
    assert_matches_sql(run(spark, str(data_root / scale)), duck(data_root / scale), sql)


def test_film_reports_run_by_name(spark, tmp_path):
    films = [(1, "A", "Bollywood", 2020, Decimal("8.1"), "S", 1), (2, "B", "Hollywood", 2021, None, "", 2)]
    money = [(1, Decimal("10"), Decimal("25"), "Millions", "INR"), (3, Decimal("500"), Decimal("250"), "Thousands", "USD")]
    _table(spark, "movies", films).write.parquet(f"{tmp_path}/movies.parquet")
    _table(spark, "financials", money).write.parquet(f"{tmp_path}/financials.parquet")
    profit = call_report(spark, str(tmp_path), "film_profit_percent")
    # 500 thousand dollars are 38.5 million rupees at 77 rupees a dollar
    assert rows_of(profit) == [(1, 10.0, 25.0, 150.0), (3, 38.5, 19.25, -50.0)]
    assert [r.movie_id for r in call_report(spark, str(tmp_path), "film_with_financials").collect()] == [1]


def test_social_and_email_reports_run_by_name(spark, tmp_path):
    _table(spark, "users", [(1, "ann", _at(1, 0)), (2, "bo", _at(2, 0))]).write.parquet(f"{tmp_path}/users.parquet")
    _table(spark, "photos", [(7, "x", 1)]).write.parquet(f"{tmp_path}/photos.parquet")
    _table(spark, "email_events", [(1, _at(1, 1), "email_open", 1), (1, _at(1, 0), "sent_weekly_digest", 1)]).write.parquet(
        f"{tmp_path}/email_events.parquet"
    )
    assert rows_of(call_report(spark, str(tmp_path), "social_never_posted")) == [(2, "bo")]
    assert rows_of(call_report(spark, str(tmp_path), "ops_email_rates")) == [(1, 1, 0, 100.0, 0.0)]


def test_catalogue_rounds_halves_exactly_and_rejects_unmatched(spark, tmp_path):
    films = [(i, f"F{i}", None, 2020, None, None, 1) for i in (1, 2, 3, 4)]
    money = [
        (1, Decimal("30.80"), Decimal("70.2471").quantize(Decimal("0.01")), "Millions", "INR"),
        (2, Decimal("8000"), Decimal("8001"), "thousands", None),  # 0.0125 percent up
        (3, Decimal("0"), Decimal("5"), "Billions", "usd"),
        (9, Decimal("1"), Decimal("1"), "Units", "INR"),
    ]
    movies, financials = _table(spark, "movies", films), _table(spark, "financials", money)
    out = loads.build_film_catalogue(spark, movies, financials, f"{tmp_path}/films", f"{tmp_path}/rejects")
    got = {r.movie_id: (r.budget_inr_mln, r.revenue_inr_mln, r.profit_pct) for r in out.collect()}
    assert got == {
        1: (Decimal("30.8"), Decimal("70.25"), Decimal("128.08")),
        2: (Decimal("8"), Decimal("8.001"), Decimal("0.01")),
        3: (Decimal("0"), Decimal("385000"), None),
        4: (None, None, None),
    }
    assert [r.movie_id for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [9]
    halves = _table(spark, "financials", [(1, Decimal("800"), Decimal("801"), "Units", "INR"), (2, Decimal("800"), Decimal("799"), "Units", "INR")])
    exact = film.film_catalogue(movies, halves).filter("profit_pct is not null")
    assert sorted(r.profit_pct for r in exact.collect()) == [Decimal("-0.13"), Decimal("0.13")]  # 0.125 either way


def test_email_answers_belong_to_the_latest_send(spark):
    log = [
        (1, _at(1, 8), "email_open", 1),  # before any send
        (1, _at(1, 9), "sent_weekly_digest", 1),
        (1, _at(1, 9), "sent_reengagement_email", 1),
        (1, _at(3, 7), "email_clickthrough", 1),  # two days later, before that day's send
        (1, _at(3, 8), "sent_weekly_digest", 1),
        (1, _at(3, 8), "email_open", 1),
        (1, _at(3, 8), "email_open", 1),
        (2, _at(3, 9), "email_open", 1),  # another user
    ]
    got = {
        (r.sent_at.day, r.action): (r.opened_at and r.opened_at.day, r.clicked_at and r.clicked_at.day)
        for r in ops.email_outcomes(_table(spark, "email_events", log)).collect()
    }
    assert got == {
        (1, "sent_weekly_digest"): (None, 3),
        (1, "sent_reengagement_email"): (None, 3),
        (3, "sent_weekly_digest"): (3, None),
    }


def test_repaired_codes_load_as_a_batch(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    rows = [(day, "a1 ", 5, 1), (day, "A1", 5, 2), (day, "b2", 5, 3), (day, "zz", 5, 4), (day, None, 5, 5)]
    sales = _table(spark, "sales_monthly", rows)
    products = _table(spark, "sales_products", [(c, None, None, None, None, None) for c in ("A1", "B2", "B2 ")])
    out = loads.repair_sales_codes(spark, sales, products, f"{tmp_path}/repaired", f"{tmp_path}/quarantine")
    assert {r.sold_quantity: r.product_code for r in out.collect()} == {1: "A1", 3: None, 4: None, 5: None}
    customers = _table(spark, "sales_customers", [(5, *[None] * 6)])
    batch = spark.read.parquet(f"{tmp_path}/repaired")
    fact = loads.merge_sales_batch(spark, batch, products, customers, f"{tmp_path}/fact", f"{tmp_path}/bad")
    assert [(r.product_code, r.sold_quantity) for r in fact.collect()] == [("A1", 1)]


def test_stored_views_serve_another_session(spark, data_root):
    base = str(data_root / "sf0.001")
    sales_views.publish_sales_views(spark, base, database="views_test")
    later = spark.newSession()
    assert later.table("views_test.gross_sales").count() > later.table("views_test.net_sales").count() > 0
    assert load(later, base, "sales_monthly").columns == later.table("views_test.net_sales").columns[:4]


def test_activity_of_users_and_tags(spark):
    users = _table(spark, "users", [(1, "ann", None), (2, None, None)])
    photos = _table(spark, "photos", [(7, "x", 1), (8, "y", 9)])
    likes = _table(spark, "likes", [(1, 7), (1, 7), (1, 8), (2, 7), (5, 7), (None, 7)])
    comments = _table(spark, "comments", [(2, 7), (2, 7), (5, 8)])
    assert rows_of(social.user_activity(users, photos, likes, comments)) == [
        (1, "ann", 1, 2, 2, 0, 2, True),
        (2, None, 0, 1, 0, 2, 0, False),
    ]
    tags = _table(spark, "photo_tags", [(7, "sea"), (8, "sea"), (8, "sun")])
    wanted = spark.createDataFrame([("sea",), ("sun",), ("fog",), (None,)], "tag string")
    assert rows_of(social.tag_engagement(wanted, tags, likes, comments)) == [
        ("fog", 0, 0, 0, None, None),
        ("sea", 2, 4, 3, 2.0, 1.5),
        ("sun", 1, 1, 1, 1.0, 1.0),
    ]
