import uuid

import pytest

from ledgerlens.sources import SCHEMAS, load, save_as_table, save_bucketed, save_table


def test_load_uses_declared_schema(spark, data_root):
    df = load(spark, str(data_root / "sf0.001"), "sales_monthly")
    assert df.schema == SCHEMAS["sales_monthly"]


def test_catalog_table_create_replace_and_append(spark, data_root, scratch):
    rows = load(spark, str(data_root / "sf0.001"), "job_reviews")
    name = f"ops_{uuid.uuid4().hex[:6]}.reviews"
    save_as_table(rows, name, partition_by=["ds"], location=f"{scratch}/{name}")
    save_as_table(rows, name, partition_by=["ds"], location=f"{scratch}/{name}")
    assert spark.table(name).count() == rows.count()
    save_as_table(rows, name, mode="append", partition_by=["ds"])
    assert spark.table(name).count() == 2 * rows.count()


def test_path_table_refuses_to_clobber_with_errorifexists(spark, data_root, scratch):
    rows = load(spark, str(data_root / "sf0.001"), "survey_cities")
    path = f"{scratch}/cities-{uuid.uuid4().hex[:6]}"
    save_table(rows, path)
    with pytest.raises(Exception):
        save_table(rows, path, mode="errorifexists")


def test_bucketed_fact_and_deductions_join_without_shuffle(spark, data_root, scratch):
    from ledgerlens.plans import sales
    from tests.helpers import plan_text, rows_of

    base = str(data_root / "sf0.01")
    db = f"grain_{uuid.uuid4().hex[:6]}"
    grain = ["date", "product_code", "customer_code"]
    save_bucketed(load(spark, base, "sales_monthly"), f"{db}.fact", grain, 8, location=f"{scratch}/{db}/fact")
    save_bucketed(load(spark, base, "post_invoice_deductions"), f"{db}.post", grain, 8, location=f"{scratch}/{db}/post")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, post = spark.table(f"{db}.fact"), spark.table(f"{db}.post")
        joined = fact.join(post, grain)
        text = plan_text(joined)
        assert "Exchange" not in text and "SortMergeJoin" in text
        others = [load(spark, base, n) for n in ("sales_customers", "sales_products", "gross_prices", "pre_invoice_deductions")]
        bucketed = sales.top_markets(fact, others[0], others[1], others[2], others[3], post, 2021, 5)
        plain = sales.run_top_markets(spark, base, 2021, 5)
        assert rows_of(bucketed) == rows_of(plain)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
