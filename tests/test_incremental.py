"""Tables that are kept up to date month by month, against full builds and with other months unreadable."""

import datetime as dt
import glob
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import loads, restatements
from ledgerlens.sources import SCHEMAS
from ledgerlens.sources.tables import load_many
from tests.helpers import assert_matches_sql, duck, rows_of


def spoil(folder):
    """Overwrite a partition's files with made-up garbage, so that reading it fails."""
    files = glob.glob(f"{folder}/*.parquet")
    assert files
    for file in files:
        with open(file, "wb") as f:
            f.write(b"not a table")


def test_upserts_open_only_the_months_of_their_keys(spark, tmp_path):
    # Made-up card transactions.
    def batch(*rows):
        return spark.createDataFrame(
            [(i, "A", dt.date(2024, month, 5), "Gold", "Food", "F", Decimal(amount)) for i, month, amount in rows],
            SCHEMAS["card_spend"],
        )

    table, quarantine = f"{tmp_path}/t", f"{tmp_path}/q"
    loads.load_card_spend(spark, batch((1, 1, 10), (2, 2, 20), (3, 3, 30), (4, 4, 40)), table, quarantine)
    spoil(f"{table}/month=2024-03-01")
    for _ in range(2):  # transaction 1 moves from January, which gets empty, to April; 5 is new in February
        loads.load_card_spend(spark, batch((1, 4, 11), (5, 2, 50)), table, quarantine)
    loads.load_card_spend(spark, batch((1, 2, 12)), table, quarantine)
    found = loads.read_keyed(
        spark, table, loads._CARD_SCHEMA, "txn_id", "month", [dt.date(2024, month, 1) for month in (1, 2, 4)]
    )
    got = sorted((r.txn_id, r.month.month, int(r.amount)) for r in found.collect())
    assert got == [(1, 2, 12), (2, 2, 20), (4, 4, 40), (5, 2, 50)]


def test_updated_net_sales_equal_a_full_build(spark, data_root, tmp_path):
    names = ["sales", "customers", "products", "prices", "pre", "post"]
    sources = ["sales_monthly", "sales_customers", "sales_products", "gross_prices", "pre_invoice_deductions", "post_invoice_deductions"]
    tables = dict(zip(names, load_many(spark, str(data_root / "sf0.001"), *sources)))
    target = f"{tmp_path}/net"
    built = loads.build_net_sales(spark, *tables.values(), target)
    month, gone, other = [r.date for r in built.select("date").distinct().orderBy("date").collect()][3:6]
    priced = built.filter(F.col("fiscal_year") == 2023).orderBy("product_code").select("product_code", "fiscal_year").first()
    new_price = tables["prices"].filter((F.col("product_code") == priced[0]) & (F.col("fiscal_year") == 2023))
    new_price = new_price.withColumn("gross_price", (F.col("gross_price") + 1).cast("decimal(15,4)"))
    more = tables["sales"].filter(F.col("date") == month)
    dropped = tables["sales"].filter(F.col("date") == gone)
    spoil(f"{target}/fiscal_year={other.year + (other.month > 8)}/date={other}")
    tables["sales"] = tables["sales"].filter(F.col("date") != gone).union(more)
    tables["prices"] = tables["prices"].join(new_price, ["product_code", "fiscal_year"], "left_anti").unionByName(new_price)
    changes = {"sales": more.union(dropped), "prices": new_price}
    updated = loads.update_net_sales(spark, *tables.values(), target, changes)
    full = loads.build_net_sales(spark, *tables.values(), f"{tmp_path}/full")
    assert full.filter(F.col("date") == gone).isEmpty()
    assert rows_of(updated.filter(F.col("date") != other)) == rows_of(full.filter(F.col("date") != other))


def test_restatements_follow_from_every_way_to_group_deliveries(spark, data_root, tmp_path):
    base = data_root / "sf0.001"
    for at_once in (12, 30):
        found = restatements.run_sales_restatements(spark, str(base), f"{tmp_path}/{at_once}", at_once)
        assert_matches_sql(found, duck(base), restatements.SALES_RESTATEMENTS_SQL)


def test_applying_deliveries_again_changes_nothing(spark, tmp_path):
    # Made-up deliveries: line 1 moves to October, line 2 loses its quantity, line 3 has no price.
    sept, octo = dt.date(2023, 9, 1), dt.date(2023, 10, 1)
    schema = SCHEMAS["sales_deliveries"]
    first = [(1, 1, sept, "P", 7, 10), (1, 1, sept, "P", 7, 10), (2, 1, sept, "P", 7, 5), (3, 1, octo, "none", 7, 5)]
    second = [(1, 2, octo, "P", 7, 10), (2, 2, sept, "P", 7, None), (3, 3, octo, "none", 7, 9)]
    prices = spark.createDataFrame([("P", 2024, Decimal("2.0050"))], "product_code string, fiscal_year int, gross_price decimal(15,4)")
    pre = spark.createDataFrame([(7, 2024, Decimal("0.1000"))], "customer_code long, fiscal_year int, pre_invoice_discount_pct decimal(5,4)")
    for rows in (first, first, second, second):
        found = restatements.apply_deliveries(spark, spark.createDataFrame(rows, schema), prices, pre, str(tmp_path))
    got = [tuple(r) for r in found.orderBy("delivery_no", "date").collect()]
    d = Decimal
    assert got == [(1, sept, d(0), d("27.072")), (2, sept, d("27.072"), d(0)), (2, octo, d(0), d("18.045"))]
