"""Card-spend reports over ``card_spend`` (one row per transaction; copies included).

Every report aggregates transactions to cities, card types, expense types, days or
months before any window or ranking, so windows never see raw rows. Grand totals are sums
over the grouped rows, so the table is read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_start
from ledgerlens.operators.ranking import group_extremes, top_n
from ledgerlens.operators.shares import conditional_share, ratio_column
from ledgerlens.operators.temporal import first_crossing, period_growth, time_to_nth
from ledgerlens.sources.tables import load

SPEND = "decimal(22,2)"
CARD_COLUMNS = ["txn_id", "city", "txn_date", "card_type", "exp_type", "gender", "amount"]


def top_city_share(card: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` cities by spend with each city's percentage of all spend (total taken
    before the limit), rounded to 2 places."""
    per_city = card.groupBy("city").agg(F.sum("amount").alias("spend"))
    shares = per_city.withColumn("_total", F.sum("spend").over(Window.partitionBy())).select(
        "city",
        F.col("spend").cast(SPEND).alias("spend"),
        ratio_column(F.col("spend"), F.col("_total"), 100.0, 2).alias("pct_of_total"),
    )
    return top_n(shares, [F.col("spend").desc_nulls_last(), F.col("city").asc()], n)


def peak_month(card: DataFrame) -> DataFrame:
    """Per card type, the year and month with the highest spend; ties kept."""
    monthly = card.groupBy(
        "card_type", F.year("txn_date").alias("year"), F.month("txn_date").alias("month")
    ).agg(F.sum("amount").cast(SPEND).alias("spend"))
    best = monthly.withColumn("_best", F.max("spend").over(Window.partitionBy("card_type")))
    return best.filter(F.col("spend") == F.col("_best")).select(
        "card_type",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMM").alias("month_name"),
        "spend",
    )


def threshold_crossing(
    card: DataFrame, threshold=1_000_000, card_type: str | None = None, exp_type: str | None = None
) -> DataFrame:
    """Per card type, every transaction on the date its cumulative spend first reaches
    ``threshold``. The optional type filters apply after the crossing."""
    crossed = first_crossing(card, ["card_type"], "txn_date", "amount", threshold, cumulative="cumulative_spend")
    if card_type is not None:
        crossed = crossed.filter(F.col("card_type") == card_type)
    if exp_type is not None:
        crossed = crossed.filter(F.col("exp_type") == exp_type)
    return crossed.select(
        "txn_id", "card_type", "txn_date", "city", "exp_type", "amount",
        F.col("cumulative_spend").cast(SPEND).alias("cumulative_spend"),
    )


def lowest_type_share(card: DataFrame, card_type: str = "Gold", n: int = 1) -> DataFrame:
    """The ``n`` cities where ``card_type`` has the lowest percentage of the city's spend."""
    shares = conditional_share(
        card, ["city"], "amount", F.col("card_type") == card_type, part="type_spend", whole="city_spend"
    ).select(
        "city",
        F.col("type_spend").cast(SPEND).alias("type_spend"),
        F.col("city_spend").cast(SPEND).alias("city_spend"),
        "pct",
    )
    return top_n(shares, [F.col("pct").asc_nulls_last(), F.col("city").asc()], n)


def expense_extremes(card: DataFrame) -> DataFrame:
    """Per city, the expense types with the highest and the lowest total spend."""
    per = card.groupBy("city", "exp_type").agg(F.sum("amount").alias("spend")).filter(F.col("spend").isNotNull())
    return group_extremes(per, ["city"], "exp_type", "spend", high="highest_exp_type", low="lowest_exp_type")


def city_breakdown(card: DataFrame, city: str = "Varanpur") -> DataFrame:
    """Spend per expense type in one city, highest first."""
    return (
        card.filter(F.col("city") == city)
        .groupBy("exp_type")
        .agg(F.sum("amount").cast(SPEND).alias("spend"))
        .orderBy(F.col("spend").desc())
    )


def gender_share(card: DataFrame, gender: str = "F") -> DataFrame:
    """Per expense type, the percentage of its spend made by one gender."""
    return conditional_share(
        card, ["exp_type"], "amount", F.col("gender") == gender, part="gender_spend", whole="total"
    ).select(
        "exp_type",
        F.col("gender_spend").cast(SPEND).alias("gender_spend"),
        F.col("total").cast(SPEND).alias("total"),
        "pct",
    )


def mom_growth(card: DataFrame, year: int = 2023, month: int = 1, n: int = 1) -> DataFrame:
    """The ``n`` (card type, expense type) pairs with the highest growth in spend from
    their previous observed month to the given month (months in time order)."""
    target = dt.date(year, month, 1)
    upto = card.filter(F.col("txn_date") < F.lit(_next_month(target)))
    monthly = upto.withColumn("_month", month_start("txn_date"))
    grown = period_growth(monthly, ["card_type", "exp_type"], "_month", "amount")
    picked = grown.filter((F.col("_month") == F.lit(target)) & F.col("growth_pct").isNotNull()).select(
        "card_type", "exp_type",
        F.col("spend").cast(SPEND).alias("spend"),
        F.col("prev_spend").cast(SPEND).alias("prev_spend"),
        "growth_pct",
    )
    return top_n(picked, [F.col("growth_pct").desc(), F.col("card_type").asc(), F.col("exp_type").asc()], n)


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def weekend_ratio(card: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` cities with the highest weekend spend per transaction."""
    weekend = card.filter(F.dayofweek("txn_date").isin(1, 7))
    per = weekend.groupBy("city").agg(
        F.sum("amount").cast(SPEND).alias("weekend_spend"),
        F.count("amount").alias("weekend_txns"),
    )
    per = per.withColumn(
        "spend_per_txn",
        F.try_divide(F.col("weekend_spend").cast("double"), F.nullif(F.col("weekend_txns"), F.lit(0)).cast("double")),
    )
    return top_n(per, [F.col("spend_per_txn").desc_nulls_last(), F.col("city").asc()], n)


def days_to_nth(card: DataFrame, nth: int = 500, n: int = 1) -> DataFrame:
    """The ``n`` cities with the fewest days from their first to their ``nth`` transaction."""
    reach = time_to_nth(card, ["city"], "txn_date", nth).select(
        "city",
        F.col("first_time").alias("first_date"),
        F.col("nth_time").alias("nth_date"),
        F.datediff("nth_time", "first_time").cast("int").alias("days"),
    )
    return top_n(reach, [F.col("days").asc(), F.col("city").asc()], n)


def spend_extremes(card: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` smallest and ``n`` largest transactions by amount (ties by txn_id), each
    distinct row once.

    Copies are dropped first, combined in every task. Then each task ranks its own rows and
    passes on only those that can be among the extremes.
    """
    rows = card.filter(F.col("amount").isNotNull()).select(*CARD_COLUMNS).dropDuplicates()

    def ranked(*order) -> DataFrame:
        return rows.withColumn("_r", F.dense_rank().over(Window.orderBy(*order))).filter(F.col("_r") <= n).drop("_r")

    low = ranked(F.col("amount").asc(), F.col("txn_id").asc())
    high = ranked(F.col("amount").desc(), F.col("txn_id").desc())
    return low.unionByName(high).distinct()


def spend_page(card: DataFrame, size: int = 50, offset: int = 100) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` in (txn_date desc, txn_id asc) order with
    their 1-based position.

    Counting rows per date tells which dates hold the page; only their rows are sorted,
    however deep the page is.
    """
    earlier = Window.orderBy(F.col("txn_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    dates = card.groupBy("txn_date").agg(F.count(F.lit(1)).alias("_n"))
    dates = dates.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    held = dates.filter((F.col("_before") < offset + size) & (F.col("_before") + F.col("_n") > offset))
    held = held.select(F.col("txn_date").alias("_date"), "_before")
    rows = card.select(*CARD_COLUMNS).join(held, F.col("txn_date").eqNullSafe(F.col("_date")))
    place = F.row_number().over(Window.partitionBy("txn_date").orderBy("txn_id"))
    numbered = rows.withColumn("position", (F.col("_before") + place).cast("long"))
    return numbered.filter(F.col("position").between(offset + 1, offset + size)).select("position", *CARD_COLUMNS)


# Card types in their tier order, the columns of the city matrix.
CARD_TYPES = ["Silver", "Signature", "Gold", "Platinum"]


def city_card_type_matrix(card: DataFrame, card_types=tuple(CARD_TYPES)) -> DataFrame:
    """Spend per city with one column per card type (NULL where a city has none), ``other``
    for all remaining types and rows without one, and the city total."""

    def spend(which) -> Column:
        return F.sum(F.when(which, F.col("amount"))).cast(SPEND)

    listed = F.coalesce(F.col("card_type").isin(list(card_types)), F.lit(False))
    return card.groupBy("city").agg(
        *[spend(F.col("card_type") == t).alias(t.lower()) for t in card_types],
        spend(~listed).alias("other"),
        F.sum("amount").cast(SPEND).alias("total"),
    )


# ---------------------------------------------------------------- jobs on a folder of tables


def _card(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "card_spend")


def run_top_city_share(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return top_city_share(_card(spark, base), n)


def run_peak_month(spark: SparkSession, base: str) -> DataFrame:
    return peak_month(_card(spark, base))


def run_threshold_crossing(
    spark: SparkSession, base: str, threshold=1_000_000, card_type: str | None = None, exp_type: str | None = None
) -> DataFrame:
    return threshold_crossing(_card(spark, base), threshold, card_type, exp_type)


def run_lowest_type_share(spark: SparkSession, base: str, card_type: str = "Gold", n: int = 1) -> DataFrame:
    return lowest_type_share(_card(spark, base), card_type, n)


def run_expense_extremes(spark: SparkSession, base: str) -> DataFrame:
    return expense_extremes(_card(spark, base))


def run_city_breakdown(spark: SparkSession, base: str, city: str = "Varanpur") -> DataFrame:
    return city_breakdown(_card(spark, base), city)


def run_gender_share(spark: SparkSession, base: str, gender: str = "F") -> DataFrame:
    return gender_share(_card(spark, base), gender)


def run_mom_growth(spark: SparkSession, base: str, year: int = 2023, month: int = 1, n: int = 1) -> DataFrame:
    return mom_growth(_card(spark, base), year, month, n)


def run_weekend_ratio(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    return weekend_ratio(_card(spark, base), n)


def run_days_to_nth(spark: SparkSession, base: str, nth: int = 500, n: int = 1) -> DataFrame:
    return days_to_nth(_card(spark, base), nth, n)


def run_spend_extremes(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    return spend_extremes(_card(spark, base), n)


def run_city_card_type_matrix(spark: SparkSession, base: str) -> DataFrame:
    return city_card_type_matrix(_card(spark, base))


def run_spend_page(spark: SparkSession, base: str, size: int = 50, offset: int = 100) -> DataFrame:
    return spend_page(_card(spark, base), size, offset)


# ---------------------------------------------------------------- reference SQL (DuckDB)

TOP_CITY_SHARE_SQL = """
WITH c AS (SELECT city, SUM(amount) AS spend FROM card_spend GROUP BY city),
t AS (SELECT SUM(amount) AS total FROM card_spend)
SELECT city, CAST(spend AS DECIMAL(22,2)) AS spend,
       CAST(sign(spend) * ((2 * 10000 * abs(CAST(spend * 100 AS HUGEINT)) + CAST(total * 100 AS HUGEINT))
            // (2 * CAST(total * 100 AS HUGEINT))) AS DOUBLE) / 100.0 AS pct_of_total
FROM c, t
ORDER BY spend DESC NULLS LAST, city
LIMIT 20
"""

PEAK_MONTH_SQL = """
WITH m AS (
  SELECT card_type, CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
         CAST(SUM(amount) AS DECIMAL(22,2)) AS spend
  FROM card_spend GROUP BY 1, 2, 3
)
SELECT card_type, year, month, strftime(make_date(year, month, 1), '%b') AS month_name, spend
FROM m WHERE spend = (SELECT MAX(spend) FROM m m2 WHERE m2.card_type = m.card_type)
"""

THRESHOLD_CROSSING_SQL = """
WITH d AS (SELECT card_type, txn_date, SUM(amount) AS day_spend FROM card_spend GROUP BY 1, 2),
r AS (
  SELECT card_type, txn_date,
         SUM(day_spend) OVER (PARTITION BY card_type ORDER BY txn_date) AS cumulative_spend
  FROM d
),
f AS (
  SELECT card_type, MIN(txn_date) AS txn_date FROM r WHERE cumulative_spend >= 1000000 GROUP BY card_type
)
SELECT c.txn_id, c.card_type, c.txn_date, c.city, c.exp_type, c.amount,
       CAST(r.cumulative_spend AS DECIMAL(22,2)) AS cumulative_spend
FROM card_spend c
JOIN f ON f.card_type = c.card_type AND f.txn_date = c.txn_date
JOIN r ON r.card_type = c.card_type AND r.txn_date = c.txn_date
"""

LOWEST_TYPE_SHARE_SQL = """
WITH c AS (
  SELECT city, SUM(CASE WHEN card_type = 'Gold' THEN amount END) AS type_spend, SUM(amount) AS city_spend
  FROM card_spend GROUP BY city
)
SELECT city, CAST(type_spend AS DECIMAL(22,2)) AS type_spend, CAST(city_spend AS DECIMAL(22,2)) AS city_spend,
       100.0 * CAST(type_spend AS DOUBLE) / CAST(NULLIF(city_spend, 0) AS DOUBLE) AS pct
FROM c WHERE type_spend IS NOT NULL
ORDER BY pct ASC NULLS LAST, city
LIMIT 1
"""

EXPENSE_EXTREMES_SQL = """
WITH e AS (
  SELECT city, exp_type, SUM(amount) AS spend FROM card_spend GROUP BY 1, 2 HAVING SUM(amount) IS NOT NULL
),
r AS (
  SELECT city, exp_type,
         ROW_NUMBER() OVER (PARTITION BY city ORDER BY spend DESC, exp_type DESC) AS hi,
         ROW_NUMBER() OVER (PARTITION BY city ORDER BY spend ASC, exp_type ASC) AS lo
  FROM e
)
SELECT city, MAX(CASE WHEN hi = 1 THEN exp_type END) AS highest_exp_type,
       MAX(CASE WHEN lo = 1 THEN exp_type END) AS lowest_exp_type
FROM r GROUP BY city
"""

CITY_BREAKDOWN_SQL = """
SELECT exp_type, CAST(SUM(amount) AS DECIMAL(22,2)) AS spend
FROM card_spend WHERE city = 'Varanpur' GROUP BY exp_type ORDER BY spend DESC
"""

GENDER_SHARE_SQL = """
WITH e AS (
  SELECT exp_type, SUM(CASE WHEN gender = 'F' THEN amount END) AS gender_spend, SUM(amount) AS total
  FROM card_spend GROUP BY exp_type
)
SELECT exp_type, CAST(gender_spend AS DECIMAL(22,2)) AS gender_spend, CAST(total AS DECIMAL(22,2)) AS total,
       100.0 * CAST(gender_spend AS DOUBLE) / CAST(NULLIF(total, 0) AS DOUBLE) AS pct
FROM e WHERE gender_spend IS NOT NULL
"""

MOM_GROWTH_SQL = """
WITH m AS (
  SELECT card_type, exp_type, date_trunc('month', txn_date) AS mth, SUM(amount) AS spend
  FROM card_spend GROUP BY 1, 2, 3
),
g AS (
  SELECT *, LAG(spend) OVER (PARTITION BY card_type, exp_type ORDER BY mth) AS prev_spend FROM m
)
SELECT card_type, exp_type, CAST(spend AS DECIMAL(22,2)) AS spend, CAST(prev_spend AS DECIMAL(22,2)) AS prev_spend,
       CAST(spend - prev_spend AS DOUBLE) * 100.0 / CAST(NULLIF(prev_spend, 0) AS DOUBLE) AS growth_pct
FROM g
WHERE mth = DATE '2023-01-01' AND prev_spend IS NOT NULL AND prev_spend <> 0 AND spend IS NOT NULL
ORDER BY growth_pct DESC, card_type, exp_type
LIMIT 1
"""

WEEKEND_RATIO_SQL = """
WITH w AS (
  SELECT city, CAST(SUM(amount) AS DECIMAL(22,2)) AS weekend_spend, COUNT(amount) AS weekend_txns
  FROM card_spend WHERE dayofweek(txn_date) IN (0, 6) GROUP BY city
)
SELECT city, weekend_spend, weekend_txns,
       CAST(weekend_spend AS DOUBLE) / CAST(NULLIF(weekend_txns, 0) AS DOUBLE) AS spend_per_txn
FROM w ORDER BY spend_per_txn DESC NULLS LAST, city LIMIT 2
"""

DAYS_TO_NTH_SQL = """
WITH r AS (
  SELECT city, txn_date, ROW_NUMBER() OVER (PARTITION BY city ORDER BY txn_date, txn_id) AS rn FROM card_spend
),
c AS (
  SELECT city, MIN(txn_date) AS first_date, MAX(CASE WHEN rn = 500 THEN txn_date END) AS nth_date
  FROM r GROUP BY city
)
SELECT city, first_date, nth_date, CAST(nth_date - first_date AS INTEGER) AS days
FROM c WHERE nth_date IS NOT NULL
ORDER BY days, city LIMIT 1
"""

SPEND_EXTREMES_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_spend WHERE amount IS NOT NULL)
SELECT * FROM (SELECT * FROM d ORDER BY amount, txn_id LIMIT 3)
UNION
SELECT * FROM (SELECT * FROM d ORDER BY amount DESC, txn_id DESC LIMIT 3)
"""

SPEND_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY txn_date DESC, txn_id ASC) AS BIGINT) AS position, *
  FROM card_spend
) WHERE position > 100 AND position <= 150
"""

CITY_CARD_TYPE_MATRIX_SQL = """
SELECT city,
       CAST(SUM(amount) FILTER (WHERE card_type = 'Silver') AS DECIMAL(22,2)) AS silver,
       CAST(SUM(amount) FILTER (WHERE card_type = 'Signature') AS DECIMAL(22,2)) AS signature,
       CAST(SUM(amount) FILTER (WHERE card_type = 'Gold') AS DECIMAL(22,2)) AS gold,
       CAST(SUM(amount) FILTER (WHERE card_type = 'Platinum') AS DECIMAL(22,2)) AS platinum,
       CAST(SUM(amount) FILTER (WHERE card_type IS NULL OR card_type NOT IN ('Silver', 'Signature', 'Gold', 'Platinum'))
            AS DECIMAL(22,2)) AS other,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS total
FROM card_spend GROUP BY city
"""
