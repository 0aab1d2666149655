"""Film-catalogue reports: filters, joins and subqueries over films, their financial
records and casts, with unit and currency normalisation.

Inputs:

* ``movies``      -- movie_id, title, industry, release_year, imdb_rating decimal(3,1),
  studio, language_id
* ``financials``  -- movie_id, budget, revenue (decimal), unit (Units, Thousands,
  Millions, Billions), currency (INR, USD)
* ``actors``      -- actor_id, name, birth_year
* ``movie_actor`` -- movie_id, actor_id (the cast bridge)
* ``languages``   -- language_id, name

Amounts are converted to millions in exact decimal arithmetic and only the reported
values are cast to doubles.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import DEFAULT_USD_INR_RATE
from ledgerlens.functions.text import eq_ci, like_pattern

MOVIE_COLUMNS = ["movie_id", "title", "industry", "release_year", "imdb_rating", "studio"]

# Factor that expresses an amount of each unit in millions.
_UNIT_FACTORS = {
    "Billions": Decimal("1000"),
    "Millions": Decimal("1"),
    "Thousands": Decimal("0.001"),
    "Units": Decimal("0.000001"),
}


def millions(amount: str | Column, unit: str | Column = "unit") -> Column:
    """An amount in millions of its own currency, exact decimal; unknown units give NULL."""
    a = (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(18,2)")
    u = F.col(unit) if isinstance(unit, str) else unit
    expr = None
    for name, factor in _UNIT_FACTORS.items():
        branch = a * F.lit(factor)
        expr = F.when(u == name, branch) if expr is None else expr.when(u == name, branch)
    return expr.cast("decimal(24,8)")


def _is_usd(currency: str = "currency") -> Column:
    return eq_ci(currency, "USD")


def currency_convert(financials: DataFrame, rate: int = DEFAULT_USD_INR_RATE) -> DataFrame:
    """Revenue in rupees: dollar revenue times ``rate`` rounded to 1 place; units untouched."""
    inr = F.when(_is_usd(), F.round(F.col("revenue") * F.lit(rate), 1)).otherwise(F.col("revenue"))
    return financials.select("movie_id", "currency", "revenue", inr.cast("decimal(20,2)").alias("revenue_inr"))


def unit_normalise(financials: DataFrame) -> DataFrame:
    """Budget and revenue in millions of their own currency."""
    return financials.select(
        "movie_id", "unit", "currency",
        millions("budget").cast("double").alias("budget_mln"),
        millions("revenue").cast("double").alias("revenue_mln"),
    )


def _inr_millions(amount: str, rate: int) -> Column:
    m = millions(amount)
    return F.when(_is_usd(), F.round(m * F.lit(rate), 2)).otherwise(m)


def _profit_pct(revenue: Column, budget: Column) -> Column:
    """round((revenue / budget - 1) * 100, 2) in exact decimal arithmetic, as a double;
    NULL for a zero budget."""
    r = revenue.cast("decimal(20,8)")
    b = budget.cast("decimal(20,8)")
    pct = F.try_divide((r - b) * F.lit(Decimal("100")), F.nullif(b, F.lit(Decimal("0"))))
    return F.round(pct, 2).cast("double")


def profit_percent(financials: DataFrame, rate: int = DEFAULT_USD_INR_RATE) -> DataFrame:
    """Budget and revenue in millions of rupees and the profit percentage of each record."""
    conv = financials.select(
        "movie_id",
        _inr_millions("budget", rate).alias("_b"),
        _inr_millions("revenue", rate).alias("_r"),
    )
    return conv.select(
        "movie_id",
        F.col("_b").cast("double").alias("budget_inr_mln"),
        F.col("_r").cast("double").alias("revenue_inr_mln"),
        _profit_pct(F.col("_r"), F.col("_b")).alias("profit_pct"),
    )


def film_catalogue(movies: DataFrame, financials: DataFrame, rate: int = DEFAULT_USD_INR_RATE) -> DataFrame:
    """Every film with its finances in millions of rupees and its profit percentage.

    Units and currencies are read in any case, and an amount in an unknown unit counts as
    millions. Should a film have several financial records, the smallest is taken.
    """

    def inr_millions(amount: str) -> Column:
        factor = F.lit(Decimal("1"))
        for name, value in _UNIT_FACTORS.items():
            factor = F.when(F.lower("_money.unit") == name.lower(), F.lit(value)).otherwise(factor)
        own = (F.col(f"_money.{amount}") * factor.cast("decimal(10,6)")).cast("decimal(24,8)")
        inr = F.when(F.lower("_money.currency") == "usd", F.round(own * F.lit(rate), 2)).otherwise(own)
        return inr.cast("decimal(24,8)")

    records = financials.groupBy("movie_id").agg(
        F.min(F.struct("budget", "revenue", "unit", "currency")).alias("_money")
    )
    films = movies.join(records, "movie_id", "left").select(
        *(movies[c] for c in [*MOVIE_COLUMNS, "language_id"]),
        inr_millions("budget").alias("budget_inr_mln"),
        inr_millions("revenue").alias("revenue_inr_mln"),
    )
    # Whole hundredths of a percent by integer division, so that halves round exactly.
    profit = F.col("revenue_inr_mln") - F.col("budget_inr_mln")
    budget = F.nullif(F.abs("budget_inr_mln"), F.lit(Decimal("0")).cast("decimal(24,8)"))
    hundredths = F.call_function("div", F.abs(profit) * F.lit(20000) + budget, budget * F.lit(2))
    sign = F.when((profit < 0) != (F.col("budget_inr_mln") < 0), Decimal("-0.01")).otherwise(Decimal("0.01"))
    return films.withColumn("profit_pct", (hundredths * sign).cast("decimal(38,2)"))


def profit_ranking(movies: DataFrame, financials: DataFrame, industry: str = "PROMO") -> DataFrame:
    """Films of one industry by profit in millions of their own currency, highest first."""
    films = movies.filter(F.col("industry") == industry).select("movie_id", "title")
    profit = financials.select(
        "movie_id", F.round(millions("revenue") - millions("budget"), 2).cast("double").alias("profit_mln")
    )
    return films.join(profit, "movie_id").orderBy(F.col("profit_mln").desc())


def language_counts(movies: DataFrame, languages: DataFrame) -> DataFrame:
    """Films per language name; languages without films are left out."""
    per_id = movies.groupBy("language_id").agg(F.count(F.lit(1)).alias("_n"))
    named = per_id.join(languages.select("language_id", F.col("name").alias("language")), "language_id")
    return named.groupBy("language").agg(F.sum("_n").cast("long").alias("films"))


def revenue_by_language(
    movies: DataFrame, languages: DataFrame, financials: DataFrame, language: str = "NATION_3"
) -> DataFrame:
    """One language's films with revenue in millions of their own currency, highest first."""
    ids = languages.filter(F.col("name") == language).select("language_id")
    films = movies.join(ids, "language_id", "left_semi").select("movie_id", "title")
    rev = financials.select("movie_id", millions("revenue").cast("double").alias("revenue_mln"))
    return films.join(rev, "movie_id").orderBy(F.col("revenue_mln").desc())


def _cast_rows(movies: DataFrame, actors: DataFrame, movie_actor: DataFrame) -> DataFrame:
    pairs = movie_actor.select("movie_id", "actor_id").distinct()
    return (
        pairs.join(actors.select("actor_id", "name"), "actor_id")
        .join(movies.select("movie_id", "title"), "movie_id")
    )


def _sorted_join(col: str, sep: str) -> Column:
    return F.array_join(F.array_sort(F.collect_list(col)), sep)


def cast_list(movies: DataFrame, actors: DataFrame, movie_actor: DataFrame, sep: str = ", ") -> DataFrame:
    """Per film with a known cast: its actors' names sorted and joined with ``sep``."""
    return _cast_rows(movies, actors, movie_actor).groupBy("movie_id", "title").agg(_sorted_join("name", sep).alias("actors"))


def filmography(movies: DataFrame, actors: DataFrame, movie_actor: DataFrame, sep: str = ", ") -> DataFrame:
    """Per actor name: titles of its films sorted and joined with ``sep``, and the film count."""
    return _cast_rows(movies, actors, movie_actor).groupBy("name").agg(
        _sorted_join("title", sep).alias("titles"), F.count(F.lit(1)).alias("films")
    )


def actor_age_band(actors: DataFrame, lo: int = 70, hi: int = 85, as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Actors whose age (year of ``as_of`` minus birth year) lies strictly between bounds."""
    age = (F.lit(as_of.year) - F.col("birth_year")).cast("int")
    return actors.select("actor_id", "name", age.alias("age")).filter((F.col("age") > lo) & (F.col("age") < hi))


def profitable_low_rated(
    movies: DataFrame, financials: DataFrame, min_pct: float = 500, rate: int = DEFAULT_USD_INR_RATE
) -> DataFrame:
    """Films with a profit percentage of at least ``min_pct`` rated below the mean rating."""
    mean = movies.agg(F.avg("imdb_rating")).scalar()
    pct = profit_percent(financials, rate).select("movie_id", "profit_pct")
    films = movies.select("movie_id", "title", "imdb_rating").join(pct, "movie_id")
    return films.filter((F.col("profit_pct") >= min_pct) & (F.col("imdb_rating") < mean))


def recent_high_profit(
    movies: DataFrame, financials: DataFrame, after: int = 2000, min_profit: float = 500,
    industry: str = "PROMO", rate: int = DEFAULT_USD_INR_RATE,
) -> DataFrame:
    """Films of an industry released after ``after`` with profit above ``min_profit``
    millions of dollars (rupee amounts divided by ``rate``)."""
    def usd(amount: str) -> Column:
        m = millions(amount).cast("double")
        return F.when(eq_ci("currency", "INR"), m / F.lit(float(rate))).otherwise(m)

    films = movies.filter((F.col("industry") == industry) & (F.col("release_year") > after)).select(
        "movie_id", "title", "release_year"
    )
    profit = financials.select("movie_id", (usd("revenue") - usd("budget")).alias("profit_usd_mln"))
    return films.join(profit, "movie_id").filter(F.col("profit_usd_mln") > min_profit)


def missing_values(movies: DataFrame) -> DataFrame:
    """Films lacking a rating, or whose studio is the empty string (NULL is not empty)."""
    missing = F.col("imdb_rating").isNull()
    empty = F.coalesce(F.col("studio") == "", F.lit(False))
    return movies.filter(missing | empty).select(
        "movie_id", "title", missing.alias("missing_rating"), empty.alias("empty_studio")
    )


def rating_extremes(movies: DataFrame) -> DataFrame:
    """Every film rated at the lowest or the highest rating (ties kept)."""
    lo = movies.agg(F.min("imdb_rating")).scalar()
    hi = movies.agg(F.max("imdb_rating")).scalar()
    return movies.filter((F.col("imdb_rating") == lo) | (F.col("imdb_rating") == hi)).select(*MOVIE_COLUMNS)


def rating_vs_mean(movies: DataFrame, direction: str = "above") -> DataFrame:
    """Films rated above (or below) the mean rating of all rated films."""
    if direction not in ("above", "below"):
        raise ValueError("direction must be 'above' or 'below'")
    mean = movies.agg(F.avg("imdb_rating")).scalar()
    cmp = F.col("imdb_rating") > mean if direction == "above" else F.col("imdb_rating") < mean
    return movies.filter(cmp).select(*MOVIE_COLUMNS)


def rating_equals_any(movies: DataFrame, industry: str = "PROMO") -> DataFrame:
    """Films whose rating equals some rating of a film in ``industry`` (a semi join)."""
    ratings = movies.filter((F.col("industry") == industry) & F.col("imdb_rating").isNotNull()).select(
        F.col("imdb_rating").alias("_r")
    ).distinct()
    return movies.join(ratings, F.col("imdb_rating") == F.col("_r"), "left_semi").select(*MOVIE_COLUMNS)


def rating_above_any(movies: DataFrame, industry: str = "PROMO") -> DataFrame:
    """Films rated higher than at least one film of ``industry``: above its minimum."""
    low = movies.filter(F.col("industry") == industry).agg(F.min("imdb_rating")).scalar()
    return movies.filter(F.col("imdb_rating") > low).select(*MOVIE_COLUMNS)


def with_financials(movies: DataFrame, financials: DataFrame) -> DataFrame:
    """Films with at least one financial record, once each."""
    return movies.join(financials.select("movie_id"), "movie_id", "left_semi").select(*MOVIE_COLUMNS)


def financials_full_match(movies: DataFrame, financials: DataFrame) -> DataFrame:
    """Films and financial records matched both ways, identical output rows once."""
    return (
        movies.select("movie_id", "title")
        .join(financials.select("movie_id", "budget", "revenue"), "movie_id", "full")
        .distinct()
    )


def actor_counts(movies: DataFrame, actors: DataFrame, movie_actor: DataFrame) -> DataFrame:
    """Number of distinct known actors per film, 0 for films without a cast."""
    cast = (
        movie_actor.select("movie_id", "actor_id").distinct()
        .join(actors.select("actor_id"), "actor_id", "left_semi")
        .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    return movies.select("movie_id", "title").join(cast, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("_n", F.lit(0)).cast("long").alias("actors")
    )


def year_pattern(movies: DataFrame, pattern: str = "199_") -> DataFrame:
    """Films whose release year, written in digits, matches a LIKE pattern."""
    return movies.filter(like_pattern(F.col("release_year").cast("string"), pattern, ignore_case=False)).select(
        *MOVIE_COLUMNS
    )
