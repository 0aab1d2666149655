"""Drinks-survey cleaning and tabulation.

A response is impossible when it names the surveyed brand as its current brand without
having heard of it or without having tried it. Cleaning removes every response of a
respondent who has an impossible one (valid responses included); tried-but-never-heard
is tolerated. Tabulations unpivot the chosen question columns into (question, answer)
rows and count them in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.relational import exclude_entities
from ledgerlens.operators.shares import share_of_total
from ledgerlens.sources.tables import SURVEY_ANSWER_COLUMNS, load, load_many

SURVEYED_BRAND = "Zyphor"
# The current_brands choices of the questionnaire, the surveyed brand first.
BRANDS = ["Zyphor", "Voltara", "Kryx", "Blazewave", "Thundra", "Fizzbolt", "Other"]
ANSWER_SHARE_QUESTIONS = [
    "ingredients_expected", "packaging_preference", "current_brands", "reasons_preventing_trying", "marketing_channels",
]
PURCHASE_QUESTIONS = [
    "purchase_location", "typical_consumption_situations", "packaging_preference", "limited_edition_packaging",
    "price_range", "interest_in_natural_or_organic", "ingredients_expected", "health_concerns",
]
PROFILE_COLUMNS = ["response_id", "respondent_id", *SURVEY_ANSWER_COLUMNS]
RESPONSE_COLUMNS = PROFILE_COLUMNS


def impossible_condition(brand: str = SURVEYED_BRAND) -> Column:
    """Prefers ``brand`` but has not heard of it, or has not tried it."""
    prefers = F.col("current_brands") == brand
    return (prefers & (F.col("heard_before") == "No")) | (prefers & (F.col("tried_before") == "No"))


def anomaly_counts(responses: DataFrame, brand: str = SURVEYED_BRAND) -> DataFrame:
    """Counts of the three contradictions in one pass over the raw responses."""
    prefers = F.col("current_brands") == brand
    return responses.agg(
        F.count_if((F.col("tried_before") == "Yes") & (F.col("heard_before") == "No")).alias("tried_not_heard"),
        F.count_if(prefers & (F.col("heard_before") == "No")).alias("prefers_not_heard"),
        F.count_if(prefers & (F.col("tried_before") == "No")).alias("prefers_not_tried"),
    )


def impossible_rows(responses: DataFrame, brand: str = SURVEYED_BRAND) -> DataFrame:
    """Stored responses that prefer ``brand`` without having heard of it or tried it."""
    return responses.filter(impossible_condition(brand)).select(*RESPONSE_COLUMNS)


def cleaned(responses: DataFrame, brand: str = SURVEYED_BRAND) -> DataFrame:
    """Responses of respondents without any impossible response."""
    return exclude_entities(responses, "respondent_id", responses.filter(impossible_condition(brand)))


def unpivot_answers(df: DataFrame, questions: Sequence[str]) -> DataFrame:
    """One (question, answer) row per response and question; answers as text."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).cast("string").alias("answer")) for q in questions])
        ).alias("_qa")
    ).select("_qa.question", "_qa.answer")


def demographic_share(
    responses: DataFrame, respondents: DataFrame, attribute: str = "gender", brand: str = SURVEYED_BRAND
) -> DataFrame:
    """Share of cleaned responses by respondent ``attribute`` ('gender' or 'age')."""
    if attribute not in ("gender", "age"):
        raise ValueError("attribute must be 'gender' or 'age'")
    joined = cleaned(responses, brand).join(respondents.select("respondent_id", attribute), "respondent_id")
    return share_of_total(joined.withColumnRenamed(attribute, "value"), ["value"])


def segment_channels(
    responses: DataFrame, respondents: DataFrame, ages: Sequence[str] = ("15-18", "19-30"), brand: str = SURVEYED_BRAND
) -> DataFrame:
    """Marketing-channel distribution among cleaned responses of the chosen age bands."""
    seg = respondents.filter(F.col("age").isin(list(ages))).select("respondent_id")
    joined = cleaned(responses, brand).join(seg, "respondent_id")
    return share_of_total(joined, ["marketing_channels"])


def answer_share(
    responses: DataFrame, questions: Sequence[str] = ANSWER_SHARE_QUESTIONS, brand: str = SURVEYED_BRAND
) -> DataFrame:
    """Per question and answer among cleaned responses: count, total responses and share."""
    answers = unpivot_answers(cleaned(responses, brand), questions)
    counts = answers.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("question"))  # every response has a row for each question
    return counts.withColumn("total", total).withColumn(
        "pct", F.try_divide(F.col("cnt").cast("double"), F.col("total").cast("double"))
    )


def channel_effectiveness(responses: DataFrame, brand: str = SURVEYED_BRAND) -> DataFrame:
    """Per channel: responses aware of and positive about the surveyed brand, those who also
    prefer ``brand``, each with its total over all channels and its fraction of that total."""
    aware_positive = (F.col("heard_before") == "Yes") & (F.col("brand_perception") == "Positive")
    per = cleaned(responses).groupBy("marketing_channels").agg(
        F.count_if(aware_positive).alias("aware_positive"),
        F.count_if(aware_positive & (F.col("current_brands") == brand)).alias("prefers"),
    )
    everywhere = Window.partitionBy()
    per = per.withColumns(
        {
            "aware_positive_total": F.sum("aware_positive").over(everywhere),
            "prefers_total": F.sum("prefers").over(everywhere),
        }
    )
    return per.select(
        "marketing_channels",
        "aware_positive",
        F.col("aware_positive_total").cast("long").alias("aware_positive_total"),
        F.try_divide(F.col("aware_positive").cast("double"), F.nullif("aware_positive_total", F.lit(0)).cast("double")).alias("aware_positive_frac"),
        "prefers",
        F.col("prefers_total").cast("long").alias("prefers_total"),
        F.try_divide(F.col("prefers").cast("double"), F.nullif("prefers_total", F.lit(0)).cast("double")).alias("prefers_frac"),
    )


def brand_rating(
    responses: DataFrame, positive: int = 5, neutral: int = 3, other: int = 1, brand: str = SURVEYED_BRAND
) -> DataFrame:
    """Mean brand-perception score of cleaned responses (NULL and unknown answers score ``other``)."""
    score = (
        F.when(F.col("brand_perception") == "Positive", F.lit(positive))
        .when(F.col("brand_perception") == "Neutral", F.lit(neutral))
        .otherwise(F.lit(other))
    )
    return cleaned(responses, brand).agg(F.avg(score.cast("double")).alias("rating"))


def city_awareness(
    responses: DataFrame, respondents: DataFrame, cities: DataFrame, brand: str = SURVEYED_BRAND
) -> DataFrame:
    """Per survey city: cleaned responses that had and had not heard of the brand."""
    joined = (
        cleaned(responses, brand)
        .join(respondents.select("respondent_id", "city_id"), "respondent_id")
        .join(cities.select("city_id", "city", "tier"), "city_id")
    )
    return (
        joined.groupBy("city_id", "city", "tier")
        .agg(
            F.count_if(F.col("heard_before") == "Yes").alias("aware"),
            F.count_if(F.col("heard_before") == "No").alias("unaware"),
        )
        .orderBy(F.col("aware").desc(), F.col("unaware").desc())
    )


def purchase_factors(
    responses: DataFrame, questions: Sequence[str] = PURCHASE_QUESTIONS, brand: str = SURVEYED_BRAND
) -> DataFrame:
    """Answer counts of the purchase-related questions among cleaned responses."""
    return (
        unpivot_answers(cleaned(responses, brand), questions)
        .groupBy("question", "answer")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("question", F.col("cnt").desc())
    )


def reason_by_brand(responses: DataFrame, brands: Sequence[str] = BRANDS, brand: str = SURVEYED_BRAND) -> DataFrame:
    """Per reason for choosing and listed brand: responses with the reason and the brand,
    0 if none, next to all responses with the reason."""
    per = cleaned(responses, brand).groupBy(
        F.col("reasons_for_choosing_brands").alias("reason"), F.col("current_brands").alias("brand")
    ).agg(F.count(F.lit(1)).alias("_n"))
    totals = per.groupBy("reason").agg(F.sum("_n").cast("long").alias("reason_total"))
    grid = totals.withColumn("brand", F.explode(F.array(*[F.lit(b) for b in dict.fromkeys(brands)])))
    counts = per.select(F.col("reason").alias("_reason"), F.col("brand").alias("_brand"), "_n")
    matched = grid.join(
        counts, F.col("reason").eqNullSafe(F.col("_reason")) & (F.col("brand") == F.col("_brand")), "left"
    )
    return matched.select("reason", "brand", F.coalesce("_n", F.lit(0)).cast("long").alias("cnt"), "reason_total")


def _column_values(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value as text) for every response and column."""
    return responses.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_cv")
    ).select("_cv.column_name", "_cv.value")


def _every_column(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    return responses.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))


def cardinality_profile(responses: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Exact number of distinct non-NULL values per column.

    Columns are unpivoted into (column, value) pairs and de-duplicated with a map-side
    combined aggregation, then counted per column; low-cardinality answers collapse in
    each task before the shuffle.
    """
    distinct = _column_values(responses, columns).filter(F.col("value").isNotNull()).distinct()
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return _every_column(responses, columns).join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")
    )


def cardinality_profile_approx(
    responses: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct non-NULL values per column: one HyperLogLog++ sketch per column
    (relative standard deviation ``rsd``), built map-side and merged per column."""
    est = _column_values(responses, columns).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_est")
    )
    return _every_column(responses, columns).join(est, "column_name", "left").select(
        "column_name", F.coalesce("distinct_est", F.lit(0.0)).alias("distinct_est")
    )


def taste_by_age(responses: DataFrame, respondents: DataFrame, brand: str = SURVEYED_BRAND) -> DataFrame:
    """Per age band: cleaned responses, those rating the taste, and the mean taste rating
    (1 to 5) of those that did."""
    joined = cleaned(responses, brand).join(respondents.select("respondent_id", "age"), "respondent_id")
    return joined.groupBy("age").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("taste_experience").alias("rated"),
        F.avg(F.col("taste_experience").cast("double")).alias("mean_taste"),
    )


# ---------------------------------------------------------------- jobs on a folder of tables


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "survey_responses")


def run_anomaly_counts(spark: SparkSession, base: str, brand: str = SURVEYED_BRAND) -> DataFrame:
    return anomaly_counts(_responses(spark, base), brand)


def run_impossible_rows(spark: SparkSession, base: str, brand: str = SURVEYED_BRAND) -> DataFrame:
    return impossible_rows(_responses(spark, base), brand)


def run_demographic_share(spark: SparkSession, base: str, attribute: str = "gender") -> DataFrame:
    return demographic_share(*load_many(spark, base, "survey_responses", "survey_respondents"), attribute)


def run_taste_by_age(spark: SparkSession, base: str) -> DataFrame:
    return taste_by_age(*load_many(spark, base, "survey_responses", "survey_respondents"))


def run_segment_channels(spark: SparkSession, base: str, ages: Sequence[str] = ("15-18", "19-30")) -> DataFrame:
    return segment_channels(*load_many(spark, base, "survey_responses", "survey_respondents"), ages)


def run_answer_share(spark: SparkSession, base: str, questions: Sequence[str] = ANSWER_SHARE_QUESTIONS) -> DataFrame:
    return answer_share(_responses(spark, base), questions)


def run_channel_effectiveness(spark: SparkSession, base: str, brand: str = SURVEYED_BRAND) -> DataFrame:
    return channel_effectiveness(_responses(spark, base), brand)


def run_brand_rating(spark: SparkSession, base: str) -> DataFrame:
    return brand_rating(_responses(spark, base))


def run_city_awareness(spark: SparkSession, base: str) -> DataFrame:
    return city_awareness(*load_many(spark, base, "survey_responses", "survey_respondents", "survey_cities"))


def run_purchase_factors(spark: SparkSession, base: str, questions: Sequence[str] = PURCHASE_QUESTIONS) -> DataFrame:
    return purchase_factors(_responses(spark, base), questions)


def run_reason_by_brand(spark: SparkSession, base: str, brands: Sequence[str] = BRANDS) -> DataFrame:
    return reason_by_brand(_responses(spark, base), brands)


def run_cardinality_profile(spark: SparkSession, base: str) -> DataFrame:
    return cardinality_profile(_responses(spark, base))


def run_cardinality_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    return cardinality_profile_approx(_responses(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CLEAN_SQL = """
bad AS (
  SELECT DISTINCT respondent_id FROM survey_responses
  WHERE current_brands = 'Zyphor' AND (heard_before = 'No' OR tried_before = 'No')
),
clean AS (SELECT * FROM survey_responses WHERE respondent_id NOT IN (SELECT respondent_id FROM bad))"""

ANOMALY_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE tried_before = 'Yes' AND heard_before = 'No') AS tried_not_heard,
       COUNT(*) FILTER (WHERE current_brands = 'Zyphor' AND heard_before = 'No') AS prefers_not_heard,
       COUNT(*) FILTER (WHERE current_brands = 'Zyphor' AND tried_before = 'No') AS prefers_not_tried
FROM survey_responses
"""

IMPOSSIBLE_ROWS_SQL = """
SELECT * FROM survey_responses WHERE current_brands = 'Zyphor' AND heard_before = 'No'
UNION
SELECT * FROM survey_responses WHERE current_brands = 'Zyphor' AND tried_before = 'No'
"""

DEMOGRAPHIC_SHARE_SQL = f"""
WITH {_CLEAN_SQL},
j AS (SELECT r.gender AS value FROM clean c JOIN survey_respondents r ON r.respondent_id = c.respondent_id),
t AS (SELECT COUNT(*) AS total FROM j)
SELECT value, COUNT(*) AS cnt, ANY_VALUE(t.total) AS total, CAST(COUNT(*) AS DOUBLE) / ANY_VALUE(t.total) AS pct
FROM j, t GROUP BY value
"""

SEGMENT_CHANNELS_SQL = f"""
WITH {_CLEAN_SQL},
j AS (
  SELECT c.marketing_channels FROM clean c JOIN survey_respondents r ON r.respondent_id = c.respondent_id
  WHERE r.age IN ('15-18', '19-30')
),
t AS (SELECT COUNT(*) AS total FROM j)
SELECT marketing_channels, COUNT(*) AS cnt, ANY_VALUE(t.total) AS total,
       CAST(COUNT(*) AS DOUBLE) / ANY_VALUE(t.total) AS pct
FROM j, t GROUP BY marketing_channels
"""

ANSWER_SHARE_SQL = f"""
WITH {_CLEAN_SQL},
t AS (SELECT COUNT(*) AS total FROM clean),
qa AS (
  SELECT 'ingredients_expected' AS question, ingredients_expected AS answer FROM clean
  UNION ALL SELECT 'packaging_preference', packaging_preference FROM clean
  UNION ALL SELECT 'current_brands', current_brands FROM clean
  UNION ALL SELECT 'reasons_preventing_trying', reasons_preventing_trying FROM clean
  UNION ALL SELECT 'marketing_channels', marketing_channels FROM clean
)
SELECT question, answer, COUNT(*) AS cnt, ANY_VALUE(t.total) AS total,
       CAST(COUNT(*) AS DOUBLE) / ANY_VALUE(t.total) AS pct
FROM qa, t GROUP BY question, answer
"""

CHANNEL_EFFECTIVENESS_SQL = f"""
WITH {_CLEAN_SQL},
c AS (
  SELECT marketing_channels,
         COUNT(*) FILTER (WHERE heard_before = 'Yes' AND brand_perception = 'Positive') AS aware_positive,
         COUNT(*) FILTER (WHERE heard_before = 'Yes' AND brand_perception = 'Positive' AND current_brands = 'Zyphor') AS prefers
  FROM clean GROUP BY marketing_channels
),
t AS (SELECT SUM(aware_positive) AS apt, SUM(prefers) AS pt FROM c)
SELECT marketing_channels, aware_positive, CAST(apt AS BIGINT) AS aware_positive_total,
       CAST(aware_positive AS DOUBLE) / CAST(NULLIF(apt, 0) AS DOUBLE) AS aware_positive_frac,
       prefers, CAST(pt AS BIGINT) AS prefers_total,
       CAST(prefers AS DOUBLE) / CAST(NULLIF(pt, 0) AS DOUBLE) AS prefers_frac
FROM c, t
"""

BRAND_RATING_SQL = f"""
WITH {_CLEAN_SQL}
SELECT AVG(CASE WHEN brand_perception = 'Positive' THEN 5.0 WHEN brand_perception = 'Neutral' THEN 3.0 ELSE 1.0 END)::DOUBLE
       AS rating
FROM clean
"""

CITY_AWARENESS_SQL = f"""
WITH {_CLEAN_SQL}
SELECT ci.city_id, ci.city, ci.tier,
       COUNT(*) FILTER (WHERE c.heard_before = 'Yes') AS aware,
       COUNT(*) FILTER (WHERE c.heard_before = 'No') AS unaware
FROM clean c
JOIN survey_respondents r ON r.respondent_id = c.respondent_id
JOIN survey_cities ci ON ci.city_id = r.city_id
GROUP BY ci.city_id, ci.city, ci.tier
"""

PURCHASE_FACTORS_SQL = f"""
WITH {_CLEAN_SQL},
qa AS (
  SELECT 'purchase_location' AS question, purchase_location AS answer FROM clean
  UNION ALL SELECT 'typical_consumption_situations', typical_consumption_situations FROM clean
  UNION ALL SELECT 'packaging_preference', packaging_preference FROM clean
  UNION ALL SELECT 'limited_edition_packaging', limited_edition_packaging FROM clean
  UNION ALL SELECT 'price_range', price_range FROM clean
  UNION ALL SELECT 'interest_in_natural_or_organic', interest_in_natural_or_organic FROM clean
  UNION ALL SELECT 'ingredients_expected', ingredients_expected FROM clean
  UNION ALL SELECT 'health_concerns', health_concerns FROM clean
)
SELECT question, answer, COUNT(*) AS cnt FROM qa GROUP BY question, answer ORDER BY question, cnt DESC
"""

REASON_BY_BRAND_SQL = f"""
WITH {_CLEAN_SQL},
b AS (SELECT unnest(['Zyphor', 'Voltara', 'Kryx', 'Blazewave', 'Thundra', 'Fizzbolt', 'Other']) AS brand),
r AS (SELECT reasons_for_choosing_brands AS reason, COUNT(*) AS reason_total FROM clean GROUP BY 1)
SELECT r.reason, b.brand,
       (SELECT COUNT(*) FROM clean c
        WHERE c.reasons_for_choosing_brands IS NOT DISTINCT FROM r.reason AND c.current_brands = b.brand) AS cnt,
       r.reason_total
FROM r CROSS JOIN b
"""

CARDINALITY_PROFILE_SQL = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count FROM survey_responses" for c in PROFILE_COLUMNS
)

TASTE_BY_AGE_SQL = f"""
WITH {_CLEAN_SQL}
SELECT r.age, COUNT(*) AS responses, COUNT(c.taste_experience) AS rated, AVG(c.taste_experience)::DOUBLE AS mean_taste
FROM clean c JOIN survey_respondents r ON r.respondent_id = c.respondent_id
GROUP BY r.age
"""
