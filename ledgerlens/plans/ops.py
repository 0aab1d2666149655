"""Operations analytics: review throughput of the job review log, and engagement,
growth and retention from the product event log.

Weeks are Sunday-based weeks of the calendar year of the UTC date (days before the
first Sunday are week 0). Distinct-user counts are exact by default; the ``_approx``
variants use HyperLogLog++ sketches that merge map-side for logs too large for exact
distinct counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import sunday_week, utc_date, week_start
from ledgerlens.operators.quality import duplicate_keys as _duplicate_keys
from ledgerlens.operators.quality import duplicate_rows as _duplicate_rows
from ledgerlens.operators.shares import share_of_total
from ledgerlens.operators.temporal import rolling_ratio
from ledgerlens.sources.tables import load

REVIEW_COLUMNS = ["job_id", "actor_id", "event", "language", "time_spent", "org", "ds"]
DEFAULT_ROW_ORDER = ["ds", "actor_id", "event", "language", "time_spent", "org"]

# Email actions of the email log; the first two count as sent emails.
SENT_ACTIONS = ["sent_weekly_digest", "sent_reengagement_email"]
OPEN_ACTION = "email_open"
CLICK_ACTION = "email_clickthrough"

# Events of the sign-up flow, in order, and the funnel column that counts their users.
SIGNUP_STEPS = {
    "create_user": "created",
    "enter_email": "entered_email",
    "enter_info": "entered_info",
    "complete_signup": "completed",
}


def _date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def _in_range(df: DataFrame, start, end, col: str = "ds") -> DataFrame:
    if start is not None:
        df = df.filter(F.col(col) >= F.lit(_date(start)))
    if end is not None:
        df = df.filter(F.col(col) <= F.lit(_date(end)))
    return df


# ---------------------------------------------------------------- job reviews


def review_rate(jobs: DataFrame, start="2020-11-01", end="2020-11-30") -> DataFrame:
    """Reviews, hours spent, reviews per hour and hours per review over a ds range."""
    agg = _in_range(jobs, start, end).agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.sum("time_spent").cast("double") / F.lit(3600.0)).alias("hours"),
    )
    return agg.select(
        "reviews",
        "hours",
        F.try_divide(F.col("reviews").cast("double"), F.nullif("hours", F.lit(0.0))).alias("jobs_per_hour"),
        F.try_divide(F.col("hours"), F.nullif("reviews", F.lit(0)).cast("double")).alias("hours_per_job"),
    )


def rolling_throughput(jobs: DataFrame, days: int = 7) -> DataFrame:
    """Per ds: reviews, time spent, daily throughput and throughput over the last ``days``
    observed days (ratio of sums)."""
    r = rolling_ratio(jobs, "ds", None, "time_spent", days, num_out="reviews", den_out="total_time")
    return r.select(
        "ds", "reviews", F.col("total_time").cast("long").alias("total_time"),
        F.col("daily_ratio").alias("daily_throughput"), F.col("rolling_ratio").alias("rolling_throughput"),
    )


def language_share(jobs: DataFrame, start=None, end=None) -> DataFrame:
    """Each language's count and percentage share (2 places) of reviews in the range."""
    return share_of_total(_in_range(jobs, start, end), ["language"], scale=100.0, digits=2).select(
        "language", "cnt", "total", "pct"
    )


def duplicate_keys(jobs: DataFrame, key: Sequence[str] = ("job_id",)) -> DataFrame:
    """Key values of the review log held by more than one row, with their counts."""
    return _duplicate_keys(jobs, list(key))


def duplicate_rows(
    jobs: DataFrame, key: Sequence[str] = ("job_id",), order: Sequence[str] = tuple(DEFAULT_ROW_ORDER)
) -> DataFrame:
    """Every review row after its key's first in ``order``, with its position."""
    return _duplicate_rows(jobs.select(*REVIEW_COLUMNS), list(key), list(order)).select(*REVIEW_COLUMNS, "rownum")


# ---------------------------------------------------------------- product events


def with_week(events: DataFrame, ts: str = "occurred_at") -> DataFrame:
    """Add the UTC date's calendar ``year`` and Sunday-based ``week``."""
    d = utc_date(ts)
    return events.withColumns({"year": F.year(d).cast("int"), "week": sunday_week(d)})


def _logins(events: DataFrame) -> DataFrame:
    return events.filter((F.col("event_type") == "engagement") & (F.col("event_name") == "login"))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users with an engagement login per year and week, labelled 'week - year'."""
    return (
        with_week(_logins(events))
        .groupBy("year", "week")
        .agg(F.countDistinct("user_id").alias("active_users"))
        .select(
            "year", "week",
            F.concat_ws(" - ", F.col("week").cast("string"), F.col("year").cast("string")).alias("week_label"),
            "active_users",
        )
    )


def weekly_active_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users with an engagement login per year and week."""
    return (
        with_week(_logins(events))
        .groupBy("year", "week")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_est"))
    )


def activations(events: DataFrame) -> DataFrame:
    """Each user's activation time: the earliest completed signup."""
    return (
        events.filter((F.col("event_type") == "signup_flow") & (F.col("event_name") == "complete_signup"))
        .groupBy("user_id")
        .agg(F.min("occurred_at").alias("activated_at"))
    )


def user_growth(events: DataFrame) -> DataFrame:
    """Newly activated users per year and week and their running total in time order.

    The running total is a window over the weekly rows only.
    """
    weekly = with_week(activations(events), "activated_at").groupBy("year", "week").agg(
        F.count(F.lit(1)).alias("new_users")
    )
    w = Window.orderBy("year", "week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("cumulative_users", F.sum("new_users").over(w).cast("long"))


def signup_funnel(events: DataFrame) -> DataFrame:
    """Per sign-up week, the users who reached each step of the sign-up flow.

    A user counts in the week of their earliest 'create_user' row and reaches a step with any
    row of it, in whatever order. Rows without a user are left out.
    """

    def reached(step: str) -> Column:
        return F.coalesce(F.bool_or(F.col("event_name") == step), F.lit(False))

    users = (
        events.filter((F.col("event_type") == "signup_flow") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(F.when(F.col("event_name") == "create_user", F.col("occurred_at"))).alias("created_at"),
            *(reached(step).alias(step) for step in SIGNUP_STEPS),
        )
        .filter("create_user")
    )
    weekly = users.groupBy(week_start(utc_date("created_at")).alias("week_start")).agg(
        *(F.count_if(F.col(step)).alias(name) for step, name in SIGNUP_STEPS.items())
    )
    return weekly.withColumn("completion_pct", F.lit(100.0) * F.col("completed") / F.col("created"))


def cohort_retention(events: DataFrame, year: int = 2024, week: int = 5, offset: int = 1) -> DataFrame:
    """For users who completed signup in (year, week): the number of distinct weeks with
    engagement (1 when none) and whether they engaged ``offset`` weeks after signing up.

    Engagement is reduced to distinct (user, week_start) pairs and restricted to the
    cohort with a semi join before any per-user aggregation.
    """
    signups = with_week(
        events.filter((F.col("event_type") == "signup_flow") & (F.col("event_name") == "complete_signup"))
    ).filter((F.col("year") == year) & (F.col("week") == week))
    cohort = signups.groupBy("user_id").agg(F.min("occurred_at").alias("_signup_at"))
    cohort = cohort.withColumn("_target", F.date_add(week_start(utc_date("_signup_at")), 7 * offset))
    engaged = (
        events.filter(F.col("event_type") == "engagement")
        .join(cohort.select("user_id"), "user_id", "left_semi")
        .select("user_id", week_start(utc_date("occurred_at")).alias("_ws"))
        .distinct()
    )
    per_user = (
        engaged.join(cohort.select("user_id", "_target"), "user_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_weeks"),
            F.max((F.col("_ws") == F.col("_target")).cast("int")).alias("_retained"),
        )
    )
    return cohort.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("_weeks", F.lit(1)).cast("long").alias("weeks_joined"),
        F.coalesce("_retained", F.lit(0)).cast("int").alias("retained"),
    )


def device_engagement(events: DataFrame) -> DataFrame:
    """Distinct engaged users per year, week and device (NULL device its own group)."""
    return (
        with_week(events.filter(F.col("event_type") == "engagement"))
        .groupBy("year", "week", "device")
        .agg(F.countDistinct("user_id").alias("engaged_users"))
    )


def email_rates(email_log: DataFrame) -> DataFrame:
    """Sent, opened and clicked emails, and open and click-through rates as percentages of
    sent emails (NULL when nothing was sent). ``email_log`` has one ``action`` per row."""
    agg = email_log.agg(
        F.count_if(F.col("action").isin(SENT_ACTIONS)).alias("sent"),
        F.count_if(F.col("action") == OPEN_ACTION).alias("opens"),
        F.count_if(F.col("action") == CLICK_ACTION).alias("clicks"),
    )
    sent = F.nullif(F.col("sent"), F.lit(0)).cast("double")
    return agg.withColumns(
        {
            "open_rate": F.try_divide(F.lit(100.0) * F.col("opens").cast("double"), sent),
            "click_rate": F.try_divide(F.lit(100.0) * F.col("clicks").cast("double"), sent),
        }
    )


def email_outcomes(email_log: DataFrame) -> DataFrame:
    """Each distinct sent email with its first open and its first click.

    An open or click belongs to the user's latest send at or before it, to each of them if
    several share that time. The latest send is looked for within a user's day first and then
    among the latest sends of earlier days, so one very active account is spread over tasks.
    """
    sent = F.col("action").isin(SENT_ACTIONS)
    log = email_log.select("user_id", "occurred_at", "action", "user_type").dropDuplicates()
    log = log.withColumn("_day", utc_date("occurred_at"))
    so_far = Window.partitionBy("user_id", "_day").orderBy("occurred_at")
    so_far = so_far.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = [
        F.min(F.when(F.col("action") == action, F.col("occurred_at"))).alias(name)
        for action, name in ((OPEN_ACTION, "opened_at"), (CLICK_ACTION, "clicked_at"))
    ]
    same_day = (
        log.withColumn("sent_at", F.max(F.when(sent, F.col("occurred_at"))).over(so_far))
        .groupBy("user_id", "_day", "sent_at")
        .agg(*answers)
    )
    before_first = F.col("sent_at").isNull()
    days = same_day.groupBy("user_id", "_day").agg(
        F.max("sent_at").alias("_latest"),
        F.min(F.when(before_first, F.col("opened_at"))).alias("opened_at"),
        F.min(F.when(before_first, F.col("clicked_at"))).alias("clicked_at"),
    )
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    later_day = days.select("user_id", F.max("_latest").over(earlier).alias("sent_at"), "opened_at", "clicked_at")
    outcomes = (
        same_day.drop("_day")
        .unionByName(later_day)
        .groupBy("user_id", "sent_at")
        .agg(F.min("opened_at").alias("opened_at"), F.min("clicked_at").alias("clicked_at"))
    )
    return (
        log.filter(sent)
        .withColumnRenamed("occurred_at", "sent_at")
        .join(outcomes, ["user_id", "sent_at"], "left")
        .select("user_id", "sent_at", "action", "user_type", "opened_at", "clicked_at")
    )


# ---------------------------------------------------------------- jobs on a folder of tables


def _jobs(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "job_reviews")


def _events(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "product_events")


def run_review_rate(spark: SparkSession, base: str, start="2020-11-01", end="2020-11-30") -> DataFrame:
    return review_rate(_jobs(spark, base), start, end)


def run_rolling_throughput(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    return rolling_throughput(_jobs(spark, base), days)


def run_language_share(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return language_share(_jobs(spark, base), start, end)


def run_duplicate_keys(spark: SparkSession, base: str, key: Sequence[str] = ("job_id",)) -> DataFrame:
    return duplicate_keys(_jobs(spark, base), key)


def run_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_rows(_jobs(spark, base))


def run_weekly_active_users(spark: SparkSession, base: str) -> DataFrame:
    return weekly_active_users(_events(spark, base))


def run_weekly_active_users_approx(spark: SparkSession, base: str) -> DataFrame:
    return weekly_active_users_approx(_events(spark, base))


def run_user_growth(spark: SparkSession, base: str) -> DataFrame:
    return user_growth(_events(spark, base))


def run_signup_funnel(spark: SparkSession, base: str) -> DataFrame:
    return signup_funnel(load(spark, base, "product_events"))


def run_email_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return email_outcomes(load(spark, base, "email_events"))


def run_cohort_retention(spark: SparkSession, base: str, year: int = 2024, week: int = 5, offset: int = 1) -> DataFrame:
    return cohort_retention(_events(spark, base), year, week, offset)


def run_device_engagement(spark: SparkSession, base: str) -> DataFrame:
    return device_engagement(_events(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UTC_DATE = "CAST(timezone('UTC', occurred_at) AS DATE)"
_WEEK = f"CAST(floor((dayofyear({_UTC_DATE}) + 6 - dayofweek({_UTC_DATE})) / 7) AS INTEGER)"
_YEAR = f"CAST(year({_UTC_DATE}) AS INTEGER)"
_WEEK_START = f"({_UTC_DATE} - CAST(dayofweek({_UTC_DATE}) AS INTEGER))"

REVIEW_RATE_SQL = """
WITH a AS (
  SELECT COUNT(*) AS reviews, CAST(SUM(time_spent) AS DOUBLE) / 3600.0 AS hours
  FROM job_reviews WHERE ds BETWEEN DATE '2020-11-01' AND DATE '2020-11-30'
)
SELECT reviews, hours, CAST(reviews AS DOUBLE) / NULLIF(hours, 0) AS jobs_per_hour,
       hours / CAST(NULLIF(reviews, 0) AS DOUBLE) AS hours_per_job
FROM a
"""

ROLLING_THROUGHPUT_SQL = """
WITH d AS (SELECT ds, COUNT(*) AS reviews, CAST(SUM(time_spent) AS BIGINT) AS total_time FROM job_reviews GROUP BY ds)
SELECT ds, reviews, total_time,
       CAST(reviews AS DOUBLE) / CAST(NULLIF(total_time, 0) AS DOUBLE) AS daily_throughput,
       CAST(SUM(reviews) OVER w AS DOUBLE) / CAST(NULLIF(SUM(total_time) OVER w, 0) AS DOUBLE) AS rolling_throughput
FROM d
WINDOW w AS (ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

LANGUAGE_SHARE_SQL = """
SELECT language, COUNT(*) AS cnt, (SELECT COUNT(*) FROM job_reviews) AS total,
       CAST((2 * 10000 * COUNT(*) + (SELECT COUNT(*) FROM job_reviews)) // (2 * (SELECT COUNT(*) FROM job_reviews))
            AS DOUBLE) / 100.0 AS pct
FROM job_reviews GROUP BY language
"""

DUPLICATE_KEYS_SQL = "SELECT job_id, COUNT(*) AS n FROM job_reviews GROUP BY job_id HAVING COUNT(*) > 1"

DUPLICATE_ROWS_SQL = """
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY ds, actor_id, event, language, time_spent, org)
                 AS INTEGER) AS rownum
  FROM job_reviews
) WHERE rownum > 1
"""

WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT {_YEAR} AS year, {_WEEK} AS week, CAST({_WEEK} AS VARCHAR) || ' - ' || CAST({_YEAR} AS VARCHAR) AS week_label,
       COUNT(DISTINCT user_id) AS active_users
FROM product_events WHERE event_type = 'engagement' AND event_name = 'login'
GROUP BY 1, 2, 3
"""

USER_GROWTH_SQL = f"""
WITH a AS (
  SELECT user_id, MIN(occurred_at) AS occurred_at FROM product_events
  WHERE event_type = 'signup_flow' AND event_name = 'complete_signup' GROUP BY user_id
),
w AS (SELECT {_YEAR} AS year, {_WEEK} AS week, COUNT(*) AS new_users FROM a GROUP BY 1, 2)
SELECT year, week, new_users,
       CAST(SUM(new_users) OVER (ORDER BY year, week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS cumulative_users
FROM w
"""

COHORT_RETENTION_SQL = f"""
WITH s AS (
  SELECT user_id, MIN(occurred_at) AS occurred_at FROM product_events
  WHERE event_type = 'signup_flow' AND event_name = 'complete_signup' AND {_YEAR} = 2024 AND {_WEEK} = 5
  GROUP BY user_id
),
c AS (SELECT user_id, {_WEEK_START} + 7 AS target FROM s),
e AS (SELECT DISTINCT user_id, {_WEEK_START} AS ws FROM product_events WHERE event_type = 'engagement')
SELECT c.user_id,
       CAST(CASE WHEN COUNT(e.ws) = 0 THEN 1 ELSE COUNT(e.ws) END AS BIGINT) AS weeks_joined,
       CAST(COALESCE(MAX(CASE WHEN e.ws = c.target THEN 1 ELSE 0 END), 0) AS INTEGER) AS retained
FROM c LEFT JOIN e ON e.user_id = c.user_id
GROUP BY c.user_id
"""

DEVICE_ENGAGEMENT_SQL = f"""
SELECT {_YEAR} AS year, {_WEEK} AS week, device, COUNT(DISTINCT user_id) AS engaged_users
FROM product_events WHERE event_type = 'engagement' GROUP BY 1, 2, 3
"""

SIGNUP_FUNNEL_SQL = """
WITH u AS (
  SELECT user_id, MIN(occurred_at) FILTER (WHERE event_name = 'create_user') AS created_at,
         COUNT(*) FILTER (WHERE event_name = 'create_user') AS a, COUNT(*) FILTER (WHERE event_name = 'enter_email') AS b,
         COUNT(*) FILTER (WHERE event_name = 'enter_info') AS c, COUNT(*) FILTER (WHERE event_name = 'complete_signup') AS d
  FROM product_events WHERE event_type = 'signup_flow' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER) AS week_start, COUNT(*) AS created,
       COUNT(*) FILTER (WHERE b > 0) AS entered_email, COUNT(*) FILTER (WHERE c > 0) AS entered_info,
       COUNT(*) FILTER (WHERE d > 0) AS completed, 100.0 * COUNT(*) FILTER (WHERE d > 0) / CAST(COUNT(*) AS DOUBLE) AS completion_pct
FROM u WHERE a > 0 GROUP BY 1
"""

EMAIL_OUTCOMES_SQL = """
WITH sends AS (
  SELECT DISTINCT user_id, occurred_at AS sent_at, action, user_type FROM email_events
  WHERE action IN ('sent_weekly_digest', 'sent_reengagement_email')
),
answers AS (
  SELECT e.user_id, e.occurred_at, e.action, MAX(s.sent_at) AS sent_at
  FROM email_events e JOIN sends s ON s.user_id = e.user_id AND s.sent_at <= e.occurred_at
  WHERE e.action IN ('email_open', 'email_clickthrough') GROUP BY ALL
)
SELECT s.user_id, s.sent_at, s.action, s.user_type,
       MIN(a.occurred_at) FILTER (WHERE a.action = 'email_open') AS opened_at,
       MIN(a.occurred_at) FILTER (WHERE a.action = 'email_clickthrough') AS clicked_at
FROM sends s LEFT JOIN answers a ON a.user_id = s.user_id AND a.sent_at = s.sent_at
GROUP BY ALL
"""
