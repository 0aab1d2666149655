"""Time-ordered patterns: threshold crossings, period growth, time to the Nth event and
rolling ratios.

Each one aggregates raw rows to one row per group and period first (a map-side combined
aggregation), and only then applies a window, so no window ever sorts raw rows of a hot
group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_crossing(
    df: DataFrame,
    group: Sequence[str],
    time: str,
    value: str,
    threshold,
    cumulative: str = "cumulative",
) -> DataFrame:
    """All rows of each group on the first ``time`` at which the group's running sum of
    ``value`` reaches ``threshold``; rows sharing a ``time`` share a running sum.

    Daily totals are aggregated first, the running sum is a window over those totals, and
    the one crossing time per group is joined back to the raw rows.
    """
    daily = df.groupBy(*group, time).agg(F.sum(value).alias("_period_total"))
    w = Window.partitionBy(*group).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn(cumulative, F.sum("_period_total").over(w))
    crossed = running.filter(F.col(cumulative) >= F.lit(threshold))
    first = crossed.groupBy(*group).agg(F.min(F.struct(time, cumulative)).alias("_first"))
    first = first.select(*group, F.col("_first").getField(time).alias(time), F.col("_first").getField(cumulative).alias(cumulative))
    return df.join(first, [*group, time], "inner")


def period_growth(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    total: str = "spend",
    previous: str = "prev_spend",
    growth: str = "growth_pct",
) -> DataFrame:
    """Per ``keys`` and ``period``: the summed ``value``, the sum of the latest earlier
    period the keys have (in time order), and the growth in percent as a double, NULL when
    the previous sum is NULL or 0."""
    per = df.groupBy(*keys, period).agg(F.sum(value).alias(total))
    w = Window.partitionBy(*keys).orderBy(period)
    per = per.withColumn(previous, F.lag(total, 1).over(w))
    return per.withColumn(
        growth,
        F.try_divide(
            (F.col(total) - F.col(previous)).cast("double") * F.lit(100.0),
            F.nullif(F.col(previous), F.lit(0)).cast("double"),
        ),
    )


def time_to_nth(df: DataFrame, group: Sequence[str], time: str, n: int) -> DataFrame:
    """Per group: the first ``time`` and the ``time`` of its ``n``-th row in time order.

    The ``n``-th row's time is the earliest time whose running row count reaches ``n``, so
    only per-time counts are windowed. Groups with fewer than ``n`` rows are left out.
    """
    counts = df.groupBy(*group, time).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*group).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_running", F.sum("_rows").over(w))
    return counts.groupBy(*group).agg(
        F.min(time).alias("first_time"),
        F.min(F.when(F.col("_running") >= F.lit(n), F.col(time))).alias("nth_time"),
    ).filter(F.col("nth_time").isNotNull())


def rolling_ratio(
    df: DataFrame,
    time: str,
    numerator: str | None,
    denominator: str,
    rows: int,
    num_out: str = "num",
    den_out: str = "den",
) -> DataFrame:
    """Per ``time``: the count of rows (``numerator=None``) or sum of ``numerator``, the sum
    of ``denominator``, their daily ratio and the ratio of their sums over this and the
    ``rows - 1`` previous observed times. The window runs over one row per time, so its
    single partition holds only the distinct times."""
    num_agg = F.count(F.lit(1)) if numerator is None else F.sum(numerator)
    per = df.groupBy(time).agg(num_agg.alias(num_out), F.sum(denominator).alias(den_out))
    w = Window.orderBy(time).rowsBetween(-(rows - 1), Window.currentRow)
    return per.withColumns(
        {
            "daily_ratio": F.try_divide(F.col(num_out).cast("double"), F.nullif(F.col(den_out), F.lit(0)).cast("double")),
            "rolling_ratio": F.try_divide(
                F.sum(num_out).over(w).cast("double"),
                F.nullif(F.sum(den_out).over(w), F.lit(0)).cast("double"),
            ),
        }
    )


def latest_before(df: DataFrame, history: DataFrame, by: Sequence[str], on: str, values: Sequence[str], prefix: str = "last_") -> DataFrame:
    """Add to each row the ``values`` of the latest ``history`` row with equal ``by`` and an
    earlier ``on``, and that row's ``on``, named with ``prefix``; NULL where there is none.

    Both sides are sorted together once, so no row is paired with more than one of the other
    side. Aggregate ``df`` first if many of its rows share their ``by`` values.
    """
    past = history.select(*by, on, F.struct(on, *values).alias("_past"))
    both = df.withColumn("_asked", F.lit(1)).unionByName(past, allowMissingColumns=True)
    order = Window.partitionBy(*by).orderBy(on, F.col("_asked").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_past", F.last("_past", ignorenulls=True).over(order)).filter("_asked = 1")
    return found.select(*df.columns, *(F.col("_past").getField(c).alias(f"{prefix}{c}") for c in [*values, on]))
