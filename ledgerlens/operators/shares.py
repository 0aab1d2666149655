"""Shares of a total.

A grand total is a one-row aggregate used as a scalar subquery rather than
``SUM(x) OVER ()``: an empty window pulls every row into a single task, while the
aggregate is combined map-side and its single value is inlined into the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _value_agg(value: Column | str | None) -> Column:
    if value is None:
        return F.count(F.lit(1))
    return F.sum(F.col(value) if isinstance(value, str) else value)


def attach_grand_total(grouped: DataFrame, total: DataFrame) -> DataFrame:
    """Add each column of the one-row aggregate ``total`` to every row of ``grouped`` as a
    scalar subquery (evaluated once, no join)."""
    return grouped.withColumns({c: total.select(c).scalar() for c in total.columns})


def share_of_total(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str | None = None,
    within: Sequence[str] = (),
    out: str = "cnt",
    total: str = "total",
    pct: str = "pct",
    scale: float = 1.0,
    digits: int | None = None,
) -> DataFrame:
    """Per ``keys``: ``out`` (count of rows, or sum of ``value``), the ``total`` over the
    ``within`` group (or all rows) and ``pct = scale * out / total`` as a double.

    Totals are windows on the already aggregated rows, so they never span raw rows and the
    input is read once.
    """
    grouped = df.groupBy(*keys).agg(_value_agg(value).alias(out))
    grouped = grouped.withColumn(total, F.sum(out).over(Window.partitionBy(*within)))
    return grouped.withColumn(pct, ratio_column(F.col(out), F.col(total), scale, digits))


def ratio_column(numerator: Column, denominator: Column, scale: float = 1.0, digits: int | None = None) -> Column:
    """``scale * numerator / denominator`` as a double, NULL for a zero denominator.

    With ``digits`` the ratio is rounded half-up in exact decimal arithmetic first, so a
    value such as 12.345 rounds to 12.35 regardless of its binary representation.
    """
    if digits is None:
        return F.try_divide(F.lit(scale) * numerator.cast("double"), denominator.cast("double"))
    exact = F.try_divide(
        numerator.cast("decimal(24,4)") * F.lit(Decimal(str(scale))),
        F.nullif(denominator.cast("decimal(24,4)"), F.lit(Decimal("0"))),
    )
    return F.round(exact, digits).cast("double")


def conditional_share(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    cond: Column,
    part: str = "part",
    whole: str = "whole",
    pct: str = "pct",
    scale: float = 100.0,
) -> DataFrame:
    """Per ``keys``: the sum of ``value`` over rows meeting ``cond`` and over all rows, and
    their ratio. One aggregation pass; groups whose conditional sum is NULL are dropped."""
    grouped = df.groupBy(*keys).agg(
        F.sum(F.when(cond, F.col(value))).alias(part),
        F.sum(value).alias(whole),
    )
    return grouped.filter(F.col(part).isNotNull()).withColumn(
        pct, F.try_divide(F.lit(scale) * F.col(part).cast("double"), F.col(whole).cast("double"))
    )
