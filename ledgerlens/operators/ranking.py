"""Top-k, top-N per group and extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as TakeOrderedAndProject: each task keeps
    its own top ``n`` and only those reach the final merge)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "drank"
) -> DataFrame:
    """Rows whose dense rank within ``group`` is at most ``n``; ties are kept.

    The rank filter is planned with a per-partition group limit, so each task discards
    rows beyond the cut before the shuffle-side window runs.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= n)


def group_extremes(
    df: DataFrame, group: Sequence[str], label: str, value: str, high: str = "highest", low: str = "lowest"
) -> DataFrame:
    """Per group, the label with the largest and the smallest value.

    Uses ``max``/``min`` of ``struct(value, label)``: among equal values the largest takes
    the alphabetically last label and the smallest the first. One aggregation, no window.
    """
    return df.groupBy(*group).agg(
        F.max(F.struct(F.col(value), F.col(label))).getField(label).alias(high),
        F.min(F.struct(F.col(value), F.col(label))).getField(label).alias(low),
    )
