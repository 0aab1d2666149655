"""Data-quality audits: repeated keys, orphan codes, column rules and repeated rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ids import assign_consecutive_ids


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key values held by more than one row, with their row counts (combined map-side)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, count_col: str = "n") -> DataFrame:
    """Non-NULL values of ``child_col`` with no equal ``parent_col`` value, and their row counts.

    The child side is aggregated to one row per value before the anti join, so the join
    sees distinct codes only.
    """
    codes = (
        child.filter(F.col(child_col).isNotNull())
        .groupBy(child_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    keys = parent.select(F.col(parent_col).alias(child_col)).filter(F.col(child_col).isNotNull())
    return codes.join(keys, child_col, "left_anti")


def column_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with the number of rows for which the rule's condition is true.

    All rules are counted in a single pass; NULL conditions count as no violation.
    """
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, violations)")


def duplicate_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    rownum: str = "rownum",
) -> DataFrame:
    """Every row after the first of its key, numbered 2, 3, ... in ``order`` within the key.

    Rows are given global consecutive ids in (key, order) order; a row's number within its
    key is its id minus the key's first id plus one. A key holding a large share of the
    rows is spread over several range partitions instead of one window task. Rows of keys
    that occur once are left out before anything is sorted.
    """
    repeated = duplicate_keys(df, key).select(*key)
    with_ids = assign_consecutive_ids(df.join(repeated, list(key), "left_semi"), [*key, *order], start=0, id_col="_gid")
    firsts = with_ids.groupBy(*key).agg(F.min("_gid").alias("_first"))
    numbered = with_ids.join(firsts, list(key)).withColumn(
        rownum, (F.col("_gid") - F.col("_first") + F.lit(1)).cast("int")
    )
    return numbered.filter(F.col(rownum) > 1).drop("_gid", "_first")
