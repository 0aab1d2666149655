"""Relational patterns: division and entity exclusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def covers_all(pairs: DataFrame, entity: str, item: str, universe: DataFrame, covered: str = "covered") -> DataFrame:
    """Entities paired with every item of ``universe`` (relational division).

    Pairs are de-duplicated and restricted to universe items, counted per entity (combined
    map-side) and compared with the one-row count of the universe.
    """
    items = universe.select(item).filter(F.col(item).isNotNull()).distinct()
    per_entity = (
        pairs.select(entity, item)
        .distinct()
        .join(items, item, "left_semi")
        .groupBy(entity)
        .agg(F.count(F.lit(1)).alias(covered))
    )
    universe_size = items.agg(F.count(F.lit(1))).scalar()
    return per_entity.filter(F.col(covered) == universe_size)


def exclude_entities(df: DataFrame, key: str, bad_rows: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` never occurs among ``bad_rows``: every row of an entity
    with a bad row is removed, good rows included. Keys are expected to be non-NULL."""
    return df.join(bad_rows.select(key).distinct(), key, "left_anti")
