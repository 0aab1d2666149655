"""Consecutive integer ids in a global order, as an auto-increment key would give.

``row_number()`` over an unpartitioned window would move every row into one task. Here
the rows are range-partitioned by a global sort and checkpointed so the layout is fixed,
each partition's row count is taken (one row per partition), the running offsets of
those counts are broadcast (their size is the partition count), and a row's id is its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def assign_consecutive_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    start: int = 1,
    id_col: str = "id",
    checkpoint: bool = True,
) -> DataFrame:
    """Add ``id_col`` = ``start``, ``start + 1``, ... following ``order`` without gaps.

    Rows equal in ``order`` are numbered in stored order: a stored-position tie-breaker
    lets the range sort split even a huge group of identical rows over many tasks.
    """
    ordered = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie")
    if checkpoint:
        ensure_checkpoint_dir(df.sparkSession)
        ordered = ordered.checkpoint(eager=True)
    positioned = ordered.withColumns(
        {
            "_pid": F.spark_partition_id(),
            "_pos": F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        }
    )
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    return (
        positioned.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )
