"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie every node to the smallest node among itself and its neighbours.

    ``links`` has one row per direction that takes part. The smallest neighbour is a
    minimum, combined in each task, so a node with very many links costs no more rows.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The columns ``node`` and ``component`` (smallest node reachable) of all linked nodes.

    ``links`` has two columns of one ordered type. Alternates two steps until nothing
    changes: tie larger neighbours to the smallest one, then tie smaller neighbours and the
    node itself to it. The number of rounds grows with the logarithm of the longest path.
    Each round is written to the checkpoint folder, so a lost executor repeats one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = _towards_smallest(large.where("a > b").distinct())
        links = (
            small.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(small.select("a", F.col("root").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
