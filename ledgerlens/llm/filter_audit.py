"""How quality filters that run one after the other depend on each other's order.

Documents that fail the same filters behave alike in every order, so they are counted in
cells, one for each part of the corpus and set of failed filters. Each cell then folds over
all orders of the filters: at every step it gives a struct of counts, weighted with the
cell's documents, and the structs of a part's cells are added up place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_table

COUNTS = ["kept", "removed", "redundant", "unique_fails"]


def count_by_order(cells: DataFrame, filters: str, losses: list[str]) -> DataFrame:
    """What every filter removes in every order of the filters.

    ``cells`` has ``part``, ``failed`` (a number whose bit i says whether the i-th of the
    one-letter ``filters`` fails), ``n`` documents and one count for each name in ``losses``.
    Gives one row for each part, ``filter_order`` and ``step``, with the documents kept after
    the step, removed by it, ``redundant`` (failing, but removed before), failing this filter
    alone, and removed of each loss as ``<name>_lost``. ``shapley`` adds up what the filter
    removes in all orders. There are n! orders, so this suits some six filters at most.
    """
    orders = F.lit([list(order) for order in permutations(range(len(filters)))])

    def fails(i: Column) -> Column:
        return F.getbit("failed", i) == 1

    def steps(order: Column) -> Column:
        name = F.array_join(F.transform(order, lambda i: F.substring(F.lit(filters), i + 1, F.lit(1))), "")

        def step(i: Column, nth: Column) -> Column:
            gone = F.aggregate(F.slice(order, 1, nth), F.lit(False), lambda gone, before: gone | fails(before))
            removed = fails(i) & ~gone
            counts = {
                "kept": ~gone & ~fails(i),
                "removed": removed,
                "redundant": gone & fails(i),
                "unique_fails": fails(i) & (F.bit_count("failed") == 1),
            }
            return F.struct(
                name.alias("filter_order"),
                (nth + 1).alias("step"),
                *(F.when(counts[c], F.col("n")).otherwise(0).alias(c) for c in COUNTS),
                *(F.when(removed, F.col(c)).otherwise(0).alias(f"{c}_lost") for c in losses),
            )

        return F.transform(order, step)

    weighted = cells.select("part", F.inline(F.flatten(F.transform(orders, steps))))
    added = weighted.groupBy("part", "filter_order", "step").agg(
        *(F.sum(c).alias(c) for c in [*COUNTS, *(f"{c}_lost" for c in losses)])
    )
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return added.withColumn("shapley", F.sum("removed").over(own))


def failed_text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Filters on one text: too few words, too many repeated ones, too many capitals, code signs."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents by language and failed filters, with the good and the toxic ones among them.

    The filters are those of `failed_text_filters` and ``E``: a document with a smaller id has
    the same text. ``docs`` has ``doc_id``, ``text`` (null: empty) and ``lang`` (null: the
    part ``''``). Rows with one id don't count as copies of each other, and rows without an id
    neither are copies nor have any. A document without a label is neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
    )
    bits = failed_text_filters(F.col("text"), F.col("words"))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(bits.values())), F.lit(0))
    checked = split.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(
        *(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic")))
    )
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = (
        checked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    )
    # copies that are alike in all else become one row, with the number of rows that hold the smallest id
    alike = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("no_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
    )
    first = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("no_id") + F.when(F.col("first.doc_id") == first, F.col("first.n")).otherwise(0)
    copied = F.col("failed") + F.lit(1 << len(bits))
    both = F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct(copied.alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
    )
    return (
        alike.withColumn("originals", originals)
        .select("part", "good", "toxic", F.inline(both))
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), *(F.sum(F.col(c) * F.col("n")).alias(c) for c in ("good", "toxic")))
        .where("n > 0")
    )


def run_audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents, in all 120 orders."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    cells = filter_cells(docs, read_table(spark, folder, "labels"))
    return count_by_order(cells, "ABCDE", ["good", "toxic"])
