"""Catching sales deliveries whose quantities are off by a factor.

Fixed rules accept any quantity above 0, so a delivery in the wrong unit passes them. Here
every delivery leaves a quantile sketch of its quantities, a few kilobytes that merge with
others, and is compared with the sketches of all deliveries before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.loads import table_exists
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import load

SKETCH_SIZE = 800  # quantiles are off by half a percent of the rows or less, nearly always
SUMMARY_SCHEMA = "delivery_no int, n_lines long, sketch binary"


def summarise_deliveries(deliveries: DataFrame) -> DataFrame:
    """The number of lines with a quantity in each delivery, and a sketch of their quantities.

    Lines repeated within a delivery count once.
    """
    lines = deliveries.filter("sold_quantity is not null").dropDuplicates(["line_id", "delivery_no"])
    return lines.groupBy("delivery_no").agg(
        F.count("*").alias("n_lines"), F.kll_sketch_agg_bigint("sold_quantity", SKETCH_SIZE).alias("sketch")
    )


def store_summaries(spark: SparkSession, deliveries: DataFrame, target: str) -> DataFrame:
    """Append the summaries of deliveries that have none at ``target`` yet, and return all of them."""
    if table_exists(spark, target):
        stored = spark.read.schema(SUMMARY_SCHEMA).parquet(target)
        deliveries = deliveries.join(stored.select("delivery_no"), "delivery_no", "left_anti")
    summarise_deliveries(deliveries).coalesce(1).write.mode("append").parquet(target)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(target)


def delivery_drift(summaries: DataFrame, factor: int = 3) -> DataFrame:
    """Median and 90th percentile of each delivery's quantities beside those of all earlier deliveries.

    ``shifted`` is set if one of them is more than ``factor`` times higher or lower than before.
    """
    before = Window.orderBy("delivery_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = summaries.withColumn("earlier", F.kll_merge_agg_bigint("sketch").over(before))
    has_earlier = F.row_number().over(Window.orderBy("delivery_no")) > 1
    earlier = earlier.withColumn("earlier", F.when(has_earlier, F.col("earlier")))

    def quantile(sketch: str, rank: float):
        return F.when(F.col(sketch).isNotNull(), F.kll_sketch_get_quantile_bigint(sketch, F.lit(rank)))

    found = earlier.select(
        "delivery_no", "n_lines",
        quantile("sketch", 0.5).alias("median"), quantile("sketch", 0.9).alias("p90"),
        quantile("earlier", 0.5).alias("earlier_median"), quantile("earlier", 0.9).alias("earlier_p90"),
    )

    def moved(now: str, then: str):
        return (F.col(now) > factor * F.col(then)) | (factor * F.col(now) < F.col(then))

    shifted = moved("median", "earlier_median") | moved("p90", "earlier_p90")
    return found.withColumn("shifted", F.coalesce(shifted, F.lit(False)))


def run_delivery_drift(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    target = target or f"{fresh_dir(spark, 'delivery_summaries')}/table"
    return delivery_drift(store_summaries(spark, load(spark, base, "sales_deliveries"), target))
