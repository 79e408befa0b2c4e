"""Versions of products from their daily captures, kept in one durable table.

A capture is what a shop's page said about a product on a day. Runs can arrive in any
order, and a late one may stand between two captures that looked like one unchanged version. The
table therefore keeps with each version the days it was seen on and where each day's capture
came from. To merge a run, the versions of its products are taken apart into captures,
the best capture of each day is chosen again, and versions are formed anew. The result only depends on
which captures were merged, never on their order, and merging a run again changes nothing.

The table is partitioned by a hash of the product, so a run only rewrites the parts that hold its products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import fresh_dir
from vitrine.sources.tables import exists, keep_best

PRODUCT = ["domain_url", "product_url"]
VALUES = ["sku", "title", "brand", "end_category", "price", "stock"]
PARTS = 64

CAPTURES = ("domain_url string, product_url string, " + "".join(f"{v} string, " for v in VALUES)
            + "day date, staged boolean, fetched_at timestamp_ntz, page_id long")
VERSIONS = ("domain_url string, product_url string, valid_from date, last_seen date, valid_to date, "
            + "".join(f"{v} string, " for v in VALUES)
            + "captures array<struct<day: date, staged: boolean, fetched_at: timestamp_ntz, page_id: bigint>>, part int")


def _preference() -> Column:
    """Least for the capture that counts on a day: a staged page before an earlier catalog row, the
    latest fetch first (without a time last, ties to the larger page_id), then the least values."""
    return F.struct(
        (~F.col("staged")).alias("earlier"), F.col("fetched_at").isNull().alias("untimed"),
        F.expr("timestamp_ntz'1970-01-01' - fetched_at").alias("age"), (-F.col("page_id")).alias("page"),
        "sku", "title", "price", "stock", "brand", "end_category")


def daily_captures(captures: DataFrame) -> DataFrame:
    """The capture that counts for each product and day."""
    return keep_best(captures, [*PRODUCT, "day"], _preference(), largest=False)


def form_versions(daily: DataFrame) -> DataFrame:
    """Versions of ``daily`` captures: a new one starts wherever a value differs from the capture before."""
    by_day = Window.partitionBy(*PRODUCT).orderBy("day")
    values = F.struct(*VALUES)
    starts = ~F.lag(values).over(by_day).eqNullSafe(values)
    numbered = daily.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(by_day))
    seen = F.struct("day", "staged", "fetched_at", "page_id")
    versions = numbered.groupBy(*PRODUCT, "version", *VALUES).agg(
        F.min("day").alias("valid_from"), F.max("day").alias("last_seen"), F.sort_array(F.collect_list(seen)).alias("captures"))
    following = F.lead("valid_from").over(Window.partitionBy(*PRODUCT).orderBy("version"))
    return versions.select(*PRODUCT, "valid_from", "last_seen", following.alias("valid_to"), *VALUES, "captures")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The table under ``path``; empty when nothing was merged yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], VERSIONS)
    return spark.read.schema(VERSIONS).parquet(path)


def merge_captures(captures: DataFrame, path: str, parts: int = PARTS) -> None:
    """Merge ``captures`` into the version table under ``path``, which is made when missing.

    Parts without a product of this run are neither read nor written. The new parts are complete before
    they replace the old ones, and a merge that failed on the way can be run again.
    """
    spark = captures.sparkSession
    run = daily_captures(captures).withColumn("part", F.pmod(F.xxhash64(*PRODUCT), F.lit(parts)).cast("int"))
    staged = fresh_dir(spark, "run-captures")
    run.write.parquet(staged)
    run = spark.read.schema(run.schema).parquet(staged)
    touched = [row.part for row in run.select("part").distinct().collect()]  # at most ``parts``
    if not touched:
        return
    held = read_versions(spark, path).where(F.col("part").isin(touched)).select(*PRODUCT, *VALUES, "part", F.inline("captures"))
    merged = daily_captures(held.unionByName(run))
    versions = form_versions(merged.drop("part")).withColumn("part", F.pmod(F.xxhash64(*PRODUCT), F.lit(parts)).cast("int"))
    ready = fresh_dir(spark, "merged-versions")
    versions.write.parquet(ready)
    (spark.read.schema(versions.schema).parquet(ready).hint("rebalance", "part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))
