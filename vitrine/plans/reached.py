"""Reachable pages kept up to date as each day's fetches are added.

One folder holds three logs with a part for each day, so that adding a day again replaces its own
parts with the same rows:

- ``fetched``: the URLs fetched that day;
- ``links``: their links, read from the page bodies once;
- ``changes``: pages whose depth was found or confirmed that day, or null where a page is no longer reached.

A day's update does not walk the shops anew. It follows the links that the day brought, from pages whose
depth is known, for as long as depths get shorter. Where a newer fetch dropped a link, only the pages whose
shortest way may have led through it lose their depth and are looked for again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import urls
from vitrine.operators.graph import NODE_KEY, follow
from vitrine.operators.links import page_edges
from vitrine.plans.crawl import parse_pages
from vitrine.session import fresh_dir, stored
from vitrine.sources import routing
from vitrine.sources.tables import exists, keep_latest, read_table

UNDATED = -1  # fetches without a time come before the first day
LINKING = ("seed", "listing")  # stages whose fields hold the links between pages
NODE = "profile string, stage string, url string"
LOGS = {
    "fetched": "profile string, url string, run int",
    "links": f"{NODE}, dst_stage string, dst_url string, run int",
    "changes": f"{NODE}, depth int, run int",
}


def _log(spark: SparkSession, path: str, name: str) -> DataFrame:
    if not exists(spark, f"{path}/{name}"):
        return spark.createDataFrame([], LOGS[name])
    return spark.read.schema(LOGS[name]).parquet(f"{path}/{name}")


def _replace_days(rows: DataFrame, path: str, name: str) -> None:
    (rows.hint("rebalance", "run").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(f"{path}/{name}"))


def record_fetches(routed: DataFrame, path: str) -> list[int]:
    """Note the fetched pages of one or more whole days and their links; returns the days, oldest first,
    as days since 1970 (``UNDATED`` for fetches without a time).

    routed: fetched pages with their shop's profile (see ``route_pages``).
    """
    spark = routed.sparkSession
    dated = routed.withColumn("url", urls.identity("url")).withColumn("run", F.coalesce(F.unix_date(F.to_date("fetched_at")), F.lit(UNDATED)))
    parsed = parse_pages(dated, LINKING).select("run", "url", "page_id", "fetched_at", "profile", "seed", "listing", "sitemap_locs", "error")
    pages = stored(keep_latest(parsed, ["run", "url"]), "fetched-pages")
    _replace_days(pages.select("profile", "url", "run"), path, "fetched")
    days = sorted(row.run for row in pages.select("run").distinct().collect())
    links = page_edges(pages.where("error is null"), keep=["run"]).select(
        "profile", F.col("src_stage").alias("stage"), F.col("src_url").alias("url"), "dst_stage", "dst_url", "run")
    _replace_days(links.distinct(), path, "links")
    return days


def update_reached(spark: SparkSession, path: str, starts: DataFrame, run: int) -> None:
    """Bring the reached pages from the day before ``run`` up to the end of ``run``, whose fetches are recorded.

    starts: URL identities (url) of the start pages of enabled shops.
    """
    fetched = _log(spark, path, "fetched").where(F.col("run") <= run)
    links = _log(spark, path, "links").where(F.col("run") <= run)
    # The latest fetch of a URL is that of the latest day.
    earlier = F.max(F.when(F.col("run") < run, F.col("run")))
    pages = stored(fetched.groupBy("profile", "url").agg(
        F.max("run").alias("latest"), earlier.alias("before"), F.min("run").alias("since")), "page-days")
    of_page = links.join(pages.drop("profile"), "url")
    targets = pages.select(F.col("url").alias("dst_url"), F.col("since").alias("dst_since"))
    current = stored(of_page.where("run = latest").join(targets, "dst_url").select(
        *NODE_KEY, "dst_stage", "dst_url", F.lit(1).alias("length"),
        ((F.col("latest") == run) | (F.col("dst_since") == run)).alias("new")), "current-links")
    ways = current.drop("new")

    before = _log(spark, path, "changes").where(F.col("run") < run)
    held = before.groupBy(*NODE_KEY).agg(F.max_by("depth", "run").alias("depth")).where("depth is not null")
    held = stored(held, "held-depths")

    def shortest(edges):
        """Those of ``edges`` that lie on a shortest way to their target."""
        to = held.select("profile", F.col("stage").alias("dst_stage"), F.col("url").alias("dst_url"), F.col("depth").alias("dst_depth"))
        return edges.join(held, NODE_KEY).join(to, ["profile", "dst_stage", "dst_url"]).where("dst_depth = depth + 1").select(edges.columns)

    replaced = of_page.where((F.col("latest") == run) & (F.col("run") == F.col("before"))).select(*NODE_KEY, "dst_stage", "dst_url")
    dropped = shortest(replaced.join(ways, replaced.columns, "left_anti"))
    cut_off = stored(dropped.select("profile", F.col("dst_stage").alias("stage"), F.col("dst_url").alias("url")).distinct()
                     .withColumn("depth", F.lit(0)), "cut-off-pages")
    follows = F.col("new")
    if not cut_off.isEmpty():
        lost = stored(follow(cut_off, stored(shortest(ways), "shortest-ways")).select(*NODE_KEY).distinct(), "lost-pages")
        held = stored(held.join(lost, NODE_KEY, "left_anti"), "kept-depths")
        lost_targets = lost.select("profile", F.col("stage").alias("dst_stage"), F.col("url").alias("dst_url"), F.lit(True).alias("lost"))
        current = current.join(lost_targets, ["profile", "dst_stage", "dst_url"], "left")
        follows = follows | F.col("lost").isNotNull()
    else:
        lost = cut_off.select(*NODE_KEY)

    seeds = pages.where(F.col("since") == run).join(starts, "url", "left_semi").select(
        "profile", F.lit("seed").alias("stage"), "url", F.lit(0).alias("depth"))
    start = stored(held.join(current.where(follows), NODE_KEY, "left_semi").unionByName(seeds), "walk-start")
    found = follow(start, ways, held).unionByName(lost, allowMissingColumns=True)
    changes = found.groupBy(*NODE_KEY).agg(F.min("depth").alias("depth"))
    _replace_days(changes.withColumn("run", F.lit(run)), path, "changes")


def read_reached(spark: SparkSession, path: str) -> DataFrame:
    """Every page that was ever reached: profile, stage, url, first_day (null: before the first day) and
    its depth now (null: no longer reached)."""
    first = F.min(F.when(F.col("depth").isNotNull(), F.col("run")))
    seen = _log(spark, path, "changes").groupBy(*NODE_KEY).agg(first.alias("first"), F.max_by("depth", "run").alias("depth"))
    return seen.select(*NODE_KEY, F.when(F.col("first") != UNDATED, F.date_from_unix_date("first")).alias("first_day"), "depth")


def update_reachable_pages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Add the stored fetches to the logs under ``path`` (by default new ones), a day at a time, and return
    since when each page is reached."""
    path = path or fresh_dir(spark, "reached-pages")
    shops = read_table(spark, tables_dir, "site_profiles")
    routed = routing.route_pages(read_table(spark, tables_dir, "shop_pages"), shops)[0]
    starts = read_table(spark, tables_dir, "crawl_starts").join(routing.enabled_shops(shops), "site_id", "left_semi")
    starts = stored(starts.select(urls.identity("url").alias("url")).distinct(), "start-urls")
    for run in record_fetches(routed, path):
        update_reached(spark, path, starts, run)
    return read_reached(spark, path)
