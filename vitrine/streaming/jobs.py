"""Structured Streaming jobs over staged pages.

Pages arrive with their layout and stage. Every job first removes replays with
streaming ``dropDuplicates`` on ``page_id``, whose state holds keys only. That
shuffle also deals the bodies out evenly for the parse that follows: each page
once, with the same Arrow UDF as the batch jobs. No watermark is set, so late
rows still count; state therefore grows with the number of distinct pages (use
the RocksDB state store provider on a cluster).

A micro-batch takes up files by their size, not their number. Every batch opens and
commits the state of all partitions, however few rows it brings, so a table of many
small files must not turn into as many batches.

Outputs are durable and restart-safe:

* append-only results go to the file sink, whose commit log makes each
  micro-batch visible exactly once, so a restart from the checkpoint neither
  duplicates nor loses rows;
* keyed results (latest price, hourly counts) are streaming aggregations in
  update mode; ``foreachBatch`` overwrites the folder of its own ``batch_id``,
  so a replayed batch rewrites the same files, and readers take each key's
  row from the newest batch; every so often all current rows are folded into one
  table, after which earlier updates are no longer read;
* ``stream_catalog`` writes the five catalog tables per batch the same way.

Each ``*_job(spark, tables_dir)`` runs its stream to the end of the available
input (``availableNow``), restarts it once from the same checkpoint to show
that a restart adds nothing, and returns the result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import profiles as P
from vitrine import schemas
from vitrine.functions import urls
from vitrine.functions.text import last
from vitrine.operators import products as PR
from vitrine.operators.extract import extract_fields
from vitrine.plans import staged as ST
from vitrine.schemas import SITEMAP
from vitrine.session import fresh_dir
from vitrine.sources.routing import attach_domain
from vitrine.sources.tables import is_folder, read_table, table_path

STREAM_FILE = "page_stream.parquet"
BATCH_BYTES = 1 << 30  # stored bytes of pages that one micro-batch takes up
FOLD_EVERY = 20  # batches of updates after which a keyed stream's current rows are written whole


def staged_stream(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The staged page table of ``tables_dir`` as a stream, with its declared schema.

    Of a table stored as a folder, a micro-batch reads files of ``batch_bytes`` in all (at least one
    file), those that arrive later included. One stored as a single file is picked out of ``tables_dir`` by name.
    """
    read_table(spark, tables_dir, "page_stream")  # refuses a table of another shape
    reader = spark.readStream.schema(schemas.PAGE_STREAM).option("maxBytesPerTrigger", batch_bytes)
    path = table_path(tables_dir, "page_stream")
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", STREAM_FILE).parquet(tables_dir)


def parsed_stream(stream: DataFrame, stage: str) -> DataFrame:
    """Rows of ``stage``, replays removed (keyed state on page_id), parsed once, body dropped."""
    rows = stream.where(F.col("stage") == stage).dropDuplicates(["page_id"])
    if stage == "product":
        rows = PR.add_raw_captures(rows)
    return extract_fields(rows, P.stage_locators(stage), profile="profile").drop("html")


def parsed_all_stages(stream: DataFrame) -> DataFrame:
    """Listing and product rows parsed in one pass: ``listing`` and ``raw`` (product) structs."""
    # Locators are keyed by layout and stage, so each page is read for its own stage only.
    rows = PR.add_raw_captures(stream.dropDuplicates(["page_id"])).withColumn("layout_stage", F.concat_ws("/", "profile", "stage"))
    locators = {}
    for name, profile in P.PROFILES.items():
        locators[f"{name}/listing"] = {f"listing_{k}": v for k, v in profile.listing.items()}
        locators[f"{name}/product"] = {f"product_{k}": v for k, v in profile.product.items()}
    parsed = extract_fields(rows, locators, profile="layout_stage", into="located").drop("html", "layout_stage")
    names = sorted({n for f in locators.values() for n in f})

    def part(prefix):
        return F.struct(*[F.col(f"located.{n}").alias(n[len(prefix):]) for n in names if n.startswith(prefix)])

    return parsed.select("*", part("listing_").alias("listing"), part("product_").alias("raw")).drop("located")


def _run(query_builder, restarts: int = 1) -> None:
    """Run a stream to the end of its input; restart from the checkpoint ``restarts`` times."""
    for _ in range(1 + restarts):
        q = query_builder().trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# Append-only streams -------------------------------------------------------------


def product_feed_stream(stream: DataFrame) -> DataFrame:
    """page_id, product_url, sku of each staged product page that can give a catalog row."""
    parsed = parsed_stream(stream, "product")
    found = parsed.where(~((PR.profile() == SITEMAP) & F.col("cap_sku").isNull()))
    return found.select("page_id", F.col("url").alias("product_url"), PR.sku().alias("sku"))


def reject_stream(stream: DataFrame) -> DataFrame:
    """page_id, profile, url, stage, reason of staged product pages that fail a quarantine test."""
    parsed = parsed_stream(stream, "product")
    return ST.quarantine(parsed).select(
        "page_id", "profile", "url", F.lit("product").alias("stage"), "reason"
    )


def product_visit_stream(stream: DataFrame) -> DataFrame:
    """Product links of staged listings paired with the staged pages they lead to.

    Columns: listing_id, pos, product_id, product_url, trail, end_category. Both sides are kept as state, so
    a product waits for its listings and a listing for its products, however late the other
    arrives. The state holds links, URLs and breadcrumbs, never page bodies. The product takes the
    listing's trail, or its own when that is empty.
    """
    links = ST.links_of_listings(parsed_stream(stream, "listing")).where(F.col("kind") == "product").select(
        F.col("page_id").alias("listing_id"), "pos", F.col("dst_url").alias("product_url"), F.col("trail").alias("listed"))
    products = parsed_stream(stream, "product").select(
        F.col("page_id").alias("product_id"), urls.identity("url").alias("product_url"), PR.own_trail().alias("own"))
    trail = F.when(F.size("listed") > 0, F.col("listed")).otherwise(F.col("own"))
    return links.join(products, "product_url").select(
        "listing_id", "pos", "product_id", "product_url", trail.alias("trail"), last(trail).alias("end_category"))


def _append_job(spark, tables_dir, name, build) -> DataFrame:
    base = fresh_dir(spark, name)
    out, ckpt = f"{base}/out", f"{base}/checkpoint"

    def builder():
        return build(staged_stream(spark, tables_dir)).writeStream.format("parquet").option(
            "checkpointLocation", ckpt
        ).option("path", out).outputMode("append")

    _run(builder)
    return spark.read.parquet(out)


def stream_product_feed_job(spark, tables_dir):
    return _append_job(spark, tables_dir, "feed", product_feed_stream)


def stream_rejects_job(spark, tables_dir):
    return _append_job(spark, tables_dir, "rejects", reject_stream)


def stream_product_visits_job(spark, tables_dir):
    return _append_job(spark, tables_dir, "visits", product_visit_stream)


# Keyed state ---------------------------------------------------------------------


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite this batch's own folder, so replaying a batch is harmless."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _newest_folded(spark: SparkSession, path: str, before: int | None) -> int | None:
    """The last batch that is folded into a complete table, looking only at those earlier than ``before``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/folded/*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    batches = [int(status.getPath().getParent().getName()) for status in found]
    return max((b for b in batches if before is None or b < before), default=None)


def current_rows(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Each key's row from the newest batch that updated it, with its ``batch_id``.

    Reads the newest folded table (of a batch earlier than ``before``, if given) and the updates since.
    """
    folded = _newest_folded(spark, path, before)
    updates = spark.read.parquet(f"{path}/updates")
    if folded is not None:
        updates = updates.where(F.col("batch_id") > folded).unionByName(spark.read.parquet(f"{path}/folded/{folded}"))
    values = [c for c in updates.columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, "v.*")


def write_updates(df: DataFrame, path: str, batch_id: int, keys: list[str], fold_every: int = FOLD_EVERY) -> None:
    """Write the rows that a batch updated. Every ``fold_every`` batches, all keys' current rows are written as
    one table, so that reading never goes through more than that many batches. A replayed batch writes the same."""
    write_batch(df, f"{path}/updates", batch_id)
    if (batch_id + 1) % fold_every == 0:
        current = current_rows(df.sparkSession, path, keys, before=batch_id)
        current.write.mode("overwrite").parquet(f"{path}/folded/{batch_id}")


def latest_price_stream(stream: DataFrame) -> DataFrame:
    """Current price per product URL by latest fetch time (ties: larger page_id); update mode."""
    parsed = parsed_stream(stream, "product").where(F.col("fetched_at").isNotNull())
    rows = parsed.select(F.col("url").alias("product_url"), PR.price().alias("price"), "fetched_at", "page_id")
    return rows.groupBy("product_url").agg(
        F.max_by(F.struct("price", "fetched_at"), F.struct("fetched_at", "page_id")).alias("latest")
    ).select("product_url", "latest.price", "latest.fetched_at")


def hourly_arrival_stream(stream: DataFrame) -> DataFrame:
    """Distinct staged pages per profile and fetch hour (UTC); late rows count in their hour."""
    thin = stream.where(F.col("fetched_at").isNotNull()).select(
        "page_id", "profile", F.date_trunc("hour", "fetched_at").alias("hour")
    )
    once = thin.dropDuplicates(["page_id"])
    return once.groupBy("profile", "hour").agg(F.count(F.lit(1)).alias("pages"))


def _keyed_job(spark, tables_dir, name, build, keys) -> DataFrame:
    base = fresh_dir(spark, name)
    out, ckpt = f"{base}/rows", f"{base}/checkpoint"

    def builder():
        return (
            build(staged_stream(spark, tables_dir)).writeStream.outputMode("update")
            .option("checkpointLocation", ckpt)
            .foreachBatch(lambda df, batch_id: write_updates(df, out, batch_id, keys))
        )

    _run(builder)
    return current_rows(spark, out, keys).drop("batch_id")


def stream_latest_prices_job(spark, tables_dir):
    return _keyed_job(spark, tables_dir, "prices", latest_price_stream, ["product_url"])


def stream_hourly_arrivals_job(spark, tables_dir):
    df = _keyed_job(spark, tables_dir, "hourly", hourly_arrival_stream, ["profile", "hour"])
    return df.select("profile", F.col("hour").cast("timestamp_ntz").alias("hour"), F.col("pages").cast("bigint"))


# The whole catalog ---------------------------------------------------------------

CATALOG_TABLES = ("products", "specifications", "media", "facets", "rejects")


def catalog_batch(parsed: DataFrame, site_profiles: DataFrame) -> dict[str, DataFrame]:
    """The five catalog tables of one micro-batch of parsed staged pages."""
    routed = attach_domain(parsed, site_profiles)
    products = routed.where(F.col("stage") == "product")
    listings = routed.where(F.col("stage") == "listing").drop("raw").withColumnRenamed("listing", "raw")
    rejects = ST.quarantine(products).select("profile", "url", F.lit("product").alias("stage"), "reason")
    skipped = ST.skipped(listings).select("profile", "url", "stage", "reason")
    return {
        "products": ST.product_rows(products).select(*schemas.PRODUCT_COLUMNS, "page_id"),
        "specifications": ST.spec_table(products),
        "media": ST.media_table(products),
        "facets": ST.facet_table(listings),
        "rejects": rejects.unionByName(skipped),
    }


def stream_catalog(spark: SparkSession, stream: DataFrame, site_profiles: DataFrame, path: str, checkpoint: str):
    """Start the streaming catalog job; returns the ``DataStreamWriter`` to start."""
    parsed = parsed_all_stages(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, table in catalog_batch(batch, site_profiles).items():
            write_batch(table, f"{path}/{name}", batch_id)
        batch.unpersist()

    return parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def stream_catalog_job(spark, tables_dir):
    base = fresh_dir(spark, "stream-catalog")
    out, ckpt = f"{base}/catalog", f"{base}/checkpoint"
    profiles = read_table(spark, tables_dir, "site_profiles")
    _run(lambda: stream_catalog(spark, staged_stream(spark, tables_dir), profiles, out, ckpt))
    return spark.read.parquet(f"{out}/products").drop("batch_id")
