"""Jobs over the catalog of earlier runs and the reject log, and over the current crawl.

Each job takes ``(spark, tables_dir)``. They are aggregations and joins keyed
by shop and product URL: hash-partitioned with partial (map-side) aggregation,
and nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions import urls
from vitrine.functions.text import blank, strip
from vitrine.operators import products as PR
from vitrine.operators.suggested_locators import FIELDS, suggest_locators
from vitrine.operators.versions import VALUES, daily_captures, merge_captures, read_versions
from vitrine.plans import staged as ST
from vitrine.plans.crawl import Crawl, stored_urls
from vitrine.session import fresh_dir, spread, stored
from vitrine.sources.sinks import read_catalog, read_rejects, write_catalog, write_rejects
from vitrine.sources.routing import attach_domain
from vitrine.sources.tables import keep_best, keep_latest, read_table

CATALOG_KEY = ["domain_url", "product_url"]
CATALOG_COLUMNS = [f.name for f in schemas.PRIOR_PRODUCTS.fields]
TIE_ORDER = ["sku", "title", "price", "stock", "brand", "end_category"]


def latest_captures(prior: DataFrame) -> DataFrame:
    """The row with the greatest run_date per (domain_url, product_url); ties go to the
    smallest (sku, title, price, stock, brand, end_category) in binary order."""
    rank = F.struct((-F.unix_date("run_date")).alias("age"), *TIE_ORDER)
    return keep_best(prior, CATALOG_KEY, rank, largest=False)


def latest_prior_products(spark, tables_dir):
    return latest_captures(read_table(spark, tables_dir, "prior_products")).select(*CATALOG_COLUMNS)


def staged_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable staged product page in catalog form (no run_date), replays included, with its
    page_id, fetched_at and arrived_at."""
    parsed = attach_domain(ST.usable(ST.staged_products(spark, tables_dir, dedupe=False)),
                           read_table(spark, tables_dir, "site_profiles"))
    trail = PR.inherited_trail(ST.row_trail())
    return parsed.select(
        F.coalesce("domain_url", blank()).alias("domain_url"), F.col("url").alias("product_url"),
        PR.sku().alias("sku"), PR.title().alias("title"), PR.brand().alias("brand"),
        PR.end_category(trail).alias("end_category"), PR.price().alias("price"), PR.stock().alias("stock"),
        "page_id", "fetched_at", "arrived_at",
    )


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable staged fetch per product URL, in catalog form (no run_date)."""
    return keep_latest(staged_catalog_rows(spark, tables_dir), ["product_url"]).drop("page_id", "fetched_at", "arrived_at")


def merge_catalog(old: DataFrame, new: DataFrame, run_date) -> DataFrame:
    """Upsert: new or seen products take the new values and ``run_date``; others keep their row."""
    stamped = new.withColumn("run_date", F.lit(run_date).cast("date")).select(*CATALOG_COLUMNS)
    kept = old.select(*CATALOG_COLUMNS).join(stamped.select(*CATALOG_KEY), CATALOG_KEY, "left_anti")
    return kept.unionByName(stamped)


def _today() -> date:
    return datetime.now(timezone.utc).date()


def upsert_catalog(spark, tables_dir, run_date: date | None = None, out: str | None = None):
    """Write the next version of the catalog to the new folder ``out`` and return it read back.
    The version before stays as it is, so a run that fails loses nothing."""
    old = latest_captures(read_table(spark, tables_dir, "prior_products"))
    merged = merge_catalog(old, current_products(spark, tables_dir), run_date or _today())
    out = out or fresh_dir(spark, "catalog")
    merged.write.parquet(out)
    return spark.read.schema(schemas.PRIOR_PRODUCTS).parquet(out).select(*CATALOG_COLUMNS)


def price_changes(spark, tables_dir):
    old = latest_captures(read_table(spark, tables_dir, "prior_products")).select(
        "domain_url", "product_url", F.col("price").alias("old_price"), F.col("run_date").alias("old_run_date")
    )
    new = current_products(spark, tables_dir).select("domain_url", "product_url", F.col("price").alias("new_price"))
    return old.join(new, ["domain_url", "product_url"]).where(F.col("old_price") != F.col("new_price")).select(
        "product_url", "old_price", "new_price", "old_run_date"
    )


def new_and_dropped_products(spark, tables_dir):
    current = Crawl.of(spark, tables_dir).product_visits().select("product_url").distinct().withColumn("now", F.lit(True))
    earlier = read_table(spark, tables_dir, "prior_products").select("product_url").distinct().withColumn(
        "before", F.lit(True)
    )
    both = current.join(earlier, "product_url", "full_outer")
    return both.where(F.col("now").isNull() | F.col("before").isNull()).select(
        "product_url", F.when(F.col("now"), F.lit("new")).otherwise(F.lit("dropped")).alias("change")
    )


def shared_skus(prior: DataFrame) -> DataFrame:
    """(domain_url, sku, n_urls) for non-blank SKUs on two or more product URLs of one shop."""
    return (
        prior.where(F.col("sku") != "")
        .groupBy("domain_url", "sku")
        .agg(F.count_distinct("product_url").alias("n_urls"))
        .where(F.col("n_urls") >= 2)
    )


def duplicate_skus(spark, tables_dir):
    return shared_skus(read_table(spark, tables_dir, "prior_products"))


def category_product_counts(spark, tables_dir):
    latest = latest_captures(read_table(spark, tables_dir, "prior_products"))
    return latest.groupBy("domain_url", "end_category").agg(F.count(F.lit(1)).alias("products"))


def split_price() -> list[Column]:
    """currency (the text before the first digit, stripped) and amount (the first number) of ``price``."""
    number = F.regexp_extract("price", r"[0-9]+(?:\.[0-9]+)?", 0)
    return [
        strip(F.regexp_extract("price", r"^[^0-9]*", 0)).alias("currency"),
        F.when(number != "", F.expr("try_cast(regexp_extract(price, '[0-9]+(?:[.][0-9]+)?', 0) AS DECIMAL(12,2))"))
        .alias("amount"),
    ]


def price_amounts(spark, tables_dir):
    """Currency sign and amount of each earlier captured price."""
    return read_table(spark, tables_dir, "prior_products").select("product_url", "run_date", "price", *split_price())


# Versions and price index ---------------------------------------------------------


def prior_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of earlier runs as captures of their run's day."""
    return read_table(spark, tables_dir, "prior_products").select(
        *CATALOG_KEY, *VALUES, F.col("run_date").alias("day"), F.lit(False).alias("staged"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("bigint").alias("page_id"))


def staged_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable staged pages as captures of the day they were fetched, or else arrived."""
    day = F.to_date(F.coalesce("fetched_at", "arrived_at"))
    return staged_catalog_rows(spark, tables_dir).select(
        *CATALOG_KEY, *VALUES, day.alias("day"), F.lit(True).alias("staged"), "fetched_at", "page_id")


def catalog_history(spark, tables_dir, path: str | None = None):
    """Merge the staged pages and the earlier runs into the version table under ``path`` (by
    default a new one) and return every version of every product.

    The staged pages come first and the earlier runs after them, as late captures: the order does not matter.
    """
    path = path or fresh_dir(spark, "catalog-history")
    merge_captures(staged_captures(spark, tables_dir), path)
    merge_captures(prior_captures(spark, tables_dir), path)
    return read_versions(spark, path).drop("captures", "part")


def monthly_index(captures: DataFrame) -> DataFrame:
    """Chained monthly price index per shop from ``captures``: domain_url, month, products, pairs, index_value.

    A product's price in a month is that of its last capture in it with a positive amount. Each month's change
    is the geometric mean of new over old price of the products that also had a price in the month before, in
    the same currency. The first month of a shop is 100; a month without such pairs keeps the value before.
    """
    priced = daily_captures(captures).select(*CATALOG_KEY, "day", *split_price()).where(F.col("amount") > 0)
    month = F.trunc("day", "month")
    last = keep_best(priced.withColumn("month", month), [*CATALOG_KEY, "month"], F.col("day"))
    before = F.lag(F.struct("month", "currency", "amount")).over(Window.partitionBy(*CATALOG_KEY).orderBy("month"))
    paired = (F.col("before.month") == F.add_months("month", -1)) & (F.col("before.currency") == F.col("currency"))
    change = F.when(paired, F.ln(F.col("amount").cast("double") / F.col("before.amount").cast("double")))
    months = last.withColumn("before", before).withColumn("change", change).groupBy("domain_url", "month").agg(
        F.count("*").alias("products"), F.count("change").alias("pairs"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("change"))
    # A row per shop and month, so a shop's months fit one task whatever the size of its catalog.
    so_far = Window.partitionBy("domain_url").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("domain_url", "month", "products", "pairs", (100 * F.exp(F.sum("change").over(so_far))).alias("index_value"))


def price_index(spark, tables_dir):
    """Monthly price index per shop over the earlier runs and the staged pages."""
    return monthly_index(prior_captures(spark, tables_dir).unionByName(staged_captures(spark, tables_dir)))


def captured_pages(spark, tables_dir):
    """Bodies of the stored product pages with what earlier runs captured of the products."""
    pages = read_table(spark, tables_dir, "shop_pages")
    captures = latest_captures(read_table(spark, tables_dir, "prior_products")).withColumnRenamed("product_url", "url")
    # Pages are chosen by id first. The bodies then move once, into the tasks that read them, and are not sorted.
    wanted = stored(captures.join(stored_urls(pages), "url").select("page_id", "domain_url", *FIELDS), "captured-pages")
    products = wanted.count()
    bodies = spread(pages.select("page_id", "html"), "page_id", products)
    return bodies.join(spread(wanted, "page_id", products).hint("shuffle_hash"), "page_id")


def suggest_locators_job(spark, tables_dir):
    """Elements of the stored product pages that hold what earlier runs captured of the products."""
    return suggest_locators(captured_pages(spark, tables_dir))


def reject_summary(spark, tables_dir):
    log = read_table(spark, tables_dir, "reject_history")
    return log.groupBy("profile", "reason", "run_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("url").alias("urls")
    )


def recovered_rejects(spark, tables_dir):
    log = read_table(spark, tables_dir, "reject_history")
    live = (
        read_table(spark, tables_dir, "shop_pages").where(F.col("html").isNotNull())
        .select(urls.identity("url").alias("identity")).distinct()
    )
    # The latest run date per URL and the smallest reason logged on it, in one aggregation.
    last = log.groupBy("url").agg(
        F.min(F.struct((-F.unix_date("run_date")).alias("age"), "reason", "run_date")).alias("last")
    )
    reasons = last.select("url", F.col("last.reason").alias("last_reason"), F.col("last.run_date").alias("last_run_date"))
    keyed = reasons.withColumn("identity", urls.identity("url"))
    return keyed.join(live, "identity").select("url", "last_reason", "last_run_date")


def approx_distinct_products(spark, tables_dir):
    pages = read_table(spark, tables_dir, "shop_pages").select(urls.identity("url").alias("u"))
    path = F.regexp_extract("u", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)
    products = pages.where(path.endswith(".html")).select(urls.host("u").alias("host"), "u")
    return products.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.approx_count_distinct("u", 0.02).alias("approx_urls")
    )


def approx_page_size_quantiles(spark, tables_dir):
    pages = read_table(spark, tables_dir, "shop_pages").where(F.col("html").isNotNull())
    sized = pages.select(urls.host("url").alias("host"), F.char_length("html").alias("n"))
    q = sized.groupBy("host").agg(F.percentile_approx("n", [0.5, 0.95], 10_000).alias("q"))
    return q.select("host", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"))


# Sinks -----------------------------------------------------------------------------


def write_catalog_job(spark, tables_dir):
    """Write the earlier catalog per shop and day, rerun its latest day, read everything back."""
    prior = read_table(spark, tables_dir, "prior_products")
    out = fresh_dir(spark, "catalog")
    write_catalog(prior, out)
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    latest_day = F.broadcast(prior.agg(F.max("run_date").alias("run_date")))
    rerun = prior.join(latest_day, "run_date", "left_semi").select(*prior.columns)
    write_catalog(rerun, out)
    return read_catalog(spark, out, schemas.PRIOR_PRODUCTS)


def append_runs(log: DataFrame, out: str) -> None:
    """Append the runs of ``log`` to the reject log under ``out``, a run for each day in order.

    The log is read once, to part it by day; each run then reads its own day's files.
    """
    spark, parted = log.sparkSession, fresh_dir(log.sparkSession, "reject-days")
    log.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(parted)
    days = spark.read.schema(log.schema).parquet(parted)
    for row in days.select("run_date").distinct().orderBy("run_date").collect():
        write_rejects(days.where(F.col("run_date").eqNullSafe(F.lit(row.run_date))).select(*log.columns), out)


def write_rejects_job(spark, tables_dir):
    """Append the reject log to one folder, a run for each day in order; read the log back."""
    out = fresh_dir(spark, "rejects")
    append_runs(read_table(spark, tables_dir, "reject_history"), out)
    return read_rejects(spark, out, schemas.REJECT_HISTORY)


# DuckDB SQL stating what some of these jobs return (tables registered as views by name).
LATEST_PRIOR_PRODUCTS_SQL = """
SELECT domain_url, product_url, sku, title, brand, end_category, price, stock, run_date FROM (
    SELECT *, row_number() OVER (PARTITION BY domain_url, product_url
        ORDER BY run_date DESC, sku, title, price, stock, brand, end_category) AS rn
    FROM prior_products) WHERE rn = 1
"""

CATEGORY_PRODUCT_COUNTS_SQL = f"""
SELECT domain_url, end_category, count(*) AS products
FROM ({LATEST_PRIOR_PRODUCTS_SQL}) GROUP BY domain_url, end_category
"""

DUPLICATE_SKUS_SQL = """
SELECT domain_url, sku, count(DISTINCT product_url) AS n_urls
FROM prior_products WHERE sku <> '' GROUP BY domain_url, sku HAVING count(DISTINCT product_url) >= 2
"""

REJECT_SUMMARY_SQL = """
SELECT profile, reason, run_date, count(*) AS n, count(DISTINCT url) AS urls
FROM reject_history GROUP BY profile, reason, run_date
"""

RECOVERED_REJECTS_SQL = """
WITH last AS (SELECT url, max(run_date) AS last_run_date FROM reject_history GROUP BY url),
r AS (SELECT h.url, l.last_run_date, min(h.reason) AS last_reason
      FROM reject_history h JOIN last l ON h.url = l.url AND h.run_date = l.last_run_date
      GROUP BY h.url, l.last_run_date),
live AS (SELECT DISTINCT split_part(url, '#', 1) AS identity FROM shop_pages WHERE html IS NOT NULL)
SELECT r.url, r.last_reason, r.last_run_date FROM r JOIN live ON split_part(r.url, '#', 1) = live.identity
"""

PRICE_AMOUNTS_SQL = r"""
SELECT product_url, run_date, price,
       regexp_replace(regexp_extract(price, '^[^0-9]*', 0),
                      '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS currency,
       TRY_CAST(NULLIF(regexp_extract(price, '[0-9]+([.][0-9]+)?', 0), '') AS DECIMAL(12,2)) AS amount
FROM prior_products
"""

WRITE_CATALOG_SQL = "SELECT * FROM prior_products"
WRITE_REJECTS_SQL = "SELECT * FROM reject_history"
