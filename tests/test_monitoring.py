"""Schema checks, approximate aggregates against exact ones, keyed streams against batch."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine.plans import history, staged
from vitrine.sources.tables import SchemaMismatch, scan_pages
from vitrine.streaming import jobs as streaming


def test_scan_fails_on_schema_mismatch(spark):
    folder = tempfile.mkdtemp(prefix="run-schema-")
    path = os.path.join(folder, "pages.parquet")
    # A made-up page table whose page_id is text instead of a number.
    spark.createDataFrame([("1", "https://x.example/", "<p>x</p>", None, "text/html")],
                          "page_id string, url string, html string, fetched_at timestamp_ntz, content_type string") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_pages(spark, path)


def test_approx_distinct_within_six_percent(spark, sf001):
    approx = {r.host: r.approx_urls for r in history.approx_distinct_products(spark, sf001).collect()}
    exact = dict(duckdb.connect().execute(
        f"""SELECT lower(regexp_extract(split_part(url, '#', 1), '://([^/?#]*)', 1)) AS host,
                   count(DISTINCT split_part(url, '#', 1))
            FROM '{sf001}/shop_pages.parquet'
            WHERE regexp_extract(split_part(url, '#', 1), '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) LIKE '%.html'
            GROUP BY 1""").fetchall())
    assert approx.keys() == exact.keys()
    for host, n in exact.items():
        assert abs(approx[host] - n) <= 0.06 * n, host


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.host: (r.p50, r.p95) for r in history.approx_page_size_quantiles(spark, sf001).collect()}
    sizes = {}
    for host, n in duckdb.connect().execute(
            f"""SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)), length(html)
                FROM '{sf001}/shop_pages.parquet' WHERE html IS NOT NULL""").fetchall():
        sizes.setdefault(host, []).append(n)
    for host, values in sizes.items():
        values.sort()
        for q, v in zip((0.5, 0.95), got[host]):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            target = q * len(values)
            slack = 0.01 * len(values) + 1
            assert below - slack <= target <= upto + slack, (host, q)


def test_streamed_latest_prices_equal_batch(spark, sf001):
    streamed = streaming.stream_latest_prices_job(spark, sf001)
    prices = staged.product_prices(spark, sf001)
    meta = staged.staged_pages(spark, sf001).select("page_id", "fetched_at").dropDuplicates(["page_id"])
    rows = prices.join(meta, "page_id").where(F.col("fetched_at").isNotNull())
    batch = rows.groupBy("product_url").agg(
        F.max_by(F.struct("price", "fetched_at"), F.struct("fetched_at", "page_id")).alias("v")
    ).select("product_url", "v.price", "v.fetched_at")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_streamed_hourly_arrivals_equal_batch(spark, sf001):
    streamed = streaming.stream_hourly_arrivals_job(spark, sf001)
    batch = (
        staged.staged_pages(spark, sf001).where(F.col("fetched_at").isNotNull())
        .select("page_id", "profile", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour"))
        .dropDuplicates(["page_id"]).groupBy("profile", "hour").agg(F.count(F.lit(1)).alias("pages"))
    )
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
