"""Streams over a folder of files, malformed links and deeply nested pages. All added input is made up."""

import os
import time

from vitrine.functions import urls
from vitrine.operators import htmltree
from vitrine.streaming import jobs


def test_a_second_run_adds_exactly_the_rows_of_new_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "page_stream.parquet")
    pages = spark.read.parquet(source)
    half = pages.selectExpr("percentile(page_id, 0.5)").first()[0]
    folder = str(tmp_path / "page_stream.parquet")
    pages.where(pages.page_id <= half).coalesce(1).write.parquet(folder)

    def run():
        feed = jobs.product_feed_stream(jobs.staged_stream(spark, str(tmp_path)))
        query = feed.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).option(
            "path", str(tmp_path / "out")).trigger(availableNow=True).start()
        query.awaitTermination()
        return {r.page_id for r in spark.read.parquet(str(tmp_path / "out")).collect()}

    first = run()
    pages.where(pages.page_id > half).coalesce(1).write.mode("append").parquet(folder)
    second = run()
    assert first and first < second
    whole = jobs.stream_product_feed_job(spark, os.path.join(data_root, "sf0.001"))
    assert second == {r.page_id for r in whole.collect()}


def test_a_malformed_link_is_kept_as_it_stands(spark):
    rows = spark.createDataFrame([("http://a.b/c", "http://[site]/../x"), ("http://a.b/c", "../d")], "base string, href string")
    found = [r.dst for r in urls.with_resolved(rows, "base", "href", "dst").collect()]
    assert found == ["http://[site]/../x", "http://a.b/d"]


def test_deep_nesting_parses_in_linear_time():
    start = time.perf_counter()
    htmltree.parse_html("<div>" * 40_000)
    assert time.perf_counter() - start < 5
