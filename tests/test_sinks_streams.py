"""Sinks round-trip and reruns; streams survive restarts and agree with batch jobs."""

import datetime
import tempfile

from vitrine import schemas
from vitrine.plans import staged
from vitrine.sources.sinks import read_catalog, write_catalog
from vitrine.streaming import jobs as streaming

D1, D2 = datetime.date(2026, 9, 1), datetime.date(2026, 9, 2)


def test_catalog_round_trip_and_same_day_rerun(spark):
    # Shops, URLs and prices are made up for the test.
    rows = [
        ("https://s1.example", "u1", "", " padded ", "", "", "€1", "", D1),
        ("https://s1.example", "u1", "", " padded ", "", "", "€1", "", D1),
        ("https://s1.example", "u2", "K", "t", "b", "c", "€2", "In Stock", D2),
        ("https://s2.example", "u3", "K", "t", "b", "c", "€3", "", D2),
    ]
    df = spark.createDataFrame(rows, schemas.PRIOR_PRODUCTS)
    out = tempfile.mkdtemp(prefix="run-sink-")
    write_catalog(df, out)
    rerun = spark.createDataFrame([("https://s1.example", "u2", "K", "t", "b", "c", "€9", "In Stock", D2)],
                                  schemas.PRIOR_PRODUCTS)
    write_catalog(rerun, out)
    back = sorted(map(tuple, read_catalog(spark, out, schemas.PRIOR_PRODUCTS).collect()))
    expected = sorted([rows[0], rows[1], rerun.collect()[0], rows[3]])
    assert back == sorted(tuple(r) for r in expected)
    assert all(v is not None for r in back for v in r)


def test_streamed_feed_equals_batch_skus(spark, sf001):
    # The streamed feed keeps every product page whose SKU is found, as the batch SKU job does.
    streamed = streaming.stream_product_feed_job(spark, sf001)
    batch = staged.product_skus(spark, sf001).select("page_id", "product_url", "sku")
    assert streamed.count() == streamed.select("page_id").distinct().count()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_streamed_rejects_equal_batch_rejects(spark, sf001):
    streamed = streaming.stream_rejects_job(spark, sf001).select("page_id", "reason")
    batch = staged.quarantine_products(spark, sf001).select("page_id", "reason")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_streamed_catalog_equals_batch_products(spark, sf001):
    streamed = streaming.stream_catalog_job(spark, sf001).drop("time_strap")
    batch = staged.extract_products(spark, sf001).drop("time_strap")
    cols = sorted(batch.columns)
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))


def test_csv_catalog_keeps_blanks_spaces_and_newlines(spark):
    # Made-up catalog rows with values that default CSV options would alter.
    rows = [("https://s1.example", "u1", "", "  padded  ", 'a "quote"', "line\nbreak", "€1", "", D1)]
    df = spark.createDataFrame(rows, schemas.PRIOR_PRODUCTS)
    out = tempfile.mkdtemp(prefix="run-csv-")
    write_catalog(df, out, fmt="csv")
    back = [tuple(r) for r in read_catalog(spark, out, schemas.PRIOR_PRODUCTS, fmt="csv").collect()]
    assert back == rows
