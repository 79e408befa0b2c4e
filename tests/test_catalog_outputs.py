"""The written catalog, links not seen before, the product feed and distinct media, on a made-up shop."""

import datetime
from collections import Counter

import pytest
from pages import CARD_LISTING, CARD_PRODUCT, FETCHED, staged
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.plans import crawl
from vitrine.plans import staged as jobs

HOME = ('<div class="flex items-center space-x-2"></div><ul><li><a href="/hub"></a></li><li><a href="/sale"></a></li></ul>')
HUB = '<div id="main-content-outer"><ul><li><a href="/sale"></a></li><li><a href="/new"></a></li><li><a href="/new"></a></li></ul></div>'
DAY, NEXT_DAY = datetime.date(2026, 10, 3), datetime.date(2026, 10, 4)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))
    no_trail = CARD_PRODUCT.replace('class="breadcrumb"', 'class="x"')
    pages = [("/", HOME), ("/hub", HUB), ("/sale", CARD_LISTING), ("/new", CARD_LISTING.replace("/p/1.html", "/p/2.html")),
             ("/p/1.html", CARD_PRODUCT), ("/p/2.html", no_trail), ("/p/3.html", CARD_PRODUCT)]
    rows = [(k, f"https://a.example{path}", html, FETCHED, "text/html") for k, (path, html) in enumerate(pages)]
    tables = {"shop_pages": rows + [(99, "https://unknown.example/", "", FETCHED, "text/html")],
              "site_profiles": [(1, "card_store", "a.example", "https://a.example", True)],
              "crawl_starts": [(1, 1, "https://a.example/", FETCHED)]}
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    products = [{"url": "u1", "html": CARD_PRODUCT}, {"url": "u2", "html": no_trail}, {"url": "u1", "html": CARD_PRODUCT, "page_id": 1}]
    staged(spark, [{"profile": "card_store", "stage": "product", **p} for p in products]).write.parquet(f"{folder}/page_stream.parquet")
    return folder


def test_all_five_tables_are_written_and_a_rerun_replaces_its_day(spark, shop, tmp_path):
    out = str(tmp_path)
    for day in (DAY, NEXT_DAY, NEXT_DAY):
        paths = crawl.extract_catalog(spark, shop, out, run_date=day, run_ts=datetime.datetime(2026, 10, 3))
    counts = {name: Counter(r.run_date for r in spark.read.parquet(path).select("run_date").collect()) for name, path in paths.items()}
    one = {"products": 2, "specifications": 4, "media": 4, "facets": 4}
    assert {name: counts[name] for name in one} == {name: {DAY: n, NEXT_DAY: n} for name, n in one.items()}
    assert counts["rejects"][NEXT_DAY] == 2 * counts["rejects"][DAY]  # the reject log keeps every run
    first = spark.read.parquet(paths["products"]).where(F.col("run_date") == DAY).orderBy("product_url").collect()
    assert [(r.product_url, r.sku, r.breadcrumbs) for r in first] == [
        ("https://a.example/p/1.html", "A-1", "Home|Sale"), ("https://a.example/p/2.html", "A-1", "Home|Sale")]
    assert {(r.url, r.reason) for r in spark.read.parquet(paths["rejects"]).collect()} == {
        ("https://unknown.example/", "unsupported_site"), ("https://a.example/sale?page=2", "missing_page"),
        ("https://a.example/new?page=2", "missing_page")}


def test_only_targets_not_requested_before_are_unseen(spark, shop):
    # The menu already leads to /sale; /new is first found on the hub, twice.
    assert [tuple(r) for r in crawl.unseen_links_job(spark, shop).collect()] == [("card_store", "https://a.example/new", "listing")]


def test_menu_links_come_from_start_pages(spark, shop):
    got = sorted((r.pos, r.href, r.dst_url) for r in crawl.nav_links_job(spark, shop).collect())
    assert got == [(0, "/hub", "https://a.example/hub"), (1, "/sale", "https://a.example/sale")]


def test_feed_has_usable_pages_once(spark, shop):
    assert [tuple(r) for r in jobs.product_feed(spark, shop).collect()] == [(1, "u1", "A-1")]


def test_media_are_distinct_within_a_page(spark, shop):
    got = sorted(map(tuple, jobs.distinct_media(spark, shop).collect()))
    assert got == [(1, "Video", "//v.example/1", 0), (2, "Video", "//v.example/1", 0)]
