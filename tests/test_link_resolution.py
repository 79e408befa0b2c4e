"""Link bases, stock wording, shop lookup and mixed table files. All pages and shops are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pages import CARD_LISTING, SITEMAP_XML, TABLE_PRODUCT, staged
from vitrine import schemas
from vitrine.functions import urls
from vitrine.plans import crawl, staged as jobs
from vitrine.sources import tables

DAY = datetime(2026, 10, 3)
MENU = ('<html><head><base href="/shop/"></head><body><div class="flex items-center space-x-2"></div>'
        '<ul><li><a href="sale"></a></li></ul></body></html>')
LISTING = CARD_LISTING.replace("<html>", '<html><head><base href="/shop/"></head>').replace('"/p/1.html"', '"1.html"')


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))

    def write(name, rows):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")

    write("shop_pages", [
        (1, "https://a.example/", MENU, DAY, "text/html"),
        (2, "https://a.example/shop/sale", LISTING, DAY, "text/html"),
        (3, "https://off.example/x", "", DAY, "text/html"),
        (4, "https://a.example/shop/1.html", "<p></p>", DAY, "text/html"),
        (5, "https://b.example/map.xml", SITEMAP_XML, DAY, "application/xml"),
    ])
    write("site_profiles", [(1, "card_store", "a.example", "https://a.example", True),
                            (2, "table_store", "off.example", "https://off.example", False),
                            (3, "sitemap_store", "b.example", "https://b.example", True)])
    write("crawl_starts", [(1, 1, "https://a.example/#top", DAY)])
    staged(spark, [
        {"url": "https://a.example/shop/sale", "profile": "card_store", "stage": "listing", "html": LISTING},
        {"url": "https://off.example/x", "profile": "table_store", "stage": "product",
         "html": TABLE_PRODUCT.replace("12 In Stock", "Qty: <b>5</b> In Stock")},
    ]).write.parquet(f"{folder}/page_stream.parquet")
    return folder


def test_every_link_job_uses_the_base_of_the_page(spark, shop):
    assert [r.dst_url for r in crawl.nav_links_job(spark, shop).collect()] == ["https://a.example/shop/sale"]
    assert [r.dst_url for r in jobs.product_links(spark, shop).collect()] == ["https://a.example/shop/1.html"]
    assert [r.dst_url for r in jobs.next_page_links(spark, shop).collect()] == ["https://a.example/shop/?page=2"]
    assert [r.page_id for r in crawl.follow_links_job(spark, shop).collect()] == [4]
    assert {r.url for r in crawl.reachable_pages_job(spark, shop).collect()} == {
        "https://a.example/", "https://a.example/shop/sale", "https://a.example/shop/1.html"}


def test_link_graph_is_the_union_of_its_parts(spark, shop):
    found = {(r.kind, r.profile, r.src_stage, r.pos, r.dst_url) for r in crawl.extract_links_job(spark, shop).collect()}
    assert found == {
        ("nav", "card_store", "seed", 0, "https://a.example/shop/sale"),
        ("sitemap", "sitemap_store", "seed", 0, "https://b.example/kitchen/"),
        ("next", "card_store", "listing", 0, "https://a.example/shop/?page=2"),
        ("product", "card_store", "listing", 0, "https://a.example/shop/1.html"),
    }


def test_start_and_target_pages_are_found_without_reading_bodies(spark, shop):
    assert [(r.page_id, r.url) for r in crawl.seed_frontier_job(spark, shop).collect()] == [(1, "https://a.example/")]
    plan = crawl.seed_frontier_job(spark, shop)._jdf.queryExecution().executedPlan().toString()
    assert "html" not in plan


def test_disabled_shops_still_name_their_pages(spark, shop):
    assert [r.domain_url for r in jobs.stamp_provenance(spark, shop).collect()] == ["https://off.example"]


def test_stock_is_the_first_text_that_says_so(spark, shop):
    assert [r.stock for r in jobs.product_stock(spark, shop).collect()] == ["In Stock"]


def test_odd_links_resolve_or_stay(spark):
    rows = [("MAILTO:a@b.example", "mailto:a@b.example"), ("http://[site]/../x", "http://[site]/../x"), ("../y#z", "https://a.example/y")]
    links = spark.createDataFrame(rows, "href string, want string").withColumn("page", F.lit("https://A.example/p/q"))
    for r in urls.with_resolved(links, "page", "href", "dst").collect():
        assert r.dst == r.want


def test_a_file_of_another_type_fails_the_read(spark, tmp_path):
    path = f"{tmp_path}/crawl_starts.parquet"
    rows = spark.createDataFrame([(1, 1, "https://a.example/", DAY)], schemas.CRAWL_STARTS)
    rows.write.parquet(path)
    assert tables.read_table(spark, str(tmp_path), "crawl_starts").count() == 1
    rows.withColumn("start_id", F.col("start_id").cast("int")).write.mode("append").parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="start_id.*int"):
        tables.read_table(spark, str(tmp_path), "crawl_starts")
