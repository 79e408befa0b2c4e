"""Catalog rows extracted from hand-written pages of each layout."""

from pyspark.sql import functions as F

from pages import (CARD_LISTING, CARD_PRODUCT, SITEMAP_LISTING, SITEMAP_PRODUCT, TABLE_LISTING,
                   TABLE_PRODUCT, staged)
from vitrine.operators import catalog_rows as CR
from vitrine.operators.staged import parse_staged
from vitrine.plans import staged as ST


def _products(spark, rows):
    parsed = parse_staged(staged(spark, rows), "product").withColumn("domain_url", F.lit("https://shop.example"))
    return parsed


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_card_product(spark):
    parsed = _products(spark, [{"url": "https://a.example/p/1.html", "html": CARD_PRODUCT,
                                "profile": "card_store", "stage": "product"}])
    row = _one(ST.product_rows(parsed))
    expected = dict(sku="A-1", title="Oak Desk", brand="Acme", end_category="Desks", breadcrumbs="Home|Desks",
                    description="Solid oak. Oiled.", features="Two drawers\nCable tray", price="£199.00",
                    strike_price="£249.00", stock="InStock", weight=" 20 kg", meta_title="Oak Desk",
                    meta_description=" A desk ", time_strap="03-10-2026 02:05 PM")
    for k, v in expected.items():
        assert row[k] == v, k
    blanks = set(row) - set(expected) - {"domain_url", "product_url", "page_id"}
    assert all(row[k] == "" for k in blanks)
    media = {(r.media_type, r.media_url, r.media_counts) for r in ST.media_table(parsed).collect()}
    assert media == {("Video", "https://v.example/1", 1), ("Image", "https://i.example/1.jpg?v=2", 1)}
    specs = [(r.attribute_group, r.attribute_name, r.attribute_value) for r in ST.spec_table(parsed).collect()]
    assert specs == [("General", "Brand", "Acme"), ("General", "Weight", "20 kg")]
    assert ST.quarantine(parsed).count() == 0


def test_card_listing_trail_wins(spark):
    parsed = _products(spark, [{"url": "https://a.example/p/1.html", "html": CARD_PRODUCT, "profile": "card_store",
                                "stage": "product", "trail": ["Home", "Sale"]}])
    row = _one(ST.product_rows(parsed))
    assert (row["breadcrumbs"], row["end_category"]) == ("Home|Sale", "Sale")


def test_sitemap_product(spark):
    parsed = _products(spark, [{"url": "https://b.example/p/1.html", "html": SITEMAP_PRODUCT,
                                "profile": "sitemap_store", "stage": "product"}])
    row = _one(ST.product_rows(parsed))
    expected = dict(sku="B-1", parent_sku="B-1", mfg_number="K9", gtin="0012345", title="Kettle", brand="Acme",
                    end_category="Kitchen", breadcrumbs="Home|Kitchen", description="Boils fast . Features: Warning",
                    features="1.7 L\nHot\nHeavy", price="€39", strike_price="€49", stock="In Stock", warning="Hot",
                    meta_title="Kettle", meta_description="Fast", meta_keywords="tea", ratings="4.5", reviews="0")
    for k, v in expected.items():
        assert row[k] == v, k
    media = [(r.media_type, r.media_url, r.media_counts) for r in ST.media_table(parsed).collect()]
    assert media == [("Image", "https://i.example/k.jpg", 1)]
    specs = [(r.attribute_group, r.attribute_name, r.attribute_value) for r in ST.spec_table(parsed).collect()]
    assert specs == [("General", "Brand", "Acme")]


def test_table_product(spark):
    parsed = _products(spark, [{"url": "https://c.example/p/1.html", "html": TABLE_PRODUCT,
                                "profile": "table_store", "stage": "product"}])
    row = _one(ST.product_rows(parsed))
    expected = dict(sku="C-1", mfg_number="H7", title="Hinge", brand="Acme", end_category="Hinges",
                    breadcrumbs="Home>Hinges", description="Steel.\nSoft close.", price="$4.50", strike_price="",
                    stock="12 In Stock", weight="0.2 lb")
    for k, v in expected.items():
        assert row[k] == v, k
    media = sorted((r.media_type, r.media_url, r.media_counts) for r in ST.media_table(parsed).collect())
    assert media == [("Image", "/a.jpg", 2), ("Image", "/b.jpg", 1), ("PDF", "https://d.example/h.pdf", 1),
                     ("Video", "https://www.youtube.com/watch?v=abc", 1)]
    specs = [(r.attribute_group, r.attribute_name, r.attribute_value) for r in ST.spec_table(parsed).collect()]
    assert specs == [("", "Manufacturer", "Acme"), ("", "Part Number", "C-1"),
                     ("", "Manufacturer's Part", "H7"), ("", "Weight", "0.2 lb")]


def _listings(spark, rows):
    return parse_staged(staged(spark, rows), "listing").withColumn("domain_url", F.lit("https://shop.example"))


def test_listing_facets(spark):
    parsed = _listings(spark, [
        {"url": "https://a.example/c/sale", "html": CARD_LISTING, "profile": "card_store", "stage": "listing"},
        {"url": "https://b.example/kitchen/", "html": SITEMAP_LISTING, "profile": "sitemap_store", "stage": "listing"},
        {"url": "https://c.example/hinges/", "html": TABLE_LISTING, "profile": "table_store", "stage": "listing"},
    ])
    facets = sorted((r.category_name, r.facet_group, r.facet_value) for r in ST.facet_table(parsed).collect())
    assert facets == sorted([("Sale", "Price", "0.00"), ("Sale", "Price", "500.00"), ("Kitchen", "Brand", "Acme"),
                             ("Hinges", "Finish", "Nickel"), ("Hinges", "Price", "1"), ("Hinges", "Price", "9")])
    kinds = {r.url: r.kind for r in parsed.select("url", CR.page_kind().alias("kind")).collect()}
    assert kinds == {"https://a.example/c/sale": "listing", "https://b.example/kitchen/": "listing",
                     "https://c.example/hinges/": "listing"}
