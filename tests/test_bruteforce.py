"""Fields of real staged pages checked against plain regex extraction of the raw HTML."""

import html
import os
import re

import duckdb

from vitrine.plans import staged

TITLE = {
    "card_store": r'<div class="hn-product__title ">([^<]*)',
    "sitemap_store": r"<h1>([^<]*)",
    "table_store": r'<h1 class="product-main-title">([^<]*)',
}
SKU = {
    "card_store": r'<span class="variant-sku variant-sku__font">([^<]*)',
    "table_store": r"<td>Part Number</td><td>([^<]*)</td>",
}


def _first(pattern, body):
    m = re.search(pattern, body)
    return html.unescape(m.group(1)).strip() if m else ""


def _price(profile, body):
    if profile == "card_store":
        return " ".join(html.unescape(x).strip() for x in re.findall(r'<div class="price">([^<]*)</div>', body))
    if profile == "table_store":
        m = re.search(r'<span class="product-price-value">(.*?)</span>', body)
        return html.unescape(re.sub(r"<[^>]+>", "", m.group(1))).strip() if m else ""
    return None


def test_titles_prices_and_skus_match_regex(spark, sf001):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT page_id, profile, html FROM '{os.path.join(sf001, 'page_stream.parquet')}' "
        "WHERE stage = 'product'"
    ).fetchall()
    titles = {r.page_id: r.title for r in staged.product_titles(spark, sf001).collect()}
    prices = {r.page_id: r.price for r in staged.product_prices(spark, sf001).collect()}
    skus = {r.page_id: r.sku for r in staged.product_skus(spark, sf001).collect()}
    checked = 0
    for page_id, profile, body in rows:
        assert titles[page_id] == _first(TITLE[profile], body), page_id
        price = _price(profile, body)
        if price is not None:
            assert prices[page_id] == price, page_id
        if profile in SKU:
            assert skus[page_id] == _first(SKU[profile], body), page_id
        checked += 1
    assert checked == len(titles) > 0


def _expected_brand_stock_images(profile, body):
    if profile == "card_store":
        brand = _first(r'<span class="font-bold text-base">Brand</span><span class="w-3/4">([^<]*)', body)
        m = re.search(r'"availability":.*?org/\s*(.*?)\s*",', body)
        stock = m.group(1) if m else "Out Stock"
        gallery = re.search(r'<div id="image-gallery">(.*?)</div>', body, re.S)
        hrefs = [html.unescape(x).split("&")[0] for x in re.findall(r'href="([^"]*)"', gallery.group(1))] if gallery else []
        images = ["https:" + h if h.startswith("//") else h for h in hrefs]
    elif profile == "sitemap_store":
        brand = _first(r"<strong>Brand</strong></th><td>([^<]*)", body)
        stock = "In Stock" if 'value="Add to cart"' in body else "Out Stock"
        images = [html.unescape(x).strip() for x in re.findall(r'<div class="cm-image-wrap center"><a href="([^"]*)"', body)]
    else:
        brand = _first(r"<td[^>]*>Manufacturer[^<]*</td><td[^>]*>([^<]*)", body)
        stock = _first(r">([^<]*In Stock[^<]*)<", body)
        block = re.search(r'<div data-type="image-additional">(.*?)</div>', body, re.S)
        images = list(dict.fromkeys(html.unescape(x) for x in re.findall(r'href="([^"]*)"', block.group(1)))) if block else []
    return brand, stock, images


def test_brands_stock_and_images_match_regex(spark, sf001):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT page_id, profile, html FROM '{os.path.join(sf001, 'page_stream.parquet')}' "
        "WHERE stage = 'product'"
    ).fetchall()
    brands = {r.page_id: r.brand for r in staged.product_brands(spark, sf001).collect()}
    stock = {r.page_id: r.stock for r in staged.product_stock(spark, sf001).collect()}
    images = {}
    for r in staged.product_images(spark, sf001).collect():
        images.setdefault(r.page_id, []).append((r.media_counts, r.media_url))
    for page_id, profile, body in rows:
        brand, in_stock, urls = _expected_brand_stock_images(profile, body)
        assert brands[page_id] == brand, page_id
        assert stock[page_id] == in_stock, page_id
        assert [u for _, u in sorted(images.get(page_id, []))] == urls, page_id
