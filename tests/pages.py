"""Hand-written shop pages for the tests, and helpers that stage them as DataFrames.

The shops, hosts, products and prices are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from vitrine import schemas

FETCHED = datetime(2026, 10, 3, 14, 5, 0)

CARD_PRODUCT = """<html><head><meta property="og:title" content="Oak Desk"/><meta property="og:description" content=" A desk "/>
<script>{"availability": "https://schema.org/InStock", "x": 1}</script></head><body>
<nav class="breadcrumb"><a>Home</a> <a>Desks</a></nav>
<div class="hn-product__title "> Oak Desk </div><span class="variant-sku variant-sku__font">A-1</span>
<div class="price"> £199.00 </div><span class="price-rrp">RRP £249.00</span>
<div class="hn-tab-list__description"><p>Solid <b>oak</b>.</p><p>Oiled.</p><ul><li>Two drawers</li><li>Cable tray</li></ul></div>
<div class="hn-desktop"><div class="flex-video"><iframe src="//v.example/1"></iframe><iframe src="//v.example/1"></iframe></div></div>
<div class="product-image"><div id="image-gallery"><a href="//i.example/1.jpg?v=2&amp;w=800"></a></div>
<div class="hn-tab-list__spec"><div class="mb-5"><h4>General</h4><ul>
<li><span class="font-bold text-base">Brand</span><span class="w-3/4">Acme</span></li>
<li><span class="font-bold text-base">Weight</span><span class="w-3/4"> 20 kg</span></li>
</ul></div></div></div></body></html>"""

CARD_LISTING = """<html><body><nav class="breadcrumb"><a>Home</a> <a>Sale</a></nav><h1>Sale</h1>
<div class="accordion facet-filter-elements"><div class="accordion-item"><h2>Price</h2>
<div class="accordion-collapse collapse show"><div class="accordion-body"><hn-price-range-filter data-maxprice="500.00">
<input class="product-price-input__box pricerange-min"/><input class="product-price-input__box pricerange-max"/>
</hn-price-range-filter></div></div></div></div>
<div class="card-wrapper hn-card-wrapper"><a href="/p/1.html"><div class="card card--product card--outline"></div></a></div>
<a aria-label="Next page" href="?page=2"></a></body></html>"""

SITEMAP_PRODUCT = """<html><head><meta property="og:title" content="Kettle"/><meta name="description" content=" Fast "/><meta name="keywords" content="tea"/>
<script>p = {'sku': 'B-1', 'image': '', 'mpn': "K9", 'gtin': "0012345", 'offerPrice': 1}</script></head><body>
<div class="breadcrumbs-container"><ul><li>Home</li><li>Kitchen</li><li>Kettle</li></ul></div><h1>Kettle</h1>
<span class="price  "><span class="price-num">€</span> <span class="price-num">39</span></span>
<span class="price-old">RRP €49</span><input value="Add to cart"/><span itemprop="ratingValue">4.5</span>
<div id="content_description"><p>Boils <b>fast</b>.</p><h5>Features:</h5><ul><li>1.7 L</li></ul>
<h5>Warning</h5><ul><li>Hot</li><li>Heavy</li></ul></div>
<div class="cm-image-wrap center"><a href=" https://i.example/k.jpg "></a></div>
<div id="content_features"><h6>General</h6><table class="table-product-features">
<tr><th>Heading only</th></tr><tr><th><strong>Brand</strong></th><td>Acme</td></tr></table></div></body></html>"""

SITEMAP_LISTING = """<html><body><div class="breadcrumbs-container"><ul><li><a>Home</a></li><li><span>Kitchen</span></li></ul></div>
<div class="content collapse-single-content"><div class="filter-list attraqt_facet ">
<div class="filter-heading accordion-title ">Brand</div>
<div class="accordion-drop"><input value="Acme"/><input value="[0-50]"/><input value="Update"/></div></div></div>
<div class="product-info"><a href="/p/1.html"></a></div></body></html>"""

SITEMAP_XML = ('<urlset><url><loc>https://b.example/kitchen/</loc></url>'
               '<url><loc>https://b.example/p/1.html</loc></url></urlset>')

TABLE_PRODUCT = """<html><body><div id="location"><span itemprop="name">Home</span><span itemprop="name">Hinges</span><span itemprop="name">Hinge</span></div>
<h1 class="product-main-title">Hinge</h1><span class="product-price-value">$<b>4.50</b></span>
<span class="product-market-price">$4.50</span><p>12 In Stock</p><span itemprop="description">Steel.<br/>Soft close.</span>
<div data-type="image-additional"><a href="/b.jpg"></a><a href="/a.jpg"></a><a href="/b.jpg"></a></div>
<div id="block_product_details"><div data-type="features"><table>
<tr><td>Manufacturer</td><td>Acme</td></tr><tr><td>Part Number</td><td>C-1</td></tr>
<tr><td class="property-feature-name">Manufacturer's Part</td><td class="property-value">H7</td></tr>
<tr><td>Weight</td><td>0.2 <i>lb</i></td></tr></table></div></div>
<div><h2>Additional resources</h2></div>
<div><a href="#" onclick="javascript:show('/embed/abc&amp;filename=x')"></a><a href="//d.example/h.pdf"></a></div></body></html>"""

TABLE_LISTING = """<html><body><div class="common-header">Hinges</div><div class="rf-customer-filters"><div class="rf-filters-buttons"></div>
<table><tr><td><table><tr><td><span class="rf-element-title red">Finish</span></td></tr></table>
<div class="rf-element-box"><span class="rf-txt-active"><label> Nickel </label></span></div></td></tr></table>
<span class="rf-element-title red">Price</span><label>Min Value</label><input value="1"/><label>Max Value</label><input value="9"/></div>
<div class="image"><a href="/p/1.html"></a></div></body></html>"""


def staged(spark: SparkSession, rows: list[dict]):
    """A page_stream-shaped DataFrame; missing fields default to a fetch time and no trail."""
    names = [f.name for f in schemas.PAGE_STREAM.fields]
    full = []
    for i, r in enumerate(rows):
        base = {"page_id": i + 1, "fetched_at": FETCHED, "arrived_at": FETCHED, "trail": None}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, schemas.PAGE_STREAM)
