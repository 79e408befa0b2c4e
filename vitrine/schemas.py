"""Declared schemas of the input tables and of the catalog outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, TS, D = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampNTZType(), T.DateType()


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SHOP_PAGES = _struct(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS), ("content_type", S))
PAGE_STREAM = _struct(
    ("page_id", L), ("url", S), ("html", S), ("profile", S), ("stage", S),
    ("fetched_at", TS), ("arrived_at", TS), ("trail", T.ArrayType(S)),
)
SITE_PROFILES = _struct(("site_id", L), ("profile", S), ("host", S), ("domain_url", S), ("enabled", B))
CRAWL_STARTS = _struct(("start_id", L), ("site_id", L), ("url", S), ("added_at", TS))
PRIOR_PRODUCTS = _struct(
    ("domain_url", S), ("product_url", S), ("sku", S), ("title", S), ("brand", S),
    ("end_category", S), ("price", S), ("stock", S), ("run_date", D),
)
REJECT_HISTORY = _struct(("profile", S), ("url", S), ("stage", S), ("reason", S), ("run_date", D))

TABLES = {
    "shop_pages": SHOP_PAGES,
    "page_stream": PAGE_STREAM,
    "site_profiles": SITE_PROFILES,
    "crawl_starts": CRAWL_STARTS,
    "prior_products": PRIOR_PRODUCTS,
    "reject_history": REJECT_HISTORY,
}

# The 31 product columns, all strings; missing values are ''.
PRODUCT_COLUMNS = [
    "domain_url", "product_url", "sku", "mfg_number", "item_number", "gtin", "parent_sku",
    "title", "brand", "end_category", "breadcrumbs", "description", "features", "price",
    "strike_price", "uom", "upc", "quantity", "stock", "weight", "warning", "time_strap",
    "industry_id", "meta_title", "meta_description", "meta_keywords", "other_details",
    "ratings", "reviews", "5_ratings", "1_ratings",
]
SPEC_COLUMNS = ["domain_url", "product_url", "sku", "attribute_group", "attribute_name", "attribute_value"]
MEDIA_COLUMNS = ["domain_url", "product_url", "sku", "media_type", "media_url", "media_name", "media_counts"]
FACET_COLUMNS = ["domain_url", "category_url", "category_name", "facet_group", "facet_value"]
REJECT_COLUMNS = ["profile", "url", "stage", "reason"]
LINK_COLUMNS = ["profile", "src_url", "src_stage", "dst_url", "dst_stage", "kind", "pos", "trail"]

# Layout names.
CARD, SITEMAP, TABLE = "card_store", "sitemap_store", "table_store"
