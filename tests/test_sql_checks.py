"""Jobs compared with DuckDB SQL that states what they return, over the sf0.01 tables."""

import datetime
import decimal
import os
from collections import Counter

import duckdb
import pytest

from vitrine.plans import crawl, history, staged
from vitrine.sources import tables

CHECKS = {
    "scan_pages": (tables.scan_pages_job, tables.SCAN_PAGES_SQL),
    "dedupe_pages": (crawl.dedupe_pages_job, crawl.DEDUPE_PAGES_SQL),
    "route_pages": (crawl.route_pages_job, crawl.ROUTE_PAGES_SQL),
    "seed_frontier": (crawl.seed_frontier_job, crawl.SEED_FRONTIER_SQL),
    "sitemap_urls": (crawl.sitemap_urls_job, crawl.SITEMAP_URLS_SQL),
    "category_urls": (crawl.category_urls_job, crawl.CATEGORY_URLS_SQL),
    "write_catalog": (history.write_catalog_job, history.WRITE_CATALOG_SQL),
    "write_rejects": (history.write_rejects_job, history.WRITE_REJECTS_SQL),
    "latest_prior_products": (history.latest_prior_products, history.LATEST_PRIOR_PRODUCTS_SQL),
    "category_product_counts": (history.category_product_counts, history.CATEGORY_PRODUCT_COUNTS_SQL),
    "duplicate_skus": (history.duplicate_skus, history.DUPLICATE_SKUS_SQL),
    "reject_summary": (history.reject_summary, history.REJECT_SUMMARY_SQL),
    "recovered_rejects": (history.recovered_rejects, history.RECOVERED_REJECTS_SQL),
    "price_amounts": (history.price_amounts, history.PRICE_AMOUNTS_SQL),
    "late_arrivals": (staged.late_arrivals, staged.LATE_ARRIVALS_SQL),
    "clean_text": (staged.clean_text_job, staged.CLEAN_TEXT_SQL),
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(CHECKS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    job, sql = CHECKS[name]
    path = os.path.join(data_root, folder)
    df = job(spark, path)
    cols, expected = _duck(path, sql)
    got = df.select(*cols).collect()
    # duplicate_skus is empty at every scale of the given tables; test_history covers it.
    assert len(got) > 0 or name == "duplicate_skus"
    assert Counter(tuple(_norm(v) for v in r) for r in got) == Counter(tuple(_norm(v) for v in r) for r in expected)
