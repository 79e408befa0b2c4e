"""The crawl walk on real stored pages against a plain Python crawl.

The plain crawl finds links with regular expressions on the raw HTML, resolves them
with urllib and walks breadth-first; it shares no code with the library.
"""

import html
import os
import re
from collections import deque
from urllib.parse import urljoin

import duckdb
import pytest

from vitrine.plans import crawl

HREF = re.compile(r'<a\b[^>]*?\bhref="([^"]*)"')


def _hrefs(block):
    return [html.unescape(h) for h in HREF.findall(block or "")]


def _block(pattern, body):
    m = re.search(pattern, body, re.S)
    return m.group(1) if m else ""


def _next(body):
    found = [(m.start(), html.unescape(m.group(1)))
             for p in (r'<a aria-label="Next page" href="([^"]*)"', r'<link rel="next" href="([^"]*)"')
             for m in re.finditer(p, body)]
    found.sort()
    return [found[0][1]] if found and found[0][1] else []


def _resolve(base, href):
    return urljoin(base, href.strip()).split("#")[0]


def _edges(profile, stage, url, body):
    """(dst_stage, dst_url) pairs out of a page read in ``stage``."""
    out = []
    if profile == "card_store":
        if stage == "seed":
            out = [("listing", h) for h in _hrefs(_block(r'<div class="flex items-center space-x-2">.*?</div>\s*<ul>(.*?)</ul>', body))]
        elif stage == "listing":
            cards = [html.unescape(h) for h in re.findall(
                r'<a href="([^"]*)"><div class="card card--product card--outline">', body)]
            if cards:
                out = [("product", h) for h in cards] + [("listing", h) for h in _next(body)]
            else:
                out = [("listing", h) for h in _hrefs(_block(r'<div id="main-content-outer">(.*?)</div>', body))]
    elif profile == "sitemap_store":
        if stage == "seed":
            locs = [html.unescape(x) for x in re.findall(r"<loc>(.*?)</loc>", body)]
            return [("listing", u.split("#")[0]) for u in locs if ".html" not in u]
        if stage == "listing":
            facets = re.search(r'<div class="accordion-drop">\s*<input', body)
            products = [html.unescape(h) for h in re.findall(r'<div class="product-info"><a href="([^"]*)"', body)]
            if facets and products:
                nxt = _next(body)
                out = [("product", h) for h in products]
                out += [("listing", h) for h in nxt] if nxt else [
                    ("listing", h) for h in _hrefs(_block(r'<div id="main-content-outer">(.*?)</div>', body))]
    elif profile == "table_store":
        listing = [("product", html.unescape(h)) for h in re.findall(r'<div class="image"><a href="([^"]*)"', body)]
        listing += [("listing", html.unescape(h)) for h in re.findall(
            r'<a class="right-arrow nav-navigation-link" href="([^"]*)"', body)][:1]
        if stage == "seed":
            out = [("hub", h) for h in _hrefs(_block(r"<div>Categories</div>(.*?)</div>", body))]
        elif stage == "hub":
            subs = _hrefs(_block(r'<span class="subcategories">(.*?)</span>', body))
            out = [("listing", h) for h in subs] if subs else listing
        elif stage == "listing":
            out = listing
    return [(s, _resolve(url, h)) for s, h in out]


def _plain_crawl(folder):
    con = duckdb.connect()
    shops = {h.lower(): (sid, prof) for sid, prof, h in con.execute(
        f"SELECT site_id, profile, host FROM '{folder}/site_profiles.parquet' WHERE enabled").fetchall()}
    pages = {}
    for url, body in con.execute(f"""
            SELECT url, html FROM (
              SELECT split_part(url, '#', 1) AS url, html, row_number() OVER (
                PARTITION BY split_part(url, '#', 1) ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS rn
              FROM '{folder}/shop_pages.parquet') WHERE rn = 1""").fetchall():
        host = re.match(r"[a-z]+://([^/?#]*)", url).group(1).lower()
        if host in shops:
            pages[url] = (shops[host][1], body)
    seeds = [(shops_by_id, u.split("#")[0]) for shops_by_id, u in con.execute(
        f"SELECT site_id, url FROM '{folder}/crawl_starts.parquet'").fetchall()]
    profile_of = {sid: prof for sid, prof in shops.values()}
    depth = {}
    missing = set()
    visits = []
    todo = deque()
    for sid, url in seeds:
        if sid in profile_of and url in pages:
            node = (pages[url][0], "seed", url)
            if node not in depth:
                depth[node] = 0
                todo.append(node)
    while todo:
        node = todo.popleft()
        profile, stage, url = node
        body = pages[url][1]
        if body is None or stage == "product":
            continue
        for dst_stage, dst in _edges(profile, stage, url, body):
            nxt = (profile, dst_stage, dst)
            if dst not in pages:
                missing.add(nxt)
                continue
            if dst_stage == "product":
                visits.append((url, dst))
            if nxt not in depth:
                depth[nxt] = depth[node] + 1
                todo.append(nxt)
    return depth, missing, visits


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_reachable_pages_match_a_plain_crawl(spark, data_root, name):
    folder = os.path.join(data_root, name)
    expected, missing, visits = _plain_crawl(folder)
    got = {(r.profile, r.stage, r.url): r.depth for r in crawl.reachable_pages_job(spark, folder).collect()}
    assert len(expected) > 1000
    assert got == expected
    rejects = {(r.profile, r.stage, r.url) for r in crawl.missing_page_rejects_job(spark, folder).collect()}
    assert rejects == missing and missing
    got_visits = sorted((r.src_url, r.product_url) for r in crawl.catalog_product_visits_job(spark, folder).collect())
    assert got_visits == sorted(visits)
