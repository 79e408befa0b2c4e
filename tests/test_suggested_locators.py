"""Locators suggested from earlier captures; the pages are made up for the tests."""

import html as entities
import os
import re
from collections import Counter

import duckdb
import pytest
from vitrine.operators.suggested_locators import FIELDS, page_elements, suggest_locators
from vitrine.plans import history

TAG = re.compile(r"<!--.*?-->|<!.*?>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)


def plain_elements(html):
    """(tag, class, nth) -> text, by pairing the tags of a page that a pattern finds."""
    waiting, done, at = [], [], 0
    for i, tag in enumerate(TAG.finditer(html)):
        closing, name, rest = tag.groups()
        if not name:
            continue
        if not closing:
            cls = re.search(r'\sclass="([^"]*)"', rest)
            waiting.append((i, name, cls.group(1) if cls else "", tag.end()))
        elif any(w[1] == name for w in waiting):
            while waiting[-1][1] != name:
                waiting.pop()
            done.append((*waiting.pop(), tag.start()))
    places, found = Counter(), {}
    for _, name, cls, start, end in sorted(done):
        places[name, cls] += 1
        found[name, cls, places[name, cls]] = "".join(entities.unescape(TAG.sub("", html[start:end])).split())
    return found


def products(spark, rows):
    names = ["domain_url", "html", *FIELDS]
    return spark.createDataFrame([tuple(r.get(n, "") for n in names) for r in rows], ", ".join(f"{n} string" for n in names))


def test_elements_are_placed_by_tag_and_class_and_need_an_end_tag():
    page = '<P class="a ">x</P><p class="a ">never closed<div>y &amp;\xa0z<p class="a ">w</p></div><br/><script>"q"</script>'
    found = {(e["tag"], e["css_class"], e["nth"]): e["text"] for e in page_elements(page, 99)}
    assert found == {("p", "a ", 1): "x", ("p", "a ", 2): "w", ("div", "", 1): "y&zw", ("script", "", 1): '"q"'}
    assert [e["text"] for e in page_elements(page, 1)] == ["x", "w"]
    assert page_elements("", 9) == page_elements("</b></i><i", 9) == []


def test_counts_and_shares(spark):
    rows = [
        {"domain_url": "s", "html": '<h1>Oak  Desk</h1><b class="p">£<i>5</i></b>', "title": "Oak Desk", "price": "£ 5"},
        {"domain_url": "s", "html": "<h1>Lamp</h1>", "title": "lamp", "price": " "},
        {"domain_url": "s", "html": None, "title": "Chair"},
        {"domain_url": "t", "html": "<h1>Oak Desk</h1>", "title": None},
    ]
    got = suggest_locators(products(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [("s", "price", "b", "p", 1, 1, 1, 1.0), ("s", "title", "h1", "", 1, 2, 1, 0.5)]
    assert suggest_locators(products(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_shops_match_plain_pairing_of_tags(spark, data_root, name):
    folder = os.path.join(data_root, name)
    tables = {n: os.path.join(folder, f"{n}.parquet") for n in ("prior_products", "shop_pages")}
    pages = dict(duckdb.sql(f"""
        SELECT split_part(url, '#', 1) AS u, html FROM '{tables["shop_pages"]}'
        QUALIFY row_number() OVER (PARTITION BY u ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1""").fetchall())
    latest = history.latest_prior_products(spark, folder).collect()
    compared, matched = Counter(), Counter()
    for row in latest:
        html = pages.get(row.product_url)
        elements = plain_elements(html) if html is not None else {}
        for field in FIELDS:
            value = "".join(row[field].split())
            if value and html is not None:
                compared[row.domain_url, field] += 1
                matched.update((row.domain_url, field, *place) for place, text in elements.items() if text == value)
    got = history.suggest_locators_job(spark, folder).collect()
    assert {tuple(r)[:5]: (r.pages, r.matched) for r in got} == {k: (compared[k[:2]], n) for k, n in matched.items()}
    assert len(got) == len(matched) > 100
