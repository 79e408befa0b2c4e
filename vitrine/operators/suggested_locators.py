"""Which page elements hold the fields of a shop's products.

Earlier captures say what a product's fields were. Elements of its page whose text equals
a captured value are likely where the shop shows that field, so a new or changed layout needs no
hand-written locators: an element that matches on nearly all products of a shop is one.
"""

from __future__ import annotations

import sys
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import without_space
from vitrine.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = ["sku", "title", "brand", "end_category", "price", "stock"]
LOCATOR = ["tag", "css_class", "nth"]


class _Elements(HTMLParser):
    """Notes where each element with an end tag of its own starts and ends in the page's text."""

    def __init__(self):
        super().__init__()
        self.open, self.open_tags, self.closed = [], Counter(), []
        self.text, self.length, self.started = [], 0, 0

    def handle_starttag(self, tag, attrs):
        css_class = next((value or "" for name, value in attrs if name == "class"), "")
        self.open.append((self.started, tag, css_class, self.length))
        self.open_tags[tag] += 1
        self.started += 1

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        while self.open_tags[tag]:
            element = self.open.pop()
            self.open_tags[element[1]] -= 1
            if element[1] == tag:
                self.closed.append((*element, self.length))
                break

    def handle_data(self, data):
        data = "".join(data.split())
        self.text.append(data)
        self.length += len(data)


def page_elements(html: str, longest: int) -> list[dict]:
    """The elements of a page that hold 1 to ``longest`` characters of text, white space not counted."""
    page = _Elements()
    try:
        page.feed(html)
        page.close()
    except (AssertionError, ValueError):  # what the HTML parser raises on broken markup
        return []
    text, places, found = "".join(page.text), Counter(), []
    for _, tag, css_class, start, end in sorted(page.closed):
        places[tag, css_class] += 1
        if 0 < end - start <= longest:
            found.append({"tag": tag, "css_class": css_class, "nth": places[tag, css_class], "text": text[start:end]})
    return found


ELEMENTS = "array<struct<tag: string, css_class: string, nth: int, text: string>>"


def _elements(html: pd.Series, longest: pd.Series) -> pd.Series:
    return pd.Series([page_elements(*page) for page in zip(html, longest)], dtype=object)


def suggest_locators(products: DataFrame) -> DataFrame:
    """Elements that held a captured value, per shop and field: domain_url, field, tag, css_class, nth,
    pages (products compared), matched and share.

    products: domain_url, html and the captured ``FIELDS``, one row per product, dealt evenly over tasks. Blank or null values and
    pages without a body are not compared; a body that cannot be parsed matches nothing.

    An element is named by its tag, its class attribute as written and its place among the page's elements
    with both. White space is ignored when texts are compared. Elements never closed by an end tag don't count.
    """
    values = F.array(*[F.struct(F.lit(f).alias("field"), without_space(f).alias("value")) for f in FIELDS])
    filled = products.where("html is not null").select("domain_url", "html", F.filter(values, lambda v: v.value != "").alias("captured"))
    filled = filled.where(F.size("captured") > 0)
    longest = F.array_max(F.transform("captured", lambda v: F.char_length(v.value)))
    parsed = filled.select("domain_url", "captured", F.pandas_udf(_elements, ELEMENTS).asNondeterministic()("html", longest).alias("elements"))

    # Each captured value gives a row without a locator, which counts the page, and one for each match.
    def rows(captured):
        def row(*place):
            return F.struct(captured.field.alias("field"), *[p.alias(name) for p, name in zip(place, LOCATOR)])

        matches = F.filter("elements", lambda e: e.text == captured.value)
        page = row(F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("int"))
        return F.concat(F.array(page), F.transform(matches, lambda e: row(e.tag, e.css_class, e.nth)))

    found = parsed.select("domain_url", F.inline(F.flatten(F.transform("captured", rows))))
    counts = stored(found.groupBy("domain_url", "field", *LOCATOR).agg(F.count("*").alias("matched")), "locator-counts")
    pages = counts.where("tag is null").select("domain_url", "field", F.col("matched").alias("pages"))
    return counts.where("tag is not null").join(pages, ["domain_url", "field"]).select(
        "domain_url", "field", *LOCATOR, "pages", "matched", (F.col("matched") / F.col("pages")).alias("share"))
