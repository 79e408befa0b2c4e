"""Layout profiles: where each field sits on a shop's pages.

A profile is data, not code: a frozen dataclass holding the locators of its
layout for each page stage, the separators its fields use and its raw-text
patterns. A new shop with a known layout is a new row in ``site_profiles``; a
new layout is a new ``Profile`` value. Class names and texts below are the
exact values the three supported layouts use (trailing spaces included).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from vitrine.operators.htmltree import anc, c, d, fsib, me, psib, records, text, union, up
from vitrine.schemas import CARD, SITEMAP, TABLE


@dataclass(frozen=True)
class Profile:
    name: str
    seed: dict = field(default_factory=dict)  # locators read on start pages
    listing: dict = field(default_factory=dict)  # locators read on hubs and listings
    product: dict = field(default_factory=dict)  # locators read on product pages
    trail_sep: str = "|"


# Shared pieces -------------------------------------------------------------

_NEXT = union(
    [d("a", attrs=(("aria-label", "Next page"),))],
    [d("link", attrs=(("rel", "next"),))],
    read="attr:href",
)
_CONTENT_LINKS = text(d("div", attrs=(("id", "main-content-outer"),)), d("ul"), c("li"), d("a"), read="attr0:href")


BASE = text(d("base", attrs=(("href", None),), first=True), read="attr:href")

# A locator that matches nothing: the field is not located in this layout.
NOTHING = text(me("#none"))


def _meta(attr: str, value: str):
    return text(d("meta", attrs=((attr, value),)), read="attr:content")


# card_store ----------------------------------------------------------------

_CARD_DESC = d(tokens=("hn-tab-list__description",), first=True)
_CARD_SPEC = d("div", cls="hn-tab-list__spec")

CARD_PROFILE = Profile(
    name=CARD,
    seed={
        "nav": text(d("div", cls="flex items-center space-x-2"), fsib("ul"), c("li"), c("a"), read="attr0:href"),
    },
    listing={
        "base": BASE,
        "products": text(
            d("div", cls="card-wrapper hn-card-wrapper"),
            d("div", cls="card card--product card--outline"),
            up("a"),
            read="attr0:href",
        ),
        "next": _NEXT,
        "subcategories": _CONTENT_LINKS,
        "category": text(d("h1")),
        "trail": text(d("nav", cls="breadcrumb"), read="text"),
        "facets": records(
            [d("div", cls="accordion facet-filter-elements"), d("div", contains=(("class", "accordion-item"),)),
             d("div", cls="accordion-body"), d("input")],
            value=text(me(), read="attr0:value"),
            group=text(anc("div", cls="accordion-collapse collapse show"), psib("h2"), read="text"),
            is_min=text(me(tokens=("product-price-input__box", "pricerange-min")), read="attr0:class"),
            is_max=text(me(tokens=("product-price-input__box", "pricerange-max")), read="attr0:class"),
            max_price=text(anc("hn-price-range-filter"), read="attr:data-maxprice"),
        ),
    },
    product={
        "title": text(d("div", cls="hn-product__title ")),
        "sku": text(d("span", cls="variant-sku variant-sku__font")),
        "price": text(d("div", cls="price")),
        "strike_price": text(d("span", cls="price-rrp")),
        "description": text(_CARD_DESC, d("p"), read="string"),
        "features": text(_CARD_DESC, d("ul", first=True), d("li"), read="string"),
        "trail": text(d("nav", cls="breadcrumb"), read="text"),
        "brand": text(_CARD_SPEC, d("li"), d("span", text="Brand"), fsib("span")),
        "weight": text(_CARD_SPEC, d("li"), d("span", text="Weight"), fsib("span")),
        "meta_title": _meta("property", "og:title"),
        "meta_description": _meta("property", "og:description"),
        "videos": text(d("div", cls="hn-desktop"), d("div", cls="flex-video"), c("iframe"), read="attr:src"),
        "images": text(d("div", cls="product-image"), c("div", attrs=(("id", "image-gallery"),)), c("a"),
                       read="attr:href"),
        "spec_sections": records(
            [d(tokens=("product-image",)), d(tokens=("hn-tab-list__spec",), first=True), d(tokens=("mb-5",))],
            heading=text(d("h4"), read="string"),
            rows=records(
                [d("li")],
                name=text(d(tokens=("font-bold", "text-base")), read="string"),
                value=text(d(tokens=("w-3/4",)), read="string"),
            ),
        ),
    },
)

# sitemap_store -------------------------------------------------------------

_B_FACET_INPUTS = [
    d("div", cls="content collapse-single-content"),
    d("div", cls="filter-list attraqt_facet "),
    d("div", cls="accordion-drop"),
    d("input"),
]
_B_DESC = d("div", attrs=(("id", "content_description"),))
_B_FEATURES = d("div", attrs=(("id", "content_features"),))

SITEMAP_PROFILE = Profile(
    name=SITEMAP,
    seed={},
    listing={
        "base": BASE,
        "products": text(d("div", cls="product-info"), c("a"), read="attr0:href"),
        "next": _NEXT,
        "subcategories": _CONTENT_LINKS,
        "category": text(d("div", cls="breadcrumbs-container"), d("ul"), c("li"), c("span")),
        "facets": records(
            _B_FACET_INPUTS,
            value=text(me(), read="attr0:value"),
            group=text(anc("div", cls="accordion-drop"), psib("div", cls="filter-heading accordion-title "),
                       read="text"),
            is_min=NOTHING,
            is_max=NOTHING,
            max_price=NOTHING,
        ),
    },
    product={
        "title": text(d("h1")),
        "cart": text(d("input", attrs=(("value", "Add to cart"),)), read="attr:value"),
        "price": union([d("span", cls="price  ")], [d("span", cls="price-num")], read="text"),
        "strike_price": text(d("span", cls="price-old"), read="text"),
        "warning": text(_B_DESC, d(text="Warning"), fsib("ul", first=True), c("li", first=True), read="string"),
        "description": union([_B_DESC, d("p")], [_B_DESC, d("h5")], read="text"),
        "features": text(d("h5", text="Features:"), fsib("ul"), c("li"), read="text"),
        "trail": text(d("div", cls="breadcrumbs-container"), d("ul"), c("li"), read="text"),
        "brand": text(_B_FEATURES, d("strong", text="Brand"), up("th"), fsib("td")),
        "weight": text(_B_FEATURES, d("strong", text="Weight"), up("th"), fsib("td")),
        "meta_title": _meta("property", "og:title"),
        "meta_description": _meta("name", "description"),
        "meta_keywords": _meta("name", "keywords"),
        "ratings": text(d("span", attrs=(("itemprop", "ratingValue"),))),
        "reviews": text(d("span", attrs=(("itemprop", "reviewCount"),))),
        "videos": text(d("div", cls="flex-video"), c("iframe"), read="attr:src"),
        "images": text(d("div", cls="cm-image-wrap center"), c("a"), read="attr:href"),
        "spec_tables": records(
            [d(attrs=(("id", "content_features"),)), d(tokens=("table-product-features",))],
            heading=text(psib("h6"), read="string"),
            rows=records(
                [d("tr")],
                name=text(d("th"), read="string"),
                value=text(d("td"), read="string"),
            ),
        ),
    },
)

# table_store ---------------------------------------------------------------

_C_RESOURCES = [d("h2", text="Additional resources"), up("div"), fsib("div")]
_C_FEATURES = [d("div", attrs=(("id", "block_product_details"),)), d("div", attrs=(("data-type", "features"),))]

TABLE_PROFILE = Profile(
    name=TABLE,
    seed={
        "nav": text(d("div", text="Categories"), up("div"), d("a"), read="attr0:href"),
    },
    listing={
        "base": BASE,
        "products": text(d("div", cls="image"), c("a"), read="attr0:href"),
        "next": text(d("div", cls="nav-pages"), d("a", cls="right-arrow nav-navigation-link"), read="attr:href"),
        "subcategories": text(
            d("div", attrs=(("id", "center-main"),)), d("span", cls="subcategories"),
            c("div", cls="subcategory-content"), c("a"), read="attr0:href",
        ),
        "category": text(d("div", cls="common-header")),
        "facets": records(
            [d("div", cls="rf-customer-filters"), d("div", cls="rf-filters-buttons"), fsib("table"), c("tr"),
             d("span", cls="rf-txt-active"), c("label")],
            value=text(me()),
            group=text(anc("div", cls="rf-element-box"), psib("table"), d("span", cls="rf-element-title red")),
            is_min=NOTHING,
            is_max=NOTHING,
            max_price=NOTHING,
        ),
        "price_heading": text(d("span", cls="rf-element-title red", text="Price"), read="attr0:class"),
        "price_bounds": union(
            [d("label", text="Min Value"), fsib("input")],
            [d("label", text="Max Value"), fsib("input")],
            read="attr0:value",
        ),
    },
    product={
        "title": text(d("h1", cls="product-main-title")),
        "brand": text(d("td", text="Manufacturer"), fsib("td")),
        "sku": text(d("td", text="Part Number"), fsib("td")),
        "price": text(d("span", cls="product-price-value"), read="text"),
        "strike_price": text(d("span", cls="product-market-price"), read="text"),
        "images": text(d("div", attrs=(("data-type", "image-additional"),)), d("a"), read="attr:href"),
        "trail": text(d("div", attrs=(("id", "location"),)), d("span", attrs=(("itemprop", "name"),)), read="text"),
        "description": text(d("span", attrs=(("itemprop", "description"),)), read="text"),
        "stock": text(d(), containing="In Stock"),
        "weight": text(*_C_FEATURES, d("td", text="Weight"), fsib("td"), read="text"),
        "video_onclick": text(
            *_C_RESOURCES, d("a", attrs=(("href", None),), contains=(("onclick", "javascript"),)),
            read="attr:onclick",
        ),
        "pdfs": text(*_C_RESOURCES, d("a", contains=(("href", ".pdf"),)), read="attr:href"),
        "spec_rows": records(
            [*_C_FEATURES, d("tr")],
            name=text(c(("td", "th"), index=1)),
            value=text(c(("td", "th"), index=2), read="text"),
        ),
    },
    trail_sep=">",
)

PROFILES = {p.name: p for p in (CARD_PROFILE, SITEMAP_PROFILE, TABLE_PROFILE)}



def _script_value(name: str, quote: str, following: str) -> str:
    """Pattern of a quoted value in a page's script, between its name and the next one."""
    return f"'{name}':\\s+{quote}(.*?){quote},\\s*'{following}"


# Patterns over the raw text of a page, read in the JVM before the body is dropped.
CARD_AVAILABILITY = '"availability":.*?org/(.*?)",'
SITEMAP_SKU = _script_value("sku", "'", "image'")
SITEMAP_MPN = _script_value("mpn", '"', "gtin")
SITEMAP_GTIN = _script_value("gtin", '"', "offerPrice")
TABLE_MPN = """<td class="property-feature-name">Manufacturer's Part</td>\\s*<td class="property-value">(.*?)</td>"""
SITEMAP_LOC = "<loc>(.*?)</loc>"
LINKED_VIDEO_ID = r"/embed/(.*?)&filename"

# Every anchor of any page, for generic link resolution.
ANCHORS = {
    "anchors": text(d("a", attrs=(("href", None),)), read="attr:href"),
    "base": BASE,
}


def stage_locators(stage: str, profiles=None) -> dict:
    """{profile: {field: locator}} for one stage (``seed``, ``listing`` or ``product``)."""
    profiles = profiles or PROFILES
    return {name: dict(getattr(p, stage)) for name, p in profiles.items()}


def merged_locators(stages, profiles=None) -> dict:
    """Locators of several stages in one table; field names are prefixed by stage."""
    profiles = profiles or PROFILES
    out = {}
    for name, p in profiles.items():
        fields = {}
        for stage in stages:
            for f, loc in getattr(p, stage).items():
                fields[f"{stage}_{f}"] = loc
        out[name] = fields
    return out
