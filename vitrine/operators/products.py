"""Product fields (title, SKU, prices, stock, trail, ...) as column expressions.

Input is a parsed product page: ``profile``, ``raw`` (located values from
``extract_fields`` with the product locators), the raw-text captures added by
``add_raw_captures`` while the body was still there, and ``fetched_at``.
Every field is one expression chosen by layout; none needs a join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import profiles as P
from vitrine.functions.text import blank, clean, drop_last, first, join, last, non_blank, regex_first, strip
from vitrine.schemas import CARD, PRODUCT_COLUMNS, SITEMAP, TABLE

STAMP_FORMAT = "dd-MM-yyyy hh:mm a"


def profile() -> Column:
    """The row's layout name."""
    return F.col("profile")


def by_profile(card: Column | None = None, sitemap: Column | None = None, table: Column | None = None,
               default: Column | None = None) -> Column:
    """One expression per layout, chosen by the row's ``profile``."""
    default = blank() if default is None else default
    expr = None
    for name, value in ((CARD, card), (SITEMAP, sitemap), (TABLE, table)):
        if value is None:
            continue
        expr = F.when(profile() == name, value) if expr is None else expr.when(profile() == name, value)
    return default if expr is None else expr.otherwise(default)


def raw(name: str) -> Column:
    return F.col(f"raw.{name}")


def add_raw_captures(pages: DataFrame, html: str = "html") -> DataFrame:
    """Raw-text captures that the layouts read straight from the body (JVM regex)."""
    h = F.col(html)
    return pages.select(
        "*",
        F.when(profile() == CARD, regex_first(h, P.CARD_AVAILABILITY)).alias("cap_availability"),
        F.when(profile() == SITEMAP, regex_first(h, P.SITEMAP_SKU)).alias("cap_sku"),
        F.when(profile() == SITEMAP, regex_first(h, P.SITEMAP_MPN)).alias("cap_mpn"),
        F.when(profile() == SITEMAP, regex_first(h, P.SITEMAP_GTIN)).alias("cap_gtin"),
        F.when(profile() == TABLE, regex_first(h, P.TABLE_MPN)).alias("cap_table_mpn"),
    )


def _without_rrp(x: Column) -> Column:
    return strip(F.replace(x, F.lit("RRP"), blank()))


def _crumb(x: Column) -> Column:
    return strip(F.replace(x, F.lit("\n"), blank()))


# Field expressions -----------------------------------------------------------


def title() -> Column:
    return strip(first(raw("title")))


def sku() -> Column:
    located = strip(first(raw("sku")))
    return by_profile(card=located, sitemap=F.coalesce(strip(F.col("cap_sku")), blank()), table=located)


def parent_sku() -> Column:
    return by_profile(sitemap=sku())


def mfg_number() -> Column:
    return by_profile(
        sitemap=F.coalesce(F.replace(strip(F.col("cap_mpn")), F.lit("n/a"), blank()), blank()),
        table=F.coalesce(F.col("cap_table_mpn"), blank()),
    )


def gtin() -> Column:
    return by_profile(sitemap=F.coalesce(strip(F.col("cap_gtin")), blank()))


def brand() -> Column:
    return strip(first(raw("brand")))


def weight() -> Column:
    return by_profile(
        card=first(raw("weight")),
        sitemap=first(raw("weight")),
        table=join(raw("weight"), " ", strip),
    )


def price() -> Column:
    return by_profile(
        card=join(raw("price"), " ", strip),
        sitemap=strip(join(raw("price"), "", strip)),
        table=strip(join(raw("price"), "")),
    )


def strike_price() -> Column:
    joined = strip(join(raw("strike_price"), " ", _without_rrp))
    market = strip(first(raw("strike_price")))
    return by_profile(
        card=joined,
        sitemap=joined,
        table=F.when(market == price(), blank()).otherwise(market),
    )


def stock() -> Column:
    return by_profile(
        card=F.coalesce(F.col("cap_availability"), F.lit("Out Stock")),
        sitemap=F.when(F.size(raw("cart")) > 0, F.lit("In Stock")).otherwise(F.lit("Out Stock")),
        table=strip(first(raw("stock"))),
    )


def description() -> Column:
    return by_profile(
        card=join(raw("description"), " ", strip),
        sitemap=clean(join(raw("description"), " ", strip)),
        table=join(raw("description"), "\n", strip),
    )


def features() -> Column:
    lines = join(raw("features"), "\n", strip)
    return by_profile(card=lines, sitemap=lines)


def warning() -> Column:
    return by_profile(sitemap=strip(first(raw("warning"))))


def own_trail() -> Column:
    """The product page's own breadcrumb trail (array of crumbs)."""
    return by_profile(
        card=non_blank(F.transform(raw("trail"), _crumb)),
        sitemap=non_blank(F.transform(drop_last(raw("trail")), _crumb)),
        table=drop_last(raw("trail")),
        default=F.array().cast("array<string>"),
    )


def inherited_trail(listing_trail: Column) -> Column:
    """card_store takes the listing's trail when it has one, else its own; others their own."""
    own = own_trail()
    listing = F.coalesce(listing_trail, F.array().cast("array<string>"))
    return F.when((profile() == CARD) & (F.size(listing) > 0), listing).otherwise(own)


def end_category(trail: Column) -> Column:
    return last(trail)


def breadcrumbs(trail: Column) -> Column:
    """The trail joined by '|' (card, sitemap) or '>' (table)."""
    pipe = F.array_join(trail, P.CARD_PROFILE.trail_sep)
    return F.coalesce(by_profile(card=pipe, sitemap=pipe, table=F.array_join(trail, P.TABLE_PROFILE.trail_sep)), blank())


def meta_title() -> Column:
    v = first(raw("meta_title"))
    return by_profile(card=v, sitemap=strip(v))


def meta_description() -> Column:
    v = first(raw("meta_description"))
    return by_profile(card=v, sitemap=strip(v))


def meta_keywords() -> Column:
    return by_profile(sitemap=strip(first(raw("meta_keywords"))))


def _count(name: str) -> Column:
    v = first(raw(name))
    return by_profile(sitemap=F.when(v == "", F.lit("0")).otherwise(strip(v)))


def ratings() -> Column:
    return _count("ratings")


def reviews() -> Column:
    return _count("reviews")


def time_strap(fetched_at: Column, run_ts: Column) -> Column:
    """Capture time as ``dd-MM-yyyy hh:mm a``: the fetch time, else the run time (UTC wall clock)."""
    return F.date_format(F.coalesce(fetched_at, run_ts), STAMP_FORMAT)


def product_row(trail: Column, run_ts: Column) -> list[Column]:
    """The 31 product columns, in catalog order (``domain_url`` must be a column already)."""
    values = {
        "domain_url": F.coalesce(F.col("domain_url"), blank()),
        "product_url": F.col("url"),
        "sku": sku(),
        "mfg_number": mfg_number(),
        "gtin": gtin(),
        "parent_sku": parent_sku(),
        "title": title(),
        "brand": brand(),
        "end_category": end_category(trail),
        "breadcrumbs": breadcrumbs(trail),
        "description": description(),
        "features": features(),
        "price": price(),
        "strike_price": strike_price(),
        "stock": stock(),
        "weight": weight(),
        "warning": warning(),
        "time_strap": time_strap(F.col("fetched_at"), run_ts),
        "meta_title": meta_title(),
        "meta_description": meta_description(),
        "meta_keywords": meta_keywords(),
        "ratings": ratings(),
        "reviews": reviews(),
    }
    return [values.get(name, blank()).alias(name) for name in PRODUCT_COLUMNS]


# Quarantine ------------------------------------------------------------------

NO_SKU, NO_BREADCRUMBS, BAD_SPEC, PARSE_ERROR = "no_sku", "no_breadcrumbs", "bad_spec", "parse_error"


def reject_reason(listing_trail: Column) -> Column:
    """First failing test, or null for a usable page: parse_error, no_sku (sitemap), no_breadcrumbs."""
    trail = inherited_trail(listing_trail)
    return (
        F.when(F.col("error").isNotNull(), F.lit(PARSE_ERROR))
        .when((profile() == SITEMAP) & F.col("cap_sku").isNull(), F.lit(NO_SKU))
        .when(F.size(trail) == 0, F.lit(NO_BREADCRUMBS))
    )


def has_bad_spec() -> Column:
    """A card section without its h4 heading, or a sitemap feature-table row without a th.

    The heading-only row (a th and no td) that opens every sitemap feature table is
    normal layout and is skipped without a reject.
    """
    card = F.exists(raw("spec_sections"), lambda s: F.size(s["heading"]) == 0)
    sitemap = F.exists(raw("spec_tables"), lambda t: F.exists(t["rows"], lambda r: F.size(r["name"]) == 0))
    return by_profile(card=card, sitemap=sitemap, default=F.lit(False))
