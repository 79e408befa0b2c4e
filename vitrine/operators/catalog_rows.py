"""Child rows of a parsed page: specifications, media and facets.

Each operator turns the located arrays of one page into rows with higher-order
array functions (``transform``, ``filter``, ``flatten``) and one ``inline`` or
``posexplode``; positions come from the array index, so numbering needs no
window, sort or shuffle and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import profiles as P
from vitrine.functions.text import blank, first, join, last, regex_all, strip
from vitrine.operators.products import profile, by_profile, raw
from vitrine.schemas import SITEMAP

SPEC = "struct<attribute_group:string,attribute_name:string,attribute_value:string>"
MEDIA = "struct<media_type:string,media_url:string,media_counts:int>"
FACET = "struct<facet_group:string,facet_value:string>"


def _empty(type_: str) -> Column:
    return F.array().cast(f"array<{type_}>")


def _spec(group: Column, name: Column, value: Column) -> Column:
    return F.struct(group.alias("attribute_group"), name.alias("attribute_name"), value.alias("attribute_value"))


# Specifications ----------------------------------------------------------------


def spec_list_rows() -> Column:
    """card_store: sections with an h4, each li a (name, value) under the section heading."""
    return F.flatten(
        F.transform(
            F.filter(raw("spec_sections"), lambda s: F.size(s["heading"]) > 0),
            lambda s: F.transform(
                s["rows"],
                lambda r: _spec(strip(first(s["heading"])), strip(first(r["name"])), strip(first(r["value"]))),
            ),
        )
    )


def spec_table_rows() -> Column:
    """sitemap_store: feature-table rows with both a th and a td; group is the nearest earlier h6."""
    return F.flatten(
        F.transform(
            raw("spec_tables"),
            lambda t: F.transform(
                F.filter(t["rows"], lambda r: (F.size(r["name"]) > 0) & (F.size(r["value"]) > 0)),
                lambda r: _spec(strip(last(t["heading"])), strip(first(r["name"])), strip(first(r["value"]))),
            ),
        )
    )


def spec_plain_rows() -> Column:
    """table_store: every feature row, blank group; first own text of cell 1, all text of cell 2."""
    return F.transform(
        raw("spec_rows"),
        lambda r: _spec(blank(), strip(first(r["name"])), join(r["value"], " ", strip)),
    )


def spec_rows() -> Column:
    return by_profile(card=spec_list_rows(), sitemap=spec_table_rows(), table=spec_plain_rows(), default=_empty(SPEC))


def explode_specs(parsed: DataFrame, rows: Column, keep: list) -> DataFrame:
    """One row per specification, ``pos`` from 0 per page."""
    return parsed.select(*keep, F.posexplode(rows).alias("pos", "spec")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "spec.*"
    )


# Media -------------------------------------------------------------------------


def https_if_relative(x: Column) -> Column:
    """Prefix ``https:`` only to scheme-relative URLs (``//host/...``)."""
    return F.when(x.startswith("//"), F.concat(F.lit("https:"), x)).otherwise(x)


def image_urls() -> Column:
    return by_profile(
        card=F.transform(raw("images"), lambda x: https_if_relative(F.substring_index(x, "&", 1))),
        sitemap=F.transform(raw("images"), strip),
        table=F.array_distinct(raw("images")),
        default=_empty("string"),
    )


def embedded_video_urls() -> Column:
    videos = F.transform(F.array_distinct(raw("videos")), https_if_relative)
    return by_profile(card=videos, sitemap=videos, default=_empty("string"))


def linked_video_urls() -> Column:
    ids = regex_all(first(raw("video_onclick")), P.LINKED_VIDEO_ID)
    return by_profile(
        table=F.transform(ids, lambda i: F.concat(F.lit("https://www.youtube.com/watch?v="), i)),
        default=_empty("string"),
    )


def document_urls() -> Column:
    return by_profile(table=F.transform(raw("pdfs"), https_if_relative), default=_empty("string"))


def _numbered(urls: Column, media_type: str) -> Column:
    return F.transform(
        urls,
        lambda x, i: F.struct(
            F.lit(media_type).alias("media_type"), x.alias("media_url"), (i + 1).cast("int").alias("media_counts")
        ),
    )


MEDIA_KINDS = {
    "images": ("Image", image_urls),
    "embedded_videos": ("Video", embedded_video_urls),
    "linked_videos": ("Video", linked_video_urls),
    "documents": ("PDF", document_urls),
}


def media_rows(kinds=tuple(MEDIA_KINDS)) -> Column:
    """Media of a page as numbered structs; numbers restart per media type, in document order."""
    return F.concat(*[_numbered(MEDIA_KINDS[k][1](), MEDIA_KINDS[k][0]) for k in kinds])


def distinct_media_rows() -> Column:
    """Distinct located URLs with the 0-based position of their first occurrence.

    Applies where the layouts deduplicate: videos (card, sitemap), images (table).
    """
    def firsts(arr: Column, media_type: str) -> Column:
        return F.transform(
            F.array_distinct(arr),
            lambda x: F.struct(
                F.lit(media_type).alias("media_type"), x.alias("media_url"),
                (F.array_position(arr, x) - 1).cast("int").alias("first_pos"),
            ),
        )

    typ = "struct<media_type:string,media_url:string,first_pos:int>"
    return by_profile(
        card=firsts(raw("videos"), "Video"),
        sitemap=firsts(raw("videos"), "Video"),
        table=firsts(raw("images"), "Image"),
        default=_empty(typ),
    )


# Listings ----------------------------------------------------------------------

LISTING, HUB, NO_FACETS, NO_PRODUCTS = "listing", "hub", "no_facets", "no_products"


def page_kind_of(root: str) -> Column:
    """What a listing-stage page is: listing, hub, or a sitemap listing to skip.

    ``root`` names the struct holding the page's listing fields.
    """
    def f(name):
        return F.col(f"{root}.{name}")

    return by_profile(
        card=F.when(F.size(f("products")) > 0, F.lit(LISTING)).otherwise(F.lit(HUB)),
        sitemap=F.when(F.size(f("facets")) == 0, F.lit(NO_FACETS))
        .when(F.size(f("products")) == 0, F.lit(NO_PRODUCTS))
        .otherwise(F.lit(LISTING)),
        table=F.when(F.size(f("subcategories")) > 0, F.lit(HUB)).otherwise(F.lit(LISTING)),
    )


def page_kind() -> Column:
    return page_kind_of("raw")


def category_name() -> Column:
    v = first(raw("category"))
    return by_profile(card=strip(v), sitemap=strip(v), table=v)


def listing_trail() -> Column:
    """card_store: the listing's own breadcrumb trail, cleaned like a product trail."""
    crumbs = F.filter(
        F.transform(raw("trail"), lambda x: strip(F.replace(x, F.lit("\n"), blank()))), lambda x: x != ""
    )
    return by_profile(card=crumbs, default=_empty("string"))


def _group(option: Column) -> Column:
    return strip(join(option["group"], " ", strip))


def option_rows() -> Column:
    """Every filter option on the page: (facet_group, facet_value), document order, repeats kept."""
    return F.transform(
        raw("facets"),
        lambda o: F.struct(_group(o).alias("facet_group"), strip(first(o["value"])).alias("facet_value")),
    )


def _is_price_box(o: Column) -> Column:
    return (F.size(o["is_min"]) > 0) | (F.size(o["is_max"]) > 0)


def price_bound_rows() -> Column:
    """Price filter bounds: card inputs (blank min gives 0.00, blank max the range's data-maxprice);
    table inputs after the 'Min Value' or 'Max Value' label when a 'Price' heading exists."""
    def card_bound(o: Column) -> Column:
        value = strip(first(o["value"]))
        bound = (
            F.when(value != "", value)
            .when(F.size(o["is_max"]) > 0, strip(first(o["max_price"])))
            .otherwise(F.lit("0.00"))
        )
        return F.struct(_group(o).alias("facet_group"), bound.alias("facet_value"))

    table = F.when(
        F.size(raw("price_heading")) > 0,
        F.transform(raw("price_bounds"), lambda v: F.struct(F.lit("Price").alias("facet_group"),
                                                             strip(v).alias("facet_value"))),
    ).otherwise(_empty(FACET))
    return by_profile(
        card=F.transform(F.filter(raw("facets"), _is_price_box), card_bound),
        table=table,
        default=_empty(FACET),
    )


def is_noise(value: Column) -> Column:
    """sitemap_store facet values that are price ranges or button labels."""
    return (profile() == SITEMAP) & (value.contains("[") | value.contains("Update"))


def catalog_facet_rows() -> Column:
    """Options without noise plus price bounds; a card price box appears once, with its bound."""
    options = F.filter(
        F.transform(
            raw("facets"),
            lambda o: F.struct(
                _group(o).alias("facet_group"),
                strip(first(o["value"])).alias("facet_value"),
                _is_price_box(o).alias("price_box"),
            ),
        ),
        lambda r: ~r["price_box"] & ~is_noise(r["facet_value"]),
    )
    plain = F.transform(options, lambda r: F.struct(r["facet_group"], r["facet_value"]))
    return F.concat(plain, price_bound_rows())

