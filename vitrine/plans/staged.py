"""Jobs over staged pages (pages that arrive with their layout and stage).

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns a DataFrame. All of them share one plan shape: a scan, one
parse per page (Arrow UDF), the body dropped, replays removed by ``page_id``
(the only shuffle, carrying no bodies), then column expressions and
``posexplode``/``inline`` for child rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import profiles as P
from vitrine.functions import urls
from vitrine.functions.text import blank, clean_text, first
from vitrine.operators import catalog_rows as CR
from vitrine.operators import products as PR
from vitrine.operators.extract import extract_fields
from vitrine.operators.staged import parse_staged
from vitrine.schemas import CARD, LINK_COLUMNS, MEDIA_COLUMNS, PRODUCT_COLUMNS, SITEMAP, TABLE
from vitrine.sources.routing import attach_domain
from vitrine.sources.tables import read_table

def row_trail() -> Column:
    """The breadcrumb trail a staged row inherited from its listing."""
    return F.col("trail")


def run_timestamp(ts: datetime | None = None) -> Column:
    """The run's capture time as a UTC wall-clock ``timestamp_ntz`` literal."""
    ts = ts or datetime.now(timezone.utc)
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(ts).cast("timestamp_ntz")


def staged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_stream")


def staged_products(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Parsed product pages without bodies, one per page_id (``dedupe=False`` keeps replays
    for jobs that remove them on their own, narrower output)."""
    return parse_staged(staged_pages(spark, tables_dir), "product", dedupe=dedupe)


def staged_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_staged(staged_pages(spark, tables_dir), "listing")


def _fields(parsed: DataFrame, **cols: Column) -> DataFrame:
    """page_id, product_url and the given fields, one row per page_id.

    Replays are removed here, on the narrow output, so the shuffle that removes them
    carries only these fields instead of every located value of the page.
    """
    selected = parsed.select("page_id", F.col("url").alias("product_url"), *[c.alias(n) for n, c in cols.items()])
    return selected.dropDuplicates(["page_id"])


def usable(parsed: DataFrame) -> DataFrame:
    """Product pages no quarantine test rejects (bad_spec pages stay usable)."""
    return parsed.where(PR.reject_reason(row_trail()).isNull())


# Product fields ----------------------------------------------------------------


def product_titles(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), title=PR.title())


def product_skus(spark, tables_dir):
    parsed = staged_products(spark, tables_dir, dedupe=False)
    found = parsed.where(~((PR.profile() == SITEMAP) & F.col("cap_sku").isNull()))
    return _fields(found, sku=PR.sku(), parent_sku=PR.parent_sku())


def product_mpns(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), mfg_number=PR.mfg_number())


def product_gtins(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), gtin=PR.gtin())


def product_brands(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), brand=PR.brand())


def product_weights(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), weight=PR.weight())


def product_prices(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), price=PR.price())


def product_strike_prices(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), strike_price=PR.strike_price())


def product_stock(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), stock=PR.stock())


def product_descriptions(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), description=PR.description())


def product_features(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), features=PR.features())


def product_warnings(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), warning=PR.warning())


def breadcrumb_trails(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), trail=PR.own_trail())


def page_metadata(spark, tables_dir):
    return _fields(
        staged_products(spark, tables_dir, dedupe=False),
        meta_title=PR.meta_title(), meta_description=PR.meta_description(), meta_keywords=PR.meta_keywords(),
    )


def product_ratings(spark, tables_dir):
    return _fields(staged_products(spark, tables_dir, dedupe=False), ratings=PR.ratings(), reviews=PR.reviews())


def category_paths(spark, tables_dir):
    parsed = staged_products(spark, tables_dir, dedupe=False)
    kept = parsed.where(F.coalesce(PR.reject_reason(row_trail()), blank()) != PR.NO_BREADCRUMBS)
    trail = PR.inherited_trail(row_trail())
    return _fields(kept, end_category=PR.end_category(trail), breadcrumbs=PR.breadcrumbs(trail))


def inherit_breadcrumbs(spark, tables_dir):
    parsed = staged_products(spark, tables_dir).where(PR.profile() == CARD)
    trail = PR.inherited_trail(row_trail())
    return parsed.select(
        "page_id", trail.alias("trail"), PR.end_category(trail).alias("end_category"),
        PR.breadcrumbs(trail).alias("breadcrumbs"),
    )


def stamp_provenance(spark, tables_dir, run_ts: datetime | None = None):
    parsed = attach_domain(staged_products(spark, tables_dir), read_table(spark, tables_dir, "site_profiles"))
    return parsed.select(
        "page_id", F.coalesce("domain_url", blank()).alias("domain_url"), F.col("url").alias("product_url"),
        PR.time_strap(F.col("fetched_at"), run_timestamp(run_ts)).alias("time_strap"),
    )


def product_rows(parsed: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """The 31-column product row (plus page_id) of each usable parsed product page."""
    trail = PR.inherited_trail(row_trail())
    return usable(parsed).select("page_id", *PR.product_row(trail, run_timestamp(run_ts)))


def extract_products(spark, tables_dir, run_ts: datetime | None = None):
    parsed = attach_domain(staged_products(spark, tables_dir), read_table(spark, tables_dir, "site_profiles"))
    return product_rows(parsed, run_ts).select(*PRODUCT_COLUMNS, "page_id")


def product_feed(spark, tables_dir):
    return usable(staged_products(spark, tables_dir)).select(
        "page_id", F.col("url").alias("product_url"), PR.sku().alias("sku")
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejects of parsed product pages: the first failing test per page, plus bad_spec for
    usable pages whose specification is malformed (their product is kept). Goes through the pages once."""
    reason = F.coalesce(PR.reject_reason(row_trail()), F.when(PR.has_bad_spec(), PR.BAD_SPEC))
    return parsed.select("page_id", "url", "profile", reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_products(spark, tables_dir):
    return quarantine(staged_products(spark, tables_dir))


# Catalog fields whose blanks are worth watching per shop.
COMPLETENESS_FIELDS = ["sku", "title", "brand", "end_category", "price", "stock", "weight", "description"]


def field_completeness(spark, tables_dir):
    """Per shop and catalog field: usable staged products where the field is blank, and all of them.

    A rising blank count for one shop usually means its page layout changed.
    """
    rows = extract_products(spark, tables_dir).select("domain_url", *COMPLETENESS_FIELDS)
    long = rows.unpivot("domain_url", COMPLETENESS_FIELDS, "field", "value")
    return long.groupBy("domain_url", "field").agg(
        F.count_if(F.col("value") == "").alias("blank"), F.count(F.lit(1)).alias("total")
    )


def brand_counts(spark, tables_dir):
    parsed = attach_domain(usable(staged_products(spark, tables_dir)), read_table(spark, tables_dir, "site_profiles"))
    return (
        parsed.select(F.coalesce("domain_url", blank()).alias("domain_url"), PR.brand().alias("brand"), "url")
        .groupBy("domain_url", "brand")
        .agg(F.count_distinct("url").alias("products"))
    )


# Specifications and media ------------------------------------------------------


def _specs_of(spark, tables_dir, profile: str, rows: Column) -> DataFrame:
    parsed = staged_products(spark, tables_dir, dedupe=False).where(PR.profile() == profile)
    return CR.explode_specs(parsed, rows, ["page_id"]).dropDuplicates(["page_id", "pos"])


def specs_from_lists(spark, tables_dir):
    return _specs_of(spark, tables_dir, CARD, CR.spec_list_rows())


def specs_from_tables(spark, tables_dir):
    return _specs_of(spark, tables_dir, SITEMAP, CR.spec_table_rows())


def specs_from_rows(spark, tables_dir):
    return _specs_of(spark, tables_dir, TABLE, CR.spec_plain_rows())


def _media_of(parsed: DataFrame, kinds) -> DataFrame:
    """Numbered media rows; replays removed on the (page, type, number) key."""
    rows = parsed.select("page_id", F.inline(CR.media_rows(kinds)))
    return rows.dropDuplicates(["page_id", "media_type", "media_counts"])


def product_images(spark, tables_dir):
    return _media_of(staged_products(spark, tables_dir, dedupe=False), ["images"])


def embedded_videos(spark, tables_dir):
    return _media_of(staged_products(spark, tables_dir, dedupe=False), ["embedded_videos"])


def linked_videos(spark, tables_dir):
    return _media_of(staged_products(spark, tables_dir, dedupe=False), ["linked_videos"])


def product_documents(spark, tables_dir):
    return _media_of(staged_products(spark, tables_dir, dedupe=False), ["documents"])


def number_media(spark, tables_dir):
    return _media_of(staged_products(spark, tables_dir, dedupe=False), list(CR.MEDIA_KINDS))


def distinct_media(spark, tables_dir):
    rows = staged_products(spark, tables_dir, dedupe=False).select("page_id", F.inline(CR.distinct_media_rows()))
    return rows.dropDuplicates(["page_id", "media_type", "media_url"])


def media_table(parsed: DataFrame) -> DataFrame:
    """Catalog media rows of usable parsed product pages (``domain_url`` must be present)."""
    return usable(parsed).select(
        F.coalesce("domain_url", blank()).alias("domain_url"), F.col("url").alias("product_url"),
        PR.sku().alias("sku"), "page_id", F.inline(CR.media_rows()),
    ).select(*[c if c != "media_name" else blank().alias("media_name") for c in MEDIA_COLUMNS], "page_id")


def spec_table(parsed: DataFrame) -> DataFrame:
    """Catalog specification rows of usable parsed product pages."""
    return usable(parsed).select(
        F.coalesce("domain_url", blank()).alias("domain_url"), F.col("url").alias("product_url"),
        PR.sku().alias("sku"), "page_id", F.inline(CR.spec_rows()),
    )


def extract_media(spark, tables_dir):
    parsed = attach_domain(staged_products(spark, tables_dir), read_table(spark, tables_dir, "site_profiles"))
    return media_table(parsed)


# Listings ----------------------------------------------------------------------


def listing_categories(spark, tables_dir):
    return staged_listings(spark, tables_dir).select(
        "page_id", F.col("url").alias("category_url"), CR.category_name().alias("category_name")
    )


def facet_options(spark, tables_dir):
    return staged_listings(spark, tables_dir).select(
        "page_id", F.col("url").alias("category_url"), F.posexplode(CR.option_rows()).alias("pos", "o")
    ).select("page_id", "category_url", F.col("pos").cast("int").alias("pos"), "o.*")


def facet_price_bounds(spark, tables_dir):
    return staged_listings(spark, tables_dir).select(
        "page_id", F.col("url").alias("category_url"), F.inline(CR.price_bound_rows())
    )


def drop_facet_noise(spark, tables_dir):
    options = staged_listings(spark, tables_dir).select(
        "profile", F.col("url").alias("category_url"), F.posexplode(CR.option_rows()).alias("pos", "o")
    ).select("profile", "category_url", F.col("pos").cast("int").alias("pos"), "o.*")
    return options.where(~CR.is_noise(F.col("facet_value"))).drop("profile")


def classify_pages(spark, tables_dir):
    return staged_listings(spark, tables_dir).select("page_id", "url", CR.page_kind().alias("page_kind"))


def skipped(parsed_listings: DataFrame) -> DataFrame:
    kind = CR.page_kind()
    return (
        parsed_listings.where((PR.profile() == SITEMAP) & kind.isin(CR.NO_FACETS, CR.NO_PRODUCTS))
        .select("profile", "url", F.lit("listing").alias("stage"), kind.alias("reason"))
        .dropDuplicates(["url", "reason"])
    )


def skipped_listings(spark, tables_dir):
    return skipped(staged_listings(spark, tables_dir))


def facet_table(parsed_listings: DataFrame) -> DataFrame:
    """Catalog facet rows of listing pages that are not skipped (``domain_url`` must be present)."""
    kept = parsed_listings.where(~((PR.profile() == SITEMAP) & (CR.page_kind() != CR.LISTING)))
    return kept.select(
        F.coalesce("domain_url", blank()).alias("domain_url"), F.col("url").alias("category_url"),
        CR.category_name().alias("category_name"), F.inline(CR.catalog_facet_rows()),
    )


def extract_facets(spark, tables_dir):
    parsed = attach_domain(staged_listings(spark, tables_dir), read_table(spark, tables_dir, "site_profiles"))
    return facet_table(parsed)


def facet_value_counts(spark, tables_dir):
    return (
        extract_facets(spark, tables_dir)
        .groupBy("domain_url", "facet_group", "facet_value")
        .agg(F.count_distinct("category_url").alias("pages"), F.count(F.lit(1)).alias("n"))
    )


def _listing_edges_ok(parsed: DataFrame) -> Column:
    """sitemap listings give edges only when classified 'listing'."""
    return ~((PR.profile() == SITEMAP) & (CR.page_kind() != CR.LISTING))


def links_of_listings(listings: DataFrame) -> DataFrame:
    """Product and next-page edges of parsed ``listings`` (a table or a stream), with all link
    columns and the listing's page_id."""
    pages = urls.with_page_base(listings.where(_listing_edges_ok(listings)), "url", "raw.base", "base")

    def edges(hrefs, kind, stage, trail):
        return F.transform(hrefs, lambda h, i: F.struct(
            h.alias("href"), i.cast("int").alias("pos"), F.lit(kind).alias("kind"), F.lit(stage).alias("dst_stage"),
            trail.alias("trail")))

    nxt = first(PR.raw("next"))
    none = F.array().cast("array<string>")
    found = pages.select("page_id", "profile", F.col("url").alias("src_url"), "base", F.inline(F.concat(
        edges(PR.raw("products"), "product", "product", CR.listing_trail()),
        edges(F.filter(F.array(nxt), lambda h: h != ""), "next", "listing", none),
    )))
    return urls.with_resolved(found, "base", "href", "dst_url").withColumn("src_stage", F.lit("listing")).select("page_id", *LINK_COLUMNS)


def listing_links(spark, tables_dir) -> DataFrame:
    """Product and next-page edges of the staged listings."""
    return links_of_listings(staged_listings(spark, tables_dir)).drop("page_id")


def product_links(spark, tables_dir):
    return listing_links(spark, tables_dir).where(F.col("kind") == "product").select(
        "src_url", "pos", "dst_url", "dst_stage", "kind", "trail")


def next_page_links(spark, tables_dir):
    return listing_links(spark, tables_dir).where(F.col("kind") == "next").select("src_url", "dst_url", "dst_stage", "kind")


# Monitoring ----------------------------------------------------------------------


def late_arrivals(spark, tables_dir):
    pages = staged_pages(spark, tables_dir).select("page_id", "profile", "stage", "fetched_at", "arrived_at")
    once = pages.dropDuplicates(["page_id"])
    late = (F.col("arrived_at") - F.col("fetched_at")) > F.expr("INTERVAL 24 HOURS")
    return once.groupBy("profile", "stage").agg(
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("fetched_at").isNull()).alias("no_time"),
    )


def clean_text_job(spark, tables_dir):
    """Normalised document text: newlines deleted, whitespace runs collapsed, stripped."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return clean_text(docs, "text").select("doc_id", "cleaned")


def extract_fields_job(spark, tables_dir):
    """The generic extractor over staged pages: each row's layout locators for its stage,
    in one parse per page (locators keyed by layout and stage)."""
    staged = staged_pages(spark, tables_dir).withColumn("layout_stage", F.concat_ws("/", "profile", "stage"))
    locators = {}
    for name, profile in P.PROFILES.items():
        for stage in ("listing", "product"):
            locators[f"{name}/{stage}"] = {f"{stage}_{k}": v for k, v in getattr(profile, stage).items()}
    parsed = extract_fields(staged, locators, profile="layout_stage", into="fields").drop("html")
    return parsed.select(
        "page_id", "url", "profile", "stage", "error", F.to_json("fields").alias("fields")
    ).dropDuplicates(["page_id"])


# DuckDB SQL stating what some of these jobs return (tables registered as views by name).
LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT page_id, profile, stage, fetched_at, arrived_at FROM page_stream)
SELECT profile, stage,
       count(*) FILTER (WHERE arrived_at - fetched_at > INTERVAL 24 HOURS) AS late,
       count(*) AS total,
       count(*) FILTER (WHERE fetched_at IS NULL) AS no_time
FROM d GROUP BY profile, stage
"""

CLEAN_TEXT_SQL = r"""
SELECT doc_id,
       regexp_replace(regexp_replace(replace(text, chr(10), ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'),
                      '^ | $', '', 'g') AS cleaned
FROM documents
"""
