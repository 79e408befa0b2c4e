"""The batch crawl over stored pages: route, deduplicate, parse once, walk, extract.

``Crawl`` builds each stage once and shares it between jobs:

1. ``pages``: stored pages routed to enabled shops by host, parsed once for
   the fields of every stage (one Arrow UDF), bodies dropped, one row per URL
   identity (latest fetch). Written as a table, so that later stages read only the columns they use.
2. ``edges``: every page's links for each stage its layout has.
3. ``nodes``: the breadth-first walk from the start pages (``graph.walk``).
4. ``visits``: product edges out of reached listings joined once to their pages.

Jobs below take ``(spark, tables_dir)`` and return DataFrames. They share one
``Crawl`` per session and snapshot of the input tables (``Crawl.of``), so the
parse and the walk run once however many of these jobs a session runs.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine import profiles as P
from vitrine.functions import urls
from vitrine.operators import catalog_rows as CR
from vitrine.operators import graph
from vitrine.operators import products as PR
from vitrine.operators.extract import extract_fields
from vitrine.operators.facet_attributes import facet_attributes
from vitrine.operators.links import XML, category_entries, no_trail, page_edges, sitemap_entries, sitemap_locations
from vitrine.plans import staged as ST
from vitrine.schemas import LINK_COLUMNS, PRODUCT_COLUMNS, SITEMAP, TABLE
from vitrine.session import fresh_dir, stored
from vitrine.sources import routing
from vitrine.sources.sinks import read_catalog, write_catalog, write_rejects
from vitrine.sources.tables import HOST_SQL, keep_latest, read_table, snapshot

STAGES = ("seed", "listing", "product")


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """One stored page per URL identity: the latest fetch (null fetch times oldest, ties to the
    larger page_id). Columns: url (identity), page_id, fetched_at, html.

    A single aggregation: partial ``max_by`` on the map side drops repeats before the shuffle.
    """
    keyed = pages.select(urls.identity("url").alias("url"), "page_id", "fetched_at", "html")
    return keep_latest(keyed, ["url"])


def stored_urls(pages: DataFrame) -> DataFrame:
    """url (identity) and page_id of the latest fetch of each URL; bodies are not read."""
    return keep_latest(pages.select(urls.identity("url").alias("url"), "page_id", "fetched_at"), ["url"]).select("url", "page_id")


def parse_pages(routed: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Parse routed pages once for all ``stages``; split the located values into
    ``seed``, ``listing`` and ``raw`` (product) structs; drop the body."""
    with_caps = PR.add_raw_captures(routed).withColumn(
        "sitemap_locs",
        F.when((F.col("content_type") == XML) & (PR.profile() == SITEMAP), sitemap_locations("html"))
        .otherwise(F.array().cast("array<string>")),
    )
    locators = P.merged_locators(stages)
    parsed = extract_fields(with_caps, locators, profile="profile", into="located").drop("html")
    names = sorted({n for fields in locators.values() for n in fields})

    def part(stage):
        prefix = f"{stage}_"
        return F.struct(*[F.col(f"located.{n}").alias(n[len(prefix):]) for n in names if n.startswith(prefix)])

    return parsed.select("*", *[part(stage).alias("raw" if stage == "product" else stage) for stage in stages]).drop("located")


INPUTS = ("shop_pages", "site_profiles", "crawl_starts")


class Crawl:
    """One batch crawl over the stored tables in ``tables_dir``."""

    _built: dict = {}

    def __init__(self, spark: SparkSession, tables_dir: str, max_depth: int | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.max_depth = max_depth

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str, max_depth: int | None = None) -> "Crawl":
        """The session's crawl of ``tables_dir``, built once while its input tables keep
        their size, file count and modification time; its stages are written as tables, so
        reusing them reads their files. A changed table or a new session starts a new
        crawl, and without a file snapshot every call builds its own."""
        found = snapshot(spark, tables_dir, INPUTS)
        if found is None:
            return cls(spark, tables_dir, max_depth)
        key = (spark.sparkContext.applicationId, tables_dir, max_depth)
        held = cls._built.get(key)
        if held is None or held[0] != found:
            # Only the latest snapshot of a folder is kept.
            held = cls._built[key] = (found, cls(spark, tables_dir, max_depth))
        return held[1]

    # Inputs ------------------------------------------------------------------

    @cached_property
    def shop_pages(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "shop_pages")

    @cached_property
    def site_profiles(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "site_profiles")

    @cached_property
    def crawl_starts(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "crawl_starts")

    @cached_property
    def routed(self) -> DataFrame:
        """Every stored fetch of an enabled shop, with site_id, profile, domain_url."""
        return routing.route_pages(self.shop_pages, self.site_profiles)[0]

    @cached_property
    def unsupported(self) -> DataFrame:
        return routing.route_pages(self.shop_pages, self.site_profiles)[1]

    # Stages ------------------------------------------------------------------

    @cached_property
    def pages(self) -> DataFrame:
        """Parsed routed pages, one per URL identity, bodies dropped; materialized once."""
        parsed = parse_pages(self.routed.withColumn("url", urls.identity("url")))
        return stored(keep_latest(parsed, ["url"]), "crawl-pages")

    @cached_property
    def seeds(self) -> DataFrame:
        seeds = routing.seed_frontier(self.pages.select("url", "page_id"), self.crawl_starts, self.site_profiles)
        return seeds

    @cached_property
    def edges(self) -> DataFrame:
        edges = page_edges(self.pages.where(F.col("error").isNull()))
        return stored(graph.mark_targets(edges, self.pages.select("url")), "crawl-edges")

    @cached_property
    def walked(self) -> DataFrame:
        """Pages reached through menu, sitemap, subcategory and next-page edges."""
        seeds = self.seeds.join(self.pages.select("url", "profile"), "url").select("profile", "url")
        return graph.walk(seeds, self.edges.where(F.col("kind") != "product"), self.max_depth)

    @cached_property
    def product_edges(self) -> DataFrame:
        """Product edges leaving reached listings (and table hubs read as listings)."""
        return graph.out_edges(self.walked, self.edges.where(F.col("kind") == "product"))

    @cached_property
    def nodes(self) -> DataFrame:
        """Reached (profile, stage, url, depth), product pages included."""
        products = (
            self.product_edges.where(F.col("dst_exists"))
            .groupBy("profile", F.col("dst_url").alias("url"))
            .agg((F.min("src_depth") + 1).alias("depth"))
            .select("profile", F.lit("product").alias("stage"), "url", F.col("depth").cast("int").alias("depth"))
        )
        return stored(self.walked.unionByName(products), "crawl-nodes")

    @cached_property
    def walk_edges(self) -> DataFrame:
        """Non-product edges leaving reached pages, with the source depth."""
        return graph.out_edges(self.walked, self.edges.where(F.col("kind") != "product"))

    @cached_property
    def visits(self) -> DataFrame:
        """One row per product edge from a reached listing whose target has a page:
        site_id, profile, src_url, pos, product_url, page_id, edge trail."""
        hits = self.product_edges.where(F.col("dst_exists")).select(
            "src_url", "pos", F.col("dst_url").alias("product_url"), F.col("trail").alias("edge_trail")
        )
        targets = self.pages.select(F.col("url").alias("product_url"), "page_id", "site_id", "profile")
        return hits.join(targets, "product_url")

    @cached_property
    def visited(self) -> DataFrame:
        """Parsed product page per visit (the edge's trail as ``trail``), materialized once:
        products, specifications, media and rejects all read it."""
        v = self.visits.select("page_id", "src_url", "pos", F.col("edge_trail").alias("trail"))
        return stored(v.join(self.pages, "page_id"), "crawl-visits")

    # Outputs -----------------------------------------------------------------

    def product_visits(self) -> DataFrame:
        p = self.visited
        trail = PR.inherited_trail(F.col("trail"))
        return p.select(
            "site_id", "src_url", "pos", F.col("url").alias("product_url"),
            PR.end_category(trail).alias("end_category"),
        )

    def products(self, run_ts: datetime | None = None) -> DataFrame:
        p = self.visited
        return ST.product_rows(p, run_ts)

    def specifications(self) -> DataFrame:
        return ST.spec_table(self.visited)

    def media(self) -> DataFrame:
        return ST.media_table(self.visited)

    def listing_pages(self) -> DataFrame:
        """Reached pages read as listings: listing nodes, plus table hubs without subcategories."""
        nodes = self.nodes.where(F.col("stage").isin("listing", "hub")).select("profile", "stage", "url")
        joined = nodes.join(self.pages, ["profile", "url"])
        as_listing = (F.col("stage") == "listing") | (
            (PR.profile() == TABLE) & (F.size(F.col("listing.subcategories")) == 0)
        )
        return joined.where(as_listing).drop("raw").withColumnRenamed("listing", "raw").dropDuplicates(["url"])

    def facets(self) -> DataFrame:
        return ST.facet_table(self.listing_pages())

    def rejects(self) -> DataFrame:
        """Batch reject output: quarantined product visits, skipped listings, missing pages.
        Columns: site_id, profile, url, stage, reason."""
        q = ST.quarantine(self.visited)
        quarantined = q.select("profile", "url", F.lit("product").alias("stage"), "reason").dropDuplicates()
        skipped = ST.skipped(self.listing_pages().where(PR.profile() == SITEMAP)).select(
            "profile", "url", "stage", "reason"
        )
        all_rejects = quarantined.unionByName(skipped).unionByName(self.missing_pages())
        return routing.attach_site(all_rejects, self.site_profiles).select(
            "site_id", "profile", "url", "stage", "reason"
        )

    def missing_pages(self) -> DataFrame:
        """Edges of the walk whose target has no stored page in any shop."""
        out = self.walk_edges.unionByName(self.product_edges)
        stored = self.shop_pages.select(urls.identity("url").alias("dst_url"))
        return (
            out.where(~F.col("dst_exists")).join(stored, "dst_url", "left_anti")
            .select("profile", F.col("dst_url").alias("url"), F.col("dst_stage").alias("stage"),
                    F.lit("missing_page").alias("reason"))
            .dropDuplicates()
        )


# Jobs ----------------------------------------------------------------------------


def extract_catalog(spark: SparkSession, tables_dir: str, out: str, run_date=None,
                    run_ts: datetime | None = None) -> dict[str, str]:
    """The whole batch job: walk every enabled shop, extract the catalog, write it under ``out``.

    Products, specifications, media and facets go to ``out/<table>`` partitioned by
    shop and run date (a rerun of the day replaces that day); rejects, including
    pages of unknown shops, are appended to ``out/rejects`` partitioned by reason.
    Returns the folder of each table.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    run_date = run_date or run_ts.date()
    crawl = Crawl.of(spark, tables_dir)
    tables = {
        "products": crawl.products(run_ts).drop("page_id"),
        "specifications": crawl.specifications().drop("page_id"),
        "media": crawl.media().drop("page_id"),
        "facets": crawl.facets(),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out.rstrip('/')}/{name}"
        write_catalog(df, paths[name], run_date)
    rejects = crawl.rejects().drop("site_id").unionByName(crawl.unsupported.drop("page_id"))
    paths["rejects"] = f"{out.rstrip('/')}/rejects"
    write_rejects(rejects.withColumn("run_date", F.lit(run_date).cast("date")), paths["rejects"])
    return paths


def extract_catalog_job(spark, tables_dir):
    """Run the batch catalog job into a fresh folder; return the products read back."""
    paths = extract_catalog(spark, tables_dir, fresh_dir(spark, "extract-catalog"))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in PRODUCT_COLUMNS]
                          + [T.StructField("run_date", T.DateType())])
    return read_catalog(spark, paths["products"], schema)


def dedupe_pages_job(spark, tables_dir):
    return dedupe_pages(read_table(spark, tables_dir, "shop_pages"))


def route_pages_job(spark, tables_dir):
    """Pages of enabled shops; the others are written to a reject log of their own."""
    routed, rejected = routing.route_pages(
        read_table(spark, tables_dir, "shop_pages"), read_table(spark, tables_dir, "site_profiles")
    )
    today = F.lit(datetime.now(timezone.utc).date()).cast("date")
    write_rejects(rejected.withColumn("run_date", today), fresh_dir(spark, "route-rejects"))
    return routed.select("page_id", "url", "site_id", "profile", "domain_url")


def route_rejects_job(spark, tables_dir):
    _, rejected = routing.route_pages(
        read_table(spark, tables_dir, "shop_pages"), read_table(spark, tables_dir, "site_profiles")
    )
    return rejected


def seed_frontier_job(spark, tables_dir):
    pages = stored_urls(read_table(spark, tables_dir, "shop_pages"))
    return routing.seed_frontier(
        pages, read_table(spark, tables_dir, "crawl_starts"), read_table(spark, tables_dir, "site_profiles")
    )


def sitemap_urls_job(spark, tables_dir):
    return sitemap_entries(read_table(spark, tables_dir, "shop_pages"))


def category_urls_job(spark, tables_dir):
    return category_entries(sitemap_entries(read_table(spark, tables_dir, "shop_pages")))


def resolve_links_job(spark, tables_dir):
    """Every anchor with an href on every stored page, resolved against the page (or its <base>)."""
    pages = read_table(spark, tables_dir, "shop_pages").where(F.col("html").isNotNull())
    parsed = extract_fields(pages.select("page_id", "url", "html"), P.ANCHORS).drop("html")
    with_base = parsed.withColumn("base_href", F.coalesce(F.try_element_at(F.col("raw.base"), F.lit(1)), F.lit("")))
    with_base = urls.with_resolved(with_base, "url", "base_href", "base")
    anchors = with_base.select("page_id", "base", F.posexplode("raw.anchors").alias("pos", "href"))
    return urls.with_resolved(anchors, "base", "href", "dst_url").select(
        "page_id", F.col("pos").cast("int").alias("pos"), "href", "dst_url"
    )


def nav_links_job(spark, tables_dir):
    """Menu links of the start pages; no other page is parsed."""
    crawl = Crawl.of(spark, tables_dir)
    starts = routing.seed_frontier(stored_urls(crawl.shop_pages), crawl.crawl_starts, crawl.site_profiles)
    # Written first, so that Spark knows how few they are and leaves the page bodies where they lie.
    starts = stored(starts.select("page_id").distinct(), "start-ids")
    routed = crawl.routed.join(starts, "page_id", "left_semi").withColumn("url", urls.identity("url"))
    pages = stored(parse_pages(routed), "start-pages")
    links = page_edges(pages.where(F.col("error").isNull())).where(F.col("kind") == "nav")
    hrefs = pages.select(F.col("url").alias("src_url"), F.posexplode("seed.nav").alias("pos", "href"))
    return links.join(hrefs.select("src_url", F.col("pos").cast("int").alias("pos"), "href"), ["src_url", "pos"]).select(
        "src_url", "pos", "href", "dst_url", "dst_stage", "kind"
    )


def subcategory_links_job(spark, tables_dir):
    crawl = Crawl.of(spark, tables_dir)
    return crawl.walk_edges.where(F.col("kind") == "subcategory").select(
        "src_url", "pos", "dst_url", "dst_stage", "kind"
    )


def reachable_pages_job(spark, tables_dir):
    return Crawl.of(spark, tables_dir).nodes


def unreached_pages_job(spark, tables_dir):
    crawl = Crawl.of(spark, tables_dir)
    reached = crawl.nodes.select("url").distinct()
    return crawl.pages.select("site_id", "url", "page_id").join(reached, "url", "left_anti")


def unseen_links_job(spark, tables_dir):
    """Subcategory edges of the walk whose target was not yet seen when they were found."""
    crawl = Crawl.of(spark, tables_dir)
    linked = crawl.walk_edges.unionByName(crawl.product_edges).select(
        F.col("dst_url").alias("url"), (F.col("src_depth") + 1).alias("depth"))
    seen = crawl.nodes.select("url", "depth").unionByName(linked).groupBy("url").agg(F.min("depth").alias("seen_depth"))
    edges = crawl.walk_edges.where(F.col("kind") == "subcategory")
    fresh = edges.join(seen.withColumnRenamed("url", "dst_url"), "dst_url", "left").where(
        F.col("seen_depth").isNull() | (F.col("seen_depth") > F.col("src_depth"))
    )
    rank = F.when(F.col("dst_stage") == "listing", 0).otherwise(1)
    return (
        fresh.groupBy("profile", "dst_url")
        .agg(F.min_by("dst_stage", rank).alias("dst_stage"))
    )


def missing_page_rejects_job(spark, tables_dir):
    return Crawl.of(spark, tables_dir).missing_pages()


def follow_links_job(spark, tables_dir):
    """Product edges of staged listings paired with the stored page of their target."""
    edges = ST.product_links(spark, tables_dir)
    pages = stored_urls(read_table(spark, tables_dir, "shop_pages")).withColumnRenamed("url", "dst_url")
    return edges.join(pages, "dst_url").select("src_url", "pos", "dst_url", "page_id")


def extract_links_job(spark, tables_dir):
    """The link graph: menu, sitemap, subcategory, next-page and product links, repeats kept."""
    crawl = Crawl.of(spark, tables_dir)
    seeds = crawl.seeds.select(F.col("url").alias("src_url")).distinct()
    nav = crawl.edges.where(F.col("kind") == "nav").join(seeds, "src_url", "left_semi").select(*LINK_COLUMNS)
    sitemap = routing.attach_shop(category_urls_job(spark, tables_dir), crawl.site_profiles, "src_url", "left").select(
        "profile", "src_url", F.lit("seed").alias("src_stage"), "dst_url", F.lit("listing").alias("dst_stage"),
        F.lit("sitemap").alias("kind"), "pos", no_trail().alias("trail"))
    subcategories = crawl.walk_edges.where(F.col("kind") == "subcategory").select(*LINK_COLUMNS)
    return nav.unionByName(sitemap).unionByName(subcategories).unionByName(ST.listing_links(spark, tables_dir))


def catalog_product_visits_job(spark, tables_dir):
    return Crawl.of(spark, tables_dir).product_visits()


def facet_attributes_job(spark, tables_dir):
    crawl = Crawl.of(spark, tables_dir)
    return facet_attributes(crawl.facets(), crawl.specifications(), crawl.product_visits())


def site_crawl_summary_job(spark, tables_dir):
    crawl = Crawl.of(spark, tables_dir)
    shops = routing.enabled_shops(crawl.site_profiles).select("site_id")
    pages = crawl.routed.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_distinct(urls.identity("url")).alias("urls")
    )
    nodes = routing.attach_site(crawl.nodes, crawl.site_profiles)
    reached = nodes.groupBy("site_id").agg(
        F.count_if(F.col("stage") == "listing").alias("reached_listings"),
        F.count_if(F.col("stage") == "product").alias("reached_products"),
    )
    visits = crawl.visits.groupBy("site_id").agg(F.count(F.lit(1)).alias("visits"))
    rejects = crawl.rejects().groupBy("site_id").agg(F.count(F.lit(1)).alias("rejects"))
    out = shops
    for part in (pages, reached, visits, rejects):
        out = out.join(part, "site_id", "left")
    counts = ["pages", "urls", "reached_listings", "reached_products", "visits", "rejects"]
    return out.select("site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


# DuckDB SQL stating what some crawl jobs return (tables registered as views by name).
DEDUPE_PAGES_SQL = """
SELECT url, page_id, fetched_at, html FROM (
    SELECT split_part(url, '#', 1) AS url, page_id, fetched_at, html,
           row_number() OVER (PARTITION BY split_part(url, '#', 1)
                              ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS rn
    FROM shop_pages) WHERE rn = 1
"""

ROUTE_PAGES_SQL = f"""
SELECT p.page_id, p.url, s.site_id, s.profile, s.domain_url
FROM (SELECT page_id, url, {HOST_SQL} AS host FROM shop_pages) p
JOIN site_profiles s ON p.host = lower(s.host) AND s.enabled
"""

SEED_FRONTIER_SQL = f"""
WITH d AS ({DEDUPE_PAGES_SQL}),
s AS (SELECT c.start_id, c.site_id, split_part(c.url, '#', 1) AS url
      FROM crawl_starts c JOIN site_profiles p ON c.site_id = p.site_id AND p.enabled)
SELECT s.start_id, s.site_id, d.page_id, s.url, 'seed' AS stage FROM s JOIN d ON s.url = d.url
"""

SITEMAP_URLS_SQL = """
WITH t AS (SELECT url AS src_url, regexp_extract_all(html, '<loc>(.*?)</loc>', 1) AS locs
           FROM shop_pages WHERE content_type = 'application/xml' AND html IS NOT NULL),
e AS (SELECT src_url, locs, unnest(generate_series(1, len(locs))) AS i FROM t)
SELECT src_url, CAST(i - 1 AS INTEGER) AS pos,
       replace(replace(replace(replace(replace(locs[i], '&lt;', '<'), '&gt;', '>'), '&quot;', '"'),
               '&apos;', chr(39)), '&amp;', '&') AS url
FROM e
"""

CATEGORY_URLS_SQL = f"""
SELECT src_url, pos, url, split_part(url, '#', 1) AS dst_url
FROM ({SITEMAP_URLS_SQL}) WHERE strpos(url, '.html') = 0
"""
