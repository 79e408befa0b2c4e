"""Routing pages to shops by host, and the crawl's start URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import urls

UNSUPPORTED_SITE = "unsupported_site"


def enabled_shops(site_profiles: DataFrame) -> DataFrame:
    """Enabled shops with a lower-case host key: site_id, profile, shop_host, domain_url."""
    return site_profiles.where(F.col("enabled")).select(
        "site_id", "profile", F.lower("host").alias("shop_host"), "domain_url"
    )


def attach_shop(df: DataFrame, site_profiles: DataFrame, url: str = "url", how: str = "inner") -> DataFrame:
    """df + site_id, profile, domain_url of the enabled shop owning each row's URL host."""
    shops = enabled_shops(site_profiles)
    keyed = df.withColumn("__host", urls.host(url))
    return keyed.join(shops, keyed["__host"] == shops["shop_host"], how).drop("__host", "shop_host")


def attach_site(df: DataFrame, site_profiles: DataFrame, url: str = "url", how: str = "left") -> DataFrame:
    """df + site_id of the enabled shop of each row's host."""
    shops = enabled_shops(site_profiles).select("shop_host", "site_id")
    keyed = df.withColumn("__host", urls.host(url))
    return keyed.join(shops, keyed["__host"] == shops["shop_host"], how).drop("__host", "shop_host")


def attach_domain(df: DataFrame, site_profiles: DataFrame, url: str = "url") -> DataFrame:
    """df + domain_url of the shop of each row's host (null when none), rows kept. A disabled shop
    still names its pages; an enabled one of the same host comes first."""
    shops = site_profiles.groupBy(F.lower("host").alias("shop_host")).agg(
        F.max_by("domain_url", F.struct(F.coalesce("enabled", F.lit(False)), "site_id")).alias("domain_url"))
    keyed = df.withColumn("__host", urls.host(url))
    return keyed.join(shops, keyed["__host"] == shops["shop_host"], "left").drop("__host", "shop_host")


def route_pages(pages: DataFrame, site_profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(routed pages with site_id, profile, domain_url; rejects of pages of unknown or disabled hosts)."""
    shops = enabled_shops(site_profiles)
    keyed = pages.withColumn("__host", urls.host("url"))
    routed = keyed.join(shops, keyed["__host"] == shops["shop_host"], "inner").drop("__host", "shop_host")
    rejected = keyed.join(shops, keyed["__host"] == shops["shop_host"], "left_anti").select(
        "page_id", F.lit(None).cast("string").alias("profile"), "url",
        F.lit(None).cast("string").alias("stage"), F.lit(UNSUPPORTED_SITE).alias("reason"),
    )
    return routed, rejected


def seed_frontier(pages: DataFrame, crawl_starts: DataFrame, site_profiles: DataFrame) -> DataFrame:
    """Start pages of enabled shops: start_id, site_id, page_id, url (identity), stage 'seed'.

    ``pages`` must hold one row per URL identity (see ``dedupe_pages``).
    """
    shops = enabled_shops(site_profiles).select("site_id")
    starts = crawl_starts.join(shops, "site_id").select(
        "start_id", "site_id", urls.identity("url").alias("url")
    )
    return starts.join(pages.select("url", "page_id"), "url").select(
        "start_id", "site_id", "page_id", "url", F.lit("seed").alias("stage")
    )
