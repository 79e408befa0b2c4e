"""Which specification attribute feeds each filter group of a shop.

A shop's listings offer filter values in groups, and its products have specification
attributes. The two are matched by their values, through the listings that show a product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import clean, strip

PAIR = ["domain_url", "facet_group", "attribute_name"]


def _comparable(value: str) -> Column:
    return F.lower(clean(value))


def facet_attributes(facets: DataFrame, specifications: DataFrame, visits: DataFrame) -> DataFrame:
    """Per (domain_url, facet_group, attribute_name) with a matching value: how many products could
    match, how many do, and their share.

    facets: domain_url, category_url, facet_group, facet_value.
    specifications: product_url, attribute_name, attribute_value.
    visits: src_url (the listing) and product_url.

    A product is compared if it has the attribute and a listing of it offers the group. It matches if one
    of its values for the attribute is among the group's values on one such listing. Values
    are compared without regard to case and repeated spaces. Blank groups, names and values don't count.

    Values meet in an equality join on listing and value, so no filter value is paired with every
    specification. Only pairs of a group and an attribute that match somewhere are then counted.
    """
    offered = facets.select("domain_url", F.col("category_url").alias("src_url"), "facet_group", _comparable("facet_value").alias("value"))
    offered = offered.where((strip("facet_group") != "") & (F.col("value") != "")).distinct()
    specified = specifications.select("product_url", "attribute_name", _comparable("attribute_value").alias("value"))
    specified = specified.where((strip("attribute_name") != "") & (F.col("value") != "")).distinct()
    shown = visits.select("src_url", "product_url").distinct()

    matched = specified.join(shown, "product_url").join(offered, ["src_url", "value"]).groupBy(*PAIR, "product_url").agg(
        F.lit(True).alias("matches"))
    pairs = matched.select(*PAIR).distinct()
    groups = shown.join(offered.select("domain_url", "src_url", "facet_group").distinct(), "src_url").select(
        "domain_url", "facet_group", "product_url").distinct()
    compared = groups.join(pairs, ["domain_url", "facet_group"]).join(
        specified.select("product_url", "attribute_name").distinct(), ["product_url", "attribute_name"])
    counted = compared.join(matched, [*PAIR, "product_url"], "left").groupBy(*PAIR).agg(
        F.count("*").alias("products"), F.count("matches").alias("matched"))
    return counted.withColumn("share", F.col("matched") / F.col("products"))
