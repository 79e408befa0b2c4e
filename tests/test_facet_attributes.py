"""Filter groups matched with specification attributes, on rows made up for the tests."""

import random
from collections import defaultdict

from vitrine.operators.facet_attributes import facet_attributes
from vitrine.plans import crawl


def plain(facets, specs, visits):
    """The same by going through every product and listing."""
    norm = lambda v: " ".join(v.replace("\n", "").split()).lower()
    groups, attributes = defaultdict(set), defaultdict(set)
    for domain, page, group, value in facets:
        if group.strip() and norm(value):
            groups[page].add((domain, group, norm(value)))
    for url, name, value in specs:
        if name.strip() and norm(value):
            attributes[url].add((name, norm(value)))
    compared, matched = defaultdict(set), defaultdict(set)
    for page, url in visits:
        for domain, group, value in groups[page]:
            for name, mine in attributes[url]:
                compared[domain, group, name].add(url)
                if value == mine:
                    matched[domain, group, name].add(url)
    return {k: (len(compared[k]), len(m), len(m) / len(compared[k])) for k, m in matched.items()}


def frames(spark, facets, specs, visits):
    return (spark.createDataFrame(facets, "domain_url string, category_url string, facet_group string, facet_value string"),
            spark.createDataFrame(specs, "product_url string, attribute_name string, attribute_value string"),
            spark.createDataFrame(visits, "src_url string, product_url string"))


def test_equals_a_plain_comparison(spark):
    rng = random.Random(1)
    values = ["Red", " red ", "RED\n", "deep  blue", "Deep Blue", "", " ", "10 mm"]
    # One listing holds most rows.
    page = lambda: "p0" if rng.random() < 0.6 else f"p{rng.randint(1, 9)}"
    facets = [(rng.choice(["a", "b"]), page(), rng.choice(["Colour", "colour", "Size", ""]), rng.choice(values)) for _ in range(300)]
    specs = [(f"u{rng.randint(0, 60)}", rng.choice(["Colour", "Finish", "Width", " "]), rng.choice(values)) for _ in range(400)]
    visits = [(page(), f"u{rng.randint(0, 70)}") for _ in range(300)]
    expected = plain(facets, specs, visits)
    got = facet_attributes(*frames(spark, facets, specs, visits)).collect()
    assert {(r.domain_url, r.facet_group, r.attribute_name): (r.products, r.matched, r.share) for r in got} == expected
    assert len(got) == len(expected) > 5


def test_a_product_listed_or_specified_twice_counts_once(spark):
    got = facet_attributes(*frames(
        spark, [("a", "p", "Colour", "Red"), ("a", "q", "Colour", "red")], [("u", "Colour", "red"), ("u", "Colour", "RED"), ("v", "Colour", "blue")],
        [("p", "u"), ("p", "u"), ("q", "u"), ("p", "v")])).collect()
    assert [tuple(r) for r in got] == [("a", "Colour", "Colour", 2, 1, 0.5)]


def test_stored_shops_match_the_plain_comparison(spark, sf001):
    built = crawl.Crawl.of(spark, sf001)
    expected = plain(built.facets().select("domain_url", "category_url", "facet_group", "facet_value").collect(),
                     built.specifications().select("product_url", "attribute_name", "attribute_value").collect(),
                     built.product_visits().select("src_url", "product_url").collect())
    got = crawl.facet_attributes_job(spark, sf001).collect()
    assert {(r.domain_url, r.facet_group, r.attribute_name): (r.products, r.matched, r.share) for r in got} == expected and got
