"""Resolved references against the standard library's."""

import random
from urllib.parse import urljoin

from vitrine.functions import urls

BASES = ["https://a.example", "https://a.example/", "http://a.example/b/c/d", "https://a.example/b/c/?q=/x/y", "https://a.example/b.html#top"]
HREFS = """g ./g g/ /g ../g ../../g ../../../g . ./ .. ../ ../.. /./g /../g g. .g g.. ..g ./../g ./g/. g/./h g/../h ?y g?y g?y/../x g?y/./x
g#s/../x #s ?y#s g;x=1/./y http:g https:g https:../g mailto:a@b.example javascript:void(0) tel:+1 //other.example/../x
https://other.example/a/../b a//b ../a//b/ a/b/../../../../c""".split() + ["", " g ", "a b/../c", "a\nb/../c", "é/../ü"]


def check(spark, pairs):
    rows = spark.createDataFrame(pairs, "base string, href string")
    for r in urls.with_resolved(rows, "base", "href", "found").collect():
        assert r.found == urljoin(r.base.split("#")[0], r.href.strip()).split("#")[0], (r.base, r.href)


def test_references_resolve_as_in_the_standard_library(spark):
    check(spark, [(b, h) for b in BASES for h in HREFS])


def test_random_paths_resolve_as_in_the_standard_library(spark):
    rng = random.Random(1)
    parts = ["a", "b.html", ".", "..", "..", "c;p", "%20"]
    check(spark, [(rng.choice(BASES), rng.choice(["", "/"]) + "/".join(rng.choices(parts, k=rng.randint(1, 7))) + rng.choice(["", "/", "?q=1"]))
                  for _ in range(2000)])


def test_link_plans_have_no_python_step_of_their_own(spark):
    rows = spark.createDataFrame([("https://a.example/", "../g")], "base string, href string")
    plan = urls.with_resolved(rows, "base", "href", "found")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
