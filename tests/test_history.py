"""Jobs over earlier catalog rows, on rows built here (made up for the tests)."""

import datetime

from vitrine import schemas
from vitrine.plans import history

D1, D2 = datetime.date(2026, 9, 1), datetime.date(2026, 9, 2)


def _prior(spark, rows):
    return spark.createDataFrame(rows, schemas.PRIOR_PRODUCTS)


def test_shared_skus(spark):
    rows = [
        ("s1", "u1", "K", "t", "b", "c", "€1", "", D1),
        ("s1", "u2", "K", "t", "b", "c", "€1", "", D1),
        ("s1", "u2", "K", "t", "b", "c", "€1", "", D2),
        ("s2", "u3", "K", "t", "b", "c", "€1", "", D1),
        ("s1", "u4", "", "t", "b", "c", "€1", "", D1),
        ("s1", "u5", "", "t", "b", "c", "€1", "", D1),
    ]
    got = {tuple(r) for r in history.shared_skus(_prior(spark, rows)).collect()}
    assert got == {("s1", "K", 2)}


def test_latest_capture_ties_and_copies(spark):
    rows = [
        ("s", "u", "B", "t", "b", "c", "€2", "", D2),
        ("s", "u", "A", "t", "b", "c", "€3", "", D2),
        ("s", "u", "A", "t", "b", "c", "€3", "", D2),
        ("s", "u", "Z", "t", "b", "c", "€9", "", D1),
    ]
    got = history.latest_captures(_prior(spark, rows)).collect()
    assert [(r.sku, r.price, r.run_date) for r in got] == [("A", "€3", D2)]


def test_merge_catalog_is_idempotent(spark):
    old = _prior(spark, [("s", "u1", "A", "t", "b", "c", "€1", "", D1),
                         ("s", "u2", "B", "t", "b", "c", "€2", "", D1)])
    new = old.limit(0).drop("run_date").union(
        spark.createDataFrame([("s", "u2", "B", "t", "b", "c", "€5", ""), ("s", "u3", "C", "t", "b", "c", "€7", "")],
                              old.drop("run_date").schema))
    once = history.merge_catalog(old, new, D2)
    twice = history.merge_catalog(once, new, D2)
    expect = {("u1", "€1", D1), ("u2", "€5", D2), ("u3", "€7", D2)}
    assert {(r.product_url, r.price, r.run_date) for r in once.collect()} == expect
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_field_completeness_counts_blanks(spark):
    import os
    from collections import Counter

    from vitrine.plans import staged

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {(r.domain_url, r.field): (r.blank, r.total) for r in staged.field_completeness(spark, folder).collect()}
    products = staged.extract_products(spark, folder).collect()
    blank, total = Counter(), Counter()
    for p in products:
        for f in staged.COMPLETENESS_FIELDS:
            total[(p.domain_url, f)] += 1
            blank[(p.domain_url, f)] += p[f] == ""
    assert got == {k: (blank[k], total[k]) for k in total}
