"""Reachable pages updated day by day, against a plain search after each day."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from vitrine.plans import crawl, reached
from vitrine.session import fresh_dir
from vitrine.sources import routing


def plain(days, starts):
    """(stage, url) -> [first day reached, last depth], walking everything anew after each day."""
    pages, seen = {}, {}
    for run, fetched in sorted(days.items()):
        pages |= fetched
        depth = {("seed", u): 0 for u in starts if u in pages}
        todo = list(depth)
        for node in todo:
            for src, stage, dst in pages[node[1]]:
                if src == node[0] and dst in pages and (stage, dst) not in depth:
                    depth[stage, dst] = depth[node] + 1
                    todo.append((stage, dst))
        for node in seen.keys() | depth.keys():
            seen.setdefault(node, [run, None])[1] = depth.get(node)
    return seen


def record(spark, path, days):
    fetched = [("p", url, run) for run, pages in days.items() for url in pages]
    links = {("p", src, url, stage, dst, run) for run, pages in days.items() for url, out in pages.items() for src, stage, dst in out}
    reached._replace_days(spark.createDataFrame(fetched, reached.LOGS["fetched"]), path, "fetched")
    reached._replace_days(spark.createDataFrame(list(links), reached.LOGS["links"]), path, "links")


def test_random_shops_whose_links_change(spark):
    rng = random.Random(3)  # many pages of this graph get lost on the way
    urls, days = [f"u{i}" for i in range(30)], {}
    for run in (reached.UNDATED, 3, 4, 9):
        days[run] = {u: {(rng.choice(["seed", "listing", "listing"]), rng.choice(["listing", "listing", "product"]), rng.choice(urls))
                         for _ in range(rng.choice([0, 2, 3]))} for u in rng.sample(urls, 14)}
    path, starts = fresh_dir(spark, "reached-test"), ["u0", "u1", "u2", "never fetched"]
    record(spark, path, days)
    start_urls = spark.createDataFrame([(u,) for u in starts], "url string")
    for run in days:
        reached.update_reached(spark, path, start_urls, run)
    first = lambda run: None if run == reached.UNDATED else date(1970, 1, 1) + timedelta(run)
    expected = {("p", *node, first(run), depth) for node, (run, depth) in plain(days, starts).items()}
    assert {tuple(r) for r in reached.read_reached(spark, path).collect()} == expected
    assert sum(r[-1] is None for r in expected) > 2 and len({r[-2] for r in expected}) > 2
    reached.update_reached(spark, path, start_urls, 4)  # a day that is added again changes nothing
    again = reached.read_reached(spark, path).collect()
    assert {tuple(r) for r in again} == expected and len(again) == len(expected)


def test_stored_shops_added_in_weeks_end_as_the_full_walk(spark, sf001):
    whole = crawl.Crawl.of(spark, sf001)
    weeks = whole.shop_pages.withColumn("fetched_at", F.date_trunc("week", "fetched_at").cast("timestamp_ntz"))
    path = fresh_dir(spark, "reached-test")
    runs = reached.record_fetches(routing.route_pages(weeks, whole.site_profiles)[0], path)
    for run in runs:
        reached.update_reached(spark, path, whole.seeds.select("url"), run)
        if run == runs[1]:
            early = reached.read_reached(spark, path).where("depth is not null").count()
    got = reached.read_reached(spark, path).where("depth is not null").drop("first_day")
    expected = {tuple(r) for r in whole.nodes.select(*got.columns).collect()}
    assert {tuple(r) for r in got.collect()} == expected and 0 < early < len(expected)


def test_a_days_fetches_are_read_for_their_links_only(spark, sf001, monkeypatch):
    located, extract = set(), crawl.extract_fields

    def noted(pages, locators, **options):
        located.update(name for fields in locators.values() for name in fields)
        return extract(pages, locators, **options)

    monkeypatch.setattr(crawl, "extract_fields", noted)
    whole = crawl.Crawl.of(spark, sf001)
    path = fresh_dir(spark, "reached-test")
    assert reached.record_fetches(whole.routed.limit(20), path)
    assert {name.split("_")[0] for name in located} == {"seed", "listing"}
