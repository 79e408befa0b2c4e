"""Product versions and the price index, on captures made up for the tests."""

import datetime
import itertools
import math
import random
from collections import defaultdict

import pytest

from vitrine.operators import versions
from vitrine.plans import history

D = [datetime.date(2026, 9, 1) + datetime.timedelta(days=k) for k in range(200)]


def capture(url, day, price, staged=False, fetched=None, page=None, sku="K", shop="s"):
    at = None if fetched is None else datetime.datetime(2026, 9, 1, fetched)
    return (shop, url, sku, "t", "b", "c", price, "", D[day], staged, at, page)


def merged(spark, path, *runs):
    for run in runs:
        versions.merge_captures(spark.createDataFrame(list(run), versions.CAPTURES), path, parts=4)
    rows = versions.read_versions(spark, path).collect()
    return sorted((r.product_url, r.valid_from, r.last_seen, r.valid_to, r.price) for r in rows)


def plain_versions(captures):
    best = {}
    for c in captures:
        rank = (not c[9], c[10] is None, -(c[10] or datetime.datetime(1970, 1, 1)).timestamp(), -(c[11] or 0), c[2], c[6])
        if (c[1], c[8]) not in best or rank < best[c[1], c[8]][0]:
            best[c[1], c[8]] = rank, c
    out = []
    for url, days in itertools.groupby(sorted(best), key=lambda k: k[0]):
        for key in days:
            c = best[key][1]
            if out and out[-1][0] == url and out[-1][4:] == [c[6], c[2]]:
                out[-1][2] = c[8]
                continue
            if out and out[-1][0] == url:
                out[-1][3] = c[8]
            out.append([url, c[8], c[8], None, c[6], c[2]])
    return sorted(tuple(v[:5]) for v in out)


def test_a_late_capture_splits_a_version(spark, tmp_path):
    path = str(tmp_path / "table")
    first = [capture("u", 0, "€1"), capture("u", 2, "€1"), capture("u", 6, "€1")]
    assert merged(spark, path, first) == [("u", D[0], D[6], None, "€1")]
    late = [capture("u", 4, "€2")]
    expected = [("u", D[0], D[2], D[4], "€1"), ("u", D[4], D[4], D[6], "€2"), ("u", D[6], D[6], None, "€1")]
    assert merged(spark, path, late) == expected
    assert merged(spark, path, late, first) == expected  # again, and nothing changes


def test_any_order_of_runs_gives_one_table(spark, tmp_path):
    rng = random.Random(1)
    runs = [[capture(f"u{rng.randint(0, 5)}", rng.randint(0, 8), f"€{rng.randint(1, 2)}", staged, rng.choice([None, 3, 9]) if staged else None,
                     rng.randint(1, 9) * 10 + k if staged else None, rng.choice("KL")) for _ in range(25)]
            for k, staged in enumerate([True, False, True, False])]
    expected = plain_versions(sum(runs, []))
    assert merged(spark, str(tmp_path / "a"), *runs) == expected
    assert merged(spark, str(tmp_path / "b"), *runs[::-1], runs[2]) == expected


def test_only_parts_of_a_run_are_rewritten(spark, tmp_path):
    path = tmp_path / "table"
    merged(spark, str(path), [capture(f"u{k}", 0, "€1") for k in range(40)])
    files = lambda: {f.parent.name: f.name for f in path.rglob("part-*.parquet")}
    before = files()
    merged(spark, str(path), [capture("u7", 1, "€2")], [])
    after = files()
    assert len(before) == 4 and sum(before[p] != after[p] for p in before) == 1


def test_price_index_equals_a_plain_one(spark):
    rng = random.Random(2)
    prices = ["€10.00", "€11.00", "€9.50", "£9.00", "", "€0", "ask"]
    rows = [capture(f"u{rng.randint(0, 30)}", rng.choice([*range(40), *range(100, 190)]), rng.choice(prices), shop=rng.choice(["a", "b", ""]))
            for _ in range(900)]
    rows += [capture("steady", d, "€5", shop="c") for d in (0, 35, 65, 190)]
    last = {}
    for day in sorted({r[8] for r in rows}):
        for key in {(r[0], r[1]) for r in rows if r[8] == day}:
            price = min(r[6] for r in rows if r[8] == day and (r[0], r[1]) == key)  # one capture a day counts
            amount = float(price[1:]) if price[1:].replace(".", "").isdigit() else 0
            if amount > 0:
                last[(*key, day.replace(day=1))] = (price[0], amount)
    months = defaultdict(list)
    for (shop, url, month), (sign, amount) in last.items():
        old = last.get((shop, url, (month - datetime.timedelta(days=1)).replace(day=1)))
        months[shop, month].append(math.log(amount / old[1]) if old and old[0] == sign else None)
    value, expected = {}, {}
    for shop, month in sorted(months):
        pairs = [c for c in months[shop, month] if c is not None]
        value[shop] = value.get(shop, 100.0) * math.exp(sum(pairs) / len(pairs) if pairs else 0)
        expected[shop, month] = (len(months[shop, month]), len(pairs), pytest.approx(value[shop]))
    got = {(r.domain_url, r.month): (r.products, r.pairs, r.index_value)
           for r in history.monthly_index(spark.createDataFrame(rows, versions.CAPTURES)).collect()}
    assert got == expected
    assert {v[2] for (shop, _), v in got.items() if shop == "c"} == {100.0}


def test_history_of_the_stored_tables(spark, sf001):
    got = history.catalog_history(spark, sf001).collect()
    captures = history.prior_captures(spark, sf001).unionByName(history.staged_captures(spark, sf001)).collect()
    assert sorted({(r.domain_url, r.product_url) for r in got}) == sorted({(c.domain_url, c.product_url) for c in captures})
    assert len({(r.domain_url, r.product_url, r.valid_from) for r in got}) == len(got)
    assert any(r.valid_to for r in got) and all(r.valid_to is None or r.last_seen < r.valid_to for r in got)
