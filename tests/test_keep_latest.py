"""Latest row per key, against a plain Python choice, on rows built here."""

import datetime
import random

from vitrine.sources.tables import keep_latest

T0 = datetime.datetime(2026, 10, 1)


def _expected(rows):
    best = {}
    for r in rows:
        url, page_id, fetched_at = r
        rank = (fetched_at is not None, fetched_at or T0, page_id)
        if url not in best or rank > best[url][0]:
            best[url] = (rank, r)
    return sorted(v[1] for v in best.values())


def test_hot_key_over_many_partitions_with_null_fetch_times(spark):
    rng = random.Random(3)
    rows = []
    for page_id in range(2000):
        # One URL holds most rows; fetch times repeat and are sometimes missing.
        url = "u-hot" if rng.random() < 0.7 else f"u{rng.randrange(50)}"
        fetched = None if rng.random() < 0.2 else T0 + datetime.timedelta(hours=rng.randrange(5))
        rows.append((url, page_id, fetched))
    rows.append(("u-nulls", 7001, None))
    rows.append(("u-nulls", 7000, None))
    df = spark.createDataFrame(rows, "url string, page_id long, fetched_at timestamp_ntz").repartition(9)
    got = sorted(tuple(r) for r in keep_latest(df, ["url"]).collect())
    assert got == _expected(rows)
    assert keep_latest(df, ["url"]).columns == ["url", "page_id", "fetched_at"]
