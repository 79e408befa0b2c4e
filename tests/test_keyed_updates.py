"""The current rows of keyed streams, from folded tables and the updates since."""

import random

from vitrine.session import fresh_dir
from vitrine.streaming import jobs


def test_reads_stay_bounded_and_replays_change_nothing(spark):
    rng, path, expected, batches = random.Random(2), fresh_dir(spark, "keyed-test"), {}, []
    for batch in range(23):
        rows = {f"k{rng.randint(0, 40)}": batch * 100 + i for i in range(rng.choice([0, 1, 6]))}
        batches.append(spark.createDataFrame(list(rows.items()), "key string, value int").coalesce(1))
        jobs.write_updates(batches[-1], path, batch, ["key"], fold_every=5)
        expected |= {k: (v, batch) for k, v in rows.items()}

    def current():
        read = jobs.current_rows(spark, path, ["key"])
        return {r.key: (r.value, r.batch_id) for r in read.collect()}, read

    found, read = current()
    assert found == expected
    # Only the batches after the folded table are opened.
    assert jobs._newest_folded(spark, path, None) == 19
    assert "PartitionFilters: [isnotnull(batch_id" in read._jdf.queryExecution().toString()
    jobs.write_updates(batches[22], path, 22, ["key"], fold_every=5)
    assert current()[0] == expected


def test_replaying_a_batch_that_folds(spark):
    path = fresh_dir(spark, "keyed-test")
    for batch, value in [(0, 1), (1, 2), (1, 2)]:
        df = spark.createDataFrame([("a", value)] + [("b", 9)] * (batch == 0), "key string, value int")
        jobs.write_updates(df, path, batch, ["key"], fold_every=2)
    assert sorted(map(tuple, jobs.current_rows(spark, path, ["key"]).collect())) == [("a", 2, 1), ("b", 9, 0)]
