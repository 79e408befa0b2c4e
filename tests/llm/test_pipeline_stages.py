"""The stages of the corpus pipeline on odd rows. All documents are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import mixing, phrases, quality, simhash
from vitrine.llm.storage import written

ITEM = "which colour does the quiet river take when evening light falls on old stone"
# Names that the stages use for columns of their own.
CLASHING = ["quality", "row", "doc", "id", "copies", "copy", "component_id", "fp", "words", "keep"]


def text(rng, bad=False):
    words = [rng.choice("river stone cloud quiet morning light over under".split()) + str(rng.randint(0, 99)) for _ in range(40)]
    return " ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + "."


@pytest.fixture(scope="module")
def corpus(spark, documents, tmp_path_factory):
    """A folder with labels and a benchmark, and documents with odd rows and clashing columns."""
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text(rng, bad=k % 4 == 0)) for k in range(300)]
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows += [(500, None), (501, ""), (None, text(rng)), (502, f"{text(rng)} {ITEM} {text(rng)}"), (503, "word " * 30_000)]
    rows += [(1, rows[1][1])] * 2 + [(600, rows[1][1]), (600, text(rng)), (None, rows[2][1])]
    docs = documents(rows)
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit("own"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), rows


def kept(stage, spark, corpus):
    folder, docs, _ = corpus
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
    rows = found.collect()
    assert all(r[name] == "own" for r in rows for name in CLASHING)
    return [(r.doc_id, r.text) for r in rows]


def test_one_row_of_each_near_duplicate_group_stays(spark, corpus):
    rows, found = corpus[2], kept(simhash.drop_near_duplicates, spark, corpus)
    assert found.count((1, rows[1][1])) == 1 and (600, rows[1][1]) not in found
    assert (600, next(t for i, t in rows if i == 600 and t != rows[1][1])) in found  # a repeated id, but a text of its own
    assert (2, rows[2][1]) in found and (None, rows[2][1]) not in found
    assert sum(not t for _, t in found) == 1
    assert {t or None for _, t in found} == {t or None for _, t in rows}


def test_dropping_near_duplicates_looks_up_few_rows(spark, corpus, monkeypatch):
    stored = {}
    monkeypatch.setattr(simhash, "written", lambda df, name: stored.setdefault(name, written(df, name)))
    found = simhash.drop_near_duplicates(spark, corpus[1], corpus[0])
    looked_up = [t.count() for name, t in stored.items() if f"vitrine-{name}-" in " ".join(found.inputFiles())]
    assert found.count() > 300 and looked_up and max(looked_up) < 10


def test_only_quoting_documents_go(spark, corpus):
    found = kept(phrases.drop_contaminated, spark, corpus)
    assert sorted(found, key=str) == sorted([r for r in corpus[2] if r[0] != 502], key=str)


def test_poor_documents_go(spark, corpus):
    ids = [i for i, _ in kept(quality.keep_good_documents, spark, corpus)]
    assert {i for i in ids if i is not None and 200 <= i < 300} == {i for i in range(200, 300) if i % 4}
    assert ids.count(1) == 3


def test_mixing_repeats_or_drops_whole_rows(spark, corpus):
    found = kept(mixing.mix_documents, spark, corpus)
    assert set(found) <= set(corpus[2]) and len(found) > len(set(found))


def test_the_whole_pipeline(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).collect()
    assert 150 < len(rows) < 300 and all(r.n_tokens > 0 for r in rows)
    assert [r.start for r in sorted(rows, key=lambda r: r.start)][0] == 0


def test_full_buckets_are_compared_in_bounded_steps(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 50)
    rng = random.Random(2)
    prints = [rng.getrandbits(63) for _ in range(60)]
    near = [p ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in {*prints, *near}], "fp long")).collect()
    joined = {frozenset((r.a, r.b)) for r in links}
    assert all(frozenset(pair) in joined for pair in zip(prints, near) if len(set(pair)) == 2)
