"""Trained models on small made-up texts."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import language, lattice, mixing, quality

ODD = [(None, None, None), (1, "", "en"), (2, "1234 !!", None), (2, "1234 !!", None)]


def test_lattice_sums_over_all_segmentations():
    pieces = ["▁a", "▁ab", "a", "b", "ab", "▁", "<0x61>", "<0x62>"]
    model = lattice.Lattice(pieces, np.arange(1, 9)[:, None].astype(float))
    score = {p: math.exp(s) for p, s in zip(pieces, np.log((np.arange(1, 9) + 0.01) / (36 + 0.08)))}
    spelled = {"▁": math.exp(3 * math.log(1e-9)), "a": score["<0x61>"], "b": score["<0x62>"]}

    def total(text):
        if not text:
            return 1.0
        return spelled[text[0]] * total(text[1:]) + sum(score[p] * total(text[len(p):]) for p in pieces if text.startswith(p))

    for word in ("ab", "abab", "b", ""):
        assert math.isclose(model.words([word, "ab"])[0, 0], math.log(total("▁" + word)), rel_tol=1e-9)


def test_scores_have_the_stated_base(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = documents([(1, "a b A"), (2, "b\tc"), (3, "a d"), (4, None)]).withColumn("held_out", F.col("doc_id") == 3)
    rows = {r.doc_id: r for r in lattice.score_documents(docs.withColumn("learn", ~F.col("held_out")), model).collect()}
    n, v = 8, 4  # a a b b c and three ends; four kinds
    base = lambda *counts: sum(math.log10((c + 0.1) / (n + 0.1 * (v + 1))) for c in counts)
    assert rows[3].train_tokens == n and (rows[3].n_tokens, rows[3].n_known) == (3, 2)
    assert math.isclose(rows[3].base_score, base(2, 0, 3)) and math.isclose(rows[4].base_score, base(3))
    assert all(r.score < 0 for r in rows.values())


def test_codewords_tell_languages_apart():
    for n in (2, 3, 4, 12):
        codes = language.codewords(n)
        assert len(codes) == n and min((codes[a] != codes[b]).sum() for a in range(n) for b in range(a)) >= max(1, n // 2 - 1)


def test_languages_of_held_out_texts(documents):
    random.seed(1)
    parts = {"en": "the and ing tion that with".split(), "de": "der und ung keit schön ein".split(), "fr": "les été que eau ment où".split()}
    rows = [(k, " ".join(random.choice(parts[lang]) for _ in range(25)), lang) for k in range(120) for lang in [("en", "de", "fr")[k % 3]]]
    model = language.fit_language_model(documents(rows[:90] + ODD_ROWS))
    found = documents(rows[90:]).select("lang", language.language(F.col("text"), model).alias("x")).select("lang", "x.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    odd = documents(ODD_ROWS).select(language.language(F.col("text"), model).alias("x")).select("x.*").collect()
    assert {r.lang_pred for r in odd} == {"und"}
    assert language.fit_language_model(documents([])) is None


ODD_ROWS = [(r[0], r[1], r[2]) for r in ODD]


def test_quality_of_held_out_texts(spark, documents):
    random.seed(3)
    word = lambda: random.choice("river stone cloud quiet morning light over under".split())
    good = lambda: " ".join(word() for _ in range(40)) + "."
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(40))
    docs = documents([(k, good() if k % 4 else bad()) for k in range(400)] + [(1000, None), (1000, None), (None, "")])
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    rows = docs.select("doc_id", quality.quality(model).alias("x")).select("doc_id", "x.*").collect()
    assert len(rows) == 403
    assert all(r.keep == (r.doc_id % 4 > 0) for r in rows if r.doc_id is not None and 200 <= r.doc_id < 400)
    empty = quality.fit_quality_model(documents([]), labels.limit(0))
    assert documents([(1, "a")]).select(quality.quality(empty)["score"]).first()[0] == 0.5


def test_mixing_meets_its_targets(spark, documents):
    random.seed(4)
    plain = lambda: [random.choice("river stone cloud quiet morning light".split()) for _ in range(30)]
    docs = documents([(k, " ".join(plain() + (["kind", "calm"] if k % 5 else ["grr", "pah"]))) for k in range(300)] + [(900, None), (900, None)])
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(150)], "doc_id long, quality int, toxic int")
    rates = mixing.mixing_rates(docs, labels, {"clean": 0.95, "toxic": 0.05})
    share = rates.agg(F.sum(F.expr("n_tokens * rate * p_toxic")) / F.sum(F.expr("n_tokens * rate"))).first()[0]
    assert abs(share - 0.05) < 0.005
    assert rates.agg(F.min("rate")).first()[0] >= 0


def test_mixing_repeats_scarce_domains(spark, documents, caplog):
    # Made-up texts: one document in ten is toxic, and none is poor.
    random.seed(6)
    plain = lambda: [random.choice("river stone cloud quiet morning light".split()) for _ in range(30)]
    docs = documents([(k, " ".join(plain() + (["kind", "calm"] if k % 10 else ["grr", "pah"]))) for k in range(400)])
    labels = spark.createDataFrame([(k, 1, int(k % 10 == 0)) for k in range(200)], "doc_id long, quality int, toxic int")
    rates = mixing.mixing_rates(docs, labels, {"clean": 0.5, "toxic": 0.5})
    total, toxic = rates.agg(F.sum(F.expr("n_tokens * rate")), F.sum(F.expr("n_tokens * rate * p_toxic"))).first()
    assert abs(toxic / total - 0.5) < 0.005 and abs(total / (400 * 32) - 1) < 0.005
    assert not caplog.records

    rates = mixing.mixing_rates(docs, labels, {"clean": 0.4, "poor": 0.2, "toxic": 0.4})
    total, toxic = rates.agg(F.sum(F.expr("n_tokens * rate")), F.sum(F.expr("n_tokens * rate * p_toxic"))).first()
    assert abs(toxic / total - 0.5) < 0.005
    assert "target share of: poor" in caplog.text
