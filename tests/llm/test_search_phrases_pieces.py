"""Ranked search, collocations and SentencePiece ids, against plain versions. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from vitrine.llm import collocations, pieces, search

ODD_TEXTS = [None, "", " ", "\n\t", "...", "\x00", "a", "A a a A a a", "é É é", "x" * 70_000, "same words here", "same words here"]


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["red", "Blue", "big", "box", "Ünit", "x1", "the", "the", "the", "of"]
    return ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ". ", "\n", "\t", "-"]) for _ in range(rng.randint(0, 40))) for _ in range(n)]


# Ranked search --------------------------------------------------------------------


def plain_ranking(docs, items, best):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(t))
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total, df = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * len(counted) // total
            scored.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c), i))
        ranked = sorted((s, -1 if i is None else i) for s, i in scored if s)[:best]
        out += [(item, k + 1, None if i == -1 else i, -s) for k, (s, i) in enumerate(ranked)]
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("block_postings", [2_000_000, 5])
def test_ranking_equals_a_plain_one(spark, documents, monkeypatch, block_postings):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", block_postings)  # small blocks take several passes
    docs = list(enumerate(made_up_texts(300, 1) + ODD_TEXTS)) + [(None, "red box"), (7, "the red red box"), (7, "the red red box")]
    items = [(1, "The RED box, the"), (2, None), (3, "nowhere"), (4, "ünit Ünit x1 same"), (5, "of " * 50), (5, "of " * 50)]
    rows = search.rank_documents(documents(docs).withColumn("terms", F.lit(1)).repartition(7),
                                 spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("x")), best=15)
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == plain_ranking(docs, items[:-1], 15)


def test_ranking_without_documents_or_items(spark, documents):
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert search.rank_documents(documents([]), items).count() == 0
    assert search.rank_documents(documents([(1, "red")]), items.where("false")).count() == 0


def test_ranking_equals_its_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    got = sorted(map(tuple, search.ranked_documents(spark, sf001).collect()))
    assert got == sorted(con.execute(search.RANKED_DOCUMENTS_SQL).fetchall())


# Collocations ---------------------------------------------------------------------


def plain_collocations(rows, least, best, percent):
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {q[i:j] for q, a in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                if j - i < len(q) and 100 * a >= percent * f[q[i:j]]}
        scored = []
        for p in phrases.keys() - gone:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_equal_plain_counts(documents, percent):
    texts = made_up_texts(600, 2) + ODD_TEXTS + ["one two three four five six. one two"] * 9
    rows = [(i, t, [None, "en", "de", "und"][i % 4]) for i, t in enumerate(texts)]
    got = collocations.collocations(documents(rows).withColumn("prefix", F.lit(0)).repartition(5), least=4, best=60, subsumed_percent=percent)
    want = plain_collocations([(t, lang) for _, t, lang in rows], 4, 60, percent)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_full_bit_maps_change_no_collocation(documents, monkeypatch):
    docs = documents([(i, t) for i, t in enumerate(made_up_texts(200, 3))])
    want = sorted(map(tuple, collocations.collocations(docs, least=3).collect()))
    monkeypatch.setattr(collocations, "bit_map", lambda phrases: np.full(collocations.BITS // 32, 2**32 - 1, np.uint32))
    assert sorted(map(tuple, collocations.collocations(docs, least=3).collect())) == want
    assert collocations.collocations(documents([])).count() == 0


# SentencePiece --------------------------------------------------------------------


def with_rules(model, rules, squeeze):
    """A model whose character map is that of named rules."""
    spec = sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec() + bytes([4 << 3, squeeze])
    size, left = b"", len(spec)
    while left > 127:
        size, left = size + bytes([left & 127 | 128]), left >> 7
    return model + bytes([3 << 3 | 2]) + size + bytes([left]) + spec


@pytest.mark.parametrize("rules, squeeze", [(None, 0), ("nmt_nfkc", 0), ("nmt_nfkc_cf", 1)])
def test_pieces_and_spans_are_the_librarys(rules, squeeze):
    model = pieces.piece_model()
    model = with_rules(model, rules, squeeze) if rules else model
    encoder, library = pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    normalizer = sentencepiece.SentencePieceNormalizer(model_proto=model)
    rng, parts = random.Random(4), ["a", "B ", " ", "  ", "é", "①", "　", "\n", "▁", "ｈ", "the ", "hello", " world", "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    for text, (ids, begins, ends) in zip(texts, encoder.encode(texts, begin=False, end=False)):
        assert encoder.normalize(text)[0] == normalizer.Normalize(text)
        assert ids.tolist() == library.encode(text)
        # The library gives characters: it cannot place the bytes of an unknown one.
        if not squeeze and not any(map(library.is_byte, ids.tolist())):
            at = np.cumsum([0, *(len(c.encode()) for c in text)])
            offsets = library.encode_as_offset_mapping(text)["offsets"]
            assert [(at[a], at[b]) for a, b in offsets] == list(zip(begins.tolist(), ends.tolist()))


def test_spans_of_replaced_and_unknown_characters():
    encoder = pieces.PieceEncoder(with_rules(pieces.piece_model(), "nmt_nfkc", 1))
    text = "  ﬁne  ඕ"
    ids, begins, ends = next(encoder.encode([text]))
    data = text.encode()
    covered = [data[a:b].decode(errors="replace") for a, b in zip(begins, ends)]
    assert (ids[0], ids[-1], covered[0], covered[-1]) == (1, 2, "", "")
    assert "ﬁ" in "".join(covered) and ends.max() == len(data)


def test_documents_survive_encoding(documents):
    model = pieces.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(None, "no id"), *enumerate(ODD_TEXTS + ["two\nlines ඕ <s> ▁", "tab\tand  spaces "])]
    encoded = pieces.encode_documents(documents(rows).withColumn("ids", F.lit("x")), model)
    got = sorted((r.doc_id or -1, r.ids_sha256, r.n_tokens, r.text) for r in pieces.decode_documents(encoded, model).collect())
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((i or -1, hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), len(ids), library.decode(ids)))
    assert got == sorted(want)
    assert pieces.encode_documents(documents([]), model).count() == 0
