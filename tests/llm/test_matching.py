"""Near-duplicates, benchmark phrases and fingerprints against brute force. All texts are made up."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from vitrine.llm import phrases, simhash, winnowing

ODD = [(1, None), (2, ""), (3, "  \n "), (4, "one"), (4, "one"), (4, "another text here"), (None, "no id at all"), (5, "x" * 50_000)]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = b"some words in a row and more words".split()
    hashes = [xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(len(words) - 2)]
    expected = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    assert simhash.fingerprint(b"Some WORDS in a row\nand more  words") % 2**64 == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \t") == 0


def components(values, near):
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if near(values[a], values[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return {frozenset(values[k] for k in range(len(values)) if group[k] == g) for g in group}


@pytest.mark.parametrize("bucket_size", [4096, 8])
def test_near_links_connect_what_brute_force_connects(spark, bucket_size):
    random.seed(5)
    values = {0, (1 << 64) - 1}
    while len(values) < 150:
        value = random.choice(sorted(values)) if random.random() < 0.8 else random.getrandbits(64)
        for _ in range(random.choice((1, 2, 3))):
            value ^= 1 << random.randrange(64)
        values.add(value)
    values = [int(np.uint64(v).astype(np.int64)) for v in sorted(values)]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), bucket_size=bucket_size).collect()
    found = components(values, lambda a, b, pairs={frozenset((r.a, r.b)) for r in links}: frozenset((a, b)) in pairs)
    assert found == components(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)


def test_near_duplicates_of_odd_rows(documents):
    rows = simhash.near_duplicates(documents(ODD)).collect()
    assert len(rows) == len(ODD)
    groups = {(r.doc_id, r.fingerprint): r.component_id for r in rows}
    assert groups[(3, "0" * 16)] == groups[(1, "0" * 16)] == 1
    assert simhash.near_duplicates(documents([])).count() == 0


def test_contamination_equals_brute_force(spark, documents):
    random.seed(2)
    vocabulary = "the of and a to in Élan élan x1 kettle spoon plate über".split()
    text = lambda n: " ".join(random.choice(vocabulary) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate((14, 10, 12, 3, 1, 30))] + [(6, None), (7, " - "), (None, text(11)), (2, text(10))]
    docs = [(k, text(40) + ". " + (items[k % 6][1].upper() if k % 3 else "") + " " + text(20)) for k in range(25)] + ODD
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    expected = []
    for doc_id, body in docs:
        words, hit, found = split(body), set(), set()
        for item, quoted in items:
            window = split(quoted)
            size = min(10, len(window))
            windows = {tuple(window[k:k + size]) for k in range(len(window) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item)
        expected.append((doc_id or -1, len(words), len(hit), len(found)))
    got = phrases.contamination(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_words, r.n_hit, r.n_items) for r in got) == sorted(expected)


def test_proximity_does_not_depend_on_the_place(spark, documents):
    item = spark.createDataFrame([(1, "kettle spoon plate")], "item_id long, text string")
    stretched = "kettle {0} spoon {0} plate".format("x " * 4)  # starts differ by 4 and 8
    docs = [(k, "y " * k + stretched) for k in range(17)]
    docs += [(20, "kettle spoon kettle spoon kettle"), (21, "kettle {0} spoon {0} plate".format("x " * 5)), (22, stretched.replace("plate", "x"))]
    found = {r.doc_id: r.n_near for r in phrases.contamination(documents(docs), item).collect()}
    assert found == {k: int(k < 17) for k, _ in docs}

    # A word that the item repeats is not several words when a document has it once.
    item = spark.createDataFrame([(1, "kettle x kettle x kettle")], "item_id long, text string")
    found = {r.doc_id: r.n_near for r in phrases.contamination(documents([(1, "a kettle b"), (2, "kettle x kettle x kettle")]), item).collect()}
    assert found == {1: 0, 2: 1}


def test_winnowing_keeps_the_rightmost_least_hash(spark, documents):
    texts = ["", "one", "one two", "a a a a a a a a a", "The quick fox and the lazy dog and the quick fox again", "漢字かな交じり文の例です"]
    rows = documents(list(enumerate(texts))).select("text", winnowing.winnow(winnowing.F.col("text")).alias("kept")).collect()
    kept = {r.text: r.kept for r in rows}
    assert kept[""] == [] and len(kept["one"]) == len(kept["one two"]) == 1
    places = [winnowing.PLACES - 1 - v % winnowing.PLACES for v in kept["a a a a a a a a a"]]
    assert places == [3, 4, 5, 6]  # equal hashes: each window of four keeps its last
    assert len(kept[texts[-1]]) > 2


def test_edited_copies_take_the_next_document(documents):
    import hashlib

    docs = [(3, "abcdefgh"), (1, "ijklmnop qrst"), (2, None), (7, "uv")]
    got = {r.doc_id: r for r in winnowing.fingerprint_edits(documents(docs)).collect()}
    edited = {1: "ijklmnop q", 2: "", 3: "abcdefuv", 7: "uv"}
    assert {k: r.edited_sha256 for k, r in got.items()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in edited.items()}
    assert got[7].near_edited == 1.0
    assert winnowing.fingerprint_edits(documents(ODD)).count() == len(ODD)
