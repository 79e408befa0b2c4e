"""Archives, packed ids and page texts. All pages and texts are made up."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitrine.llm import packed_ids, warc, wrappers


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
def test_packing_round_trip(n):
    random = np.random.default_rng(n)
    for ids in (random.integers(0, 50_000, n), np.zeros(n, int), (2 ** random.uniform(0, 63, n)).astype(np.uint64)):
        words, aside, sizes = packed_ids.pack(ids.astype(np.uint64))
        assert (packed_ids.unpack(words, aside, sizes, n) == ids.astype(np.uint64)).all()


def test_written_ids_are_the_tokenizers(documents):
    texts = [(5, "Hello, World! it's 42"), (2, None), (9, "tab\x00 <|endoftext|> nul \x00"), (2, ""), (None, "ünï CÖDE x"), (7, "long " * 3000)]
    definition = packed_ids.tokenizer_definition()
    tokenizer = Tokenizer.from_str(definition)
    crc = lambda t: zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
    rows = sorted(packed_ids.read_ids(packed_ids.write_ids(documents(texts), definition)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 2, 2, 5, 7, 9]
    assert {(r.doc_id, r.ids_crc32) for r in rows} == {(i, crc(t)) for i, t in texts}
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    assert packed_ids.read_ids(packed_ids.write_ids(documents([]), definition)).count() == 0


def test_remembered_words_keep_the_tokenizers_ids():
    random = np.random.default_rng(5)
    parts = ["a", "É", "é", "'re", ".", ",", ")", '"', "1", "中", "\u0301", "İ", "Σ", " ", " ", " ", "…", "x"]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(5000)]
    words = packed_ids.WordTokenizer(packed_ids.tokenizer_definition())
    sizes, ids = words.encode(pa.array(texts))
    want = [words.tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_archives_give_back_their_pages(spark):
    pages = [(3, "http://a/1", "<p>ä</p>"), (1, "http://a/2", "<p>ä</p>"), (2, None, None), (7, "http://a/3", ""), (8, "http://a/4", "x" * 100_000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 7: ("revisit", 2), 8: ("response", None)}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert rows[page_id].payload_bytes == len(data)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert bytes(rows[8].payload) == b"x" * 100_000
    assert warc.read_records(index.where("page_id = 8")).count() == 1


def page(body, title="T"):
    return f"<html><head><title>{title}</title><style>p{{}}</style></head><body><nav><ul><li>A<li>B</ul></nav>{body}<footer>F</footer></body></html>"


def test_main_text_of_articles(spark):
    article = ("<article><h1>Head &amp; tail</h1><p>One <b>two<br>three</b><p>Four<aside>no</aside><div class='ad'>buy</div>"
               "<form>name</form></article><section class='comments'><p>me too</p></section>")
    open_page = "<div class='cookie-notice'>ok?</div><div><p>Free text {0}</p><p>More {0}</p></div><div>Same on all</div>"
    rows = [(1, "http://a.b/1", page(article)), (2, "http://a.b/2", None), (3, None, "plain"), (3, None, "plain")]
    rows += [(10 + k, f"http://c.d/{k}", page(open_page.format(k))) for k in range(4)]
    got = {r.page_id: r for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "Head & tail\n\nOne two three\n\nFour"
    assert (got[2].text, got[2].n_chars, got[3].text) == ("", 0, "plain")
    assert got[11].text == "Free text 1\n\nMore 1"


def texts_of(spark, pages):
    rows = [(k, f"http://{host}/{k}", html) for k, (host, html) in enumerate(pages)]
    found = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_names_around_an_article_do_not_hide_it(spark):
    bodies = ["<body class='has-sidebar'><article>text</article>", "<body class='sidebar'><p>text</p>",
              "<body><article class='post comments'>text</article>", "<body><div class='comments-open'><p>text</p></div>",
              "<body><div class='widget'><nav>menu</nav><article><p>text</p></article></div>", "<body><form><nav>menu</nav><p>text</p></form>",
              "<body><aside><article>text</article></aside>", "<body><p>text</p><div class='ad'>buy</div>"]
    assert texts_of(spark, [(f"h{k}", b) for k, b in enumerate(bodies)]) == ["text"] * len(bodies)


def test_recurring_text_of_an_article_is_kept(spark):
    body = "<div><h2>{}</h2><p>{}</p></div><div>Same on all</div>"
    copies = [("copies", "<div><h2>Title</h2></div><div><p>Text</p></div>")] * 4
    headed = [("headed", body.format("Background", f"Text {k}")) for k in range(4)]
    lines = [("lines", f"<div><p>La</p><p>La</p><p>La</p></div><div><h2>Song {k}</h2></div>") for k in range(2)]
    assert texts_of(spark, copies + headed + lines) == (
        ["Title\n\nText"] * 4 + [f"Background\n\nText {k}" for k in range(4)] + [f"La\n\nLa\n\nLa\n\nSong {k}" for k in range(2)])


def test_wrapper_groups_become_optional():
    first, second = wrappers.parse("<div><p>a</p><p>b</p></div>")[0], wrappers.parse("<div><h2>t</h2><p>a</p></div>")[0]
    assert wrappers.generalize(first.split("\n"), second.split("\n")) == ["div", "?h2", "?#", "?/", "p", "#", "/", "/"]


def test_deeply_nested_pages_parse():
    stream, blocks = wrappers.parse("<div>" * 5000 + "x" + "<b" * 100)
    assert stream.count("div") == 5000 and len(blocks) == 1
