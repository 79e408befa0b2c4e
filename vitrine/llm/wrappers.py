"""Extract the main text of pages with wrappers inferred per host.

A wrapper is a regular expression over page tokens without unions: elements, text slots,
optional groups and repeated groups. It is inferred by aligning the token streams of a
host's pages one after the other. Where two streams differ, the tokens up to the next
common one become an optional group; elements or short groups that repeat in a row become
one repeated group; texts become slots. The wrapper's structure tells which slots hold the
article: those in its article element if the host has one, else those outside menus,
adverts, forms and the like whose text changes from page to page.

How it scales: a page is parsed once, where it is read. Only distinct token streams are
aligned, a bounded number per task and level, so one host may hold most of the pages.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import written

STREAMS_PER_MERGE = 64
DIFFERING_PAGES = 3  # so many different pages with one text in a slot show that it is fixed
REPEATED_GROUP = 3  # sibling elements that a repeated group may span

TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(script|style|template|iframe|noscript|title|svg|math|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|(?<![-\w])(hidden)\b", re.I)
NUMBERED = re.compile(r"[-_]*\d+")

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr input link meta param source track".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}

ARTICLE = {"article", "main", "articlebody"}
APART_TAGS = set("nav footer aside form button select textarea dialog menu fieldset".split())
APART_WORDS = set("ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary "
                  "consent contentinfo cookie cookies dialog disqus footer gdpr hidden login menu modal nav navbar navigation "
                  "newsletter notice pager pagination popup promo promotion recommended related replies respond search share "
                  "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
APART_OUTSIDE = {"header", "masthead"}  # an article's own header holds its title
PAGE_TAGS = {"html", "body"}
# Elements that structure a text; any other one is a container of text.
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure "
                "figcaption address section details summary".split())


def parse(page: str) -> tuple[str, list[tuple[int, str, int]]]:
    """Token stream of a page and its text blocks (slot, text, characters in links).

    A block is the text between two block-level tags. Repeated neighbours share the slots
    of the first one.
    """
    names: dict[tuple, int] = {}  # folded elements by name and content
    merged: list[int] = []  # a slot, or the slot that a repeated group shares with it
    blocks: list[tuple[int, str, int]] = []
    # Open elements: tag, name, contents as (element, slots).
    stack: list[tuple[str, str, list[int], list[list[int]]]] = [("", "", [], [])]
    open_tags: dict[str, int] = {}
    text: list[str] = []
    linked, in_link = 0, False

    def add(element: int, slots: list[int]):
        _, _, elements, slots_of = stack[-1]
        elements.append(element)
        slots_of.append(slots)
        for n in range(1, REPEATED_GROUP + 1):
            if len(elements) >= 2 * n and elements[-n:] == elements[-2 * n:-n]:
                for kept, dropped in zip(slots_of[-2 * n:-n], slots_of[-n:]):
                    for a, b in zip(kept, dropped):
                        merged[b] = a
                del elements[-n:], slots_of[-n:]
                break

    def flush():
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            merged.append(len(merged))
            blocks.append((len(merged) - 1, block, linked))
            add(-1, [len(merged) - 1])
        linked = 0

    def close():
        tag, name, elements, slots_of = stack.pop()
        open_tags[tag] -= 1
        slots = slots_of[0] if slots_of else []
        for more in slots_of[1:]:
            slots.extend(more)
        add(names.setdefault((name, *elements), len(names)), slots)

    at = 0
    for token in TOKEN.finditer(page):
        text.append(page[at:token.start()])
        linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in INLINE:
            in_link = not token[2] if tag == "a" else in_link
            if tag == "br":
                text.append(" ")
        elif tag:
            flush()
            if token[2]:
                if open_tags.get(tag):
                    while stack[-1][0] != tag:
                        close()
                    close()
            else:
                while stack[-1][0] == "p" or stack[-1][0] in CLOSED_BY.get(tag, ()):
                    close()
                if tag not in VOID and not token[4].endswith("/"):
                    # Whole names; only numbers are left out, as ids count pages.
                    words = {NUMBERED.sub("", w) for a in ATTRIBUTE.findall(token[4]) for w in "".join(a).lower().split()} - {""}
                    stack.append((tag, " ".join([tag, *sorted(words)]), [], []))
                    open_tags[tag] = open_tags.get(tag, 0) + 1
    text.append(page[at:])
    flush()
    while len(stack) > 1:
        close()

    # Write the folded tree as a stream, and number its slots in order.
    by_number = {number: key for key, number in names.items()}
    stream, todo = [], list(reversed(stack[0][2]))
    while todo:
        element = todo.pop()
        if element in (-1, -2):
            stream.append("#" if element == -1 else "/")
        else:
            name, *elements = by_number[element]
            stream.append(name)
            todo.append(-2)
            todo.extend(reversed(elements))
    order = {slot: n for n, slot in enumerate(s for slots in stack[0][3] for s in slots)}

    def place(slot: int) -> int:
        while merged[slot] != slot:
            merged[slot] = merged[merged[slot]]
            slot = merged[slot]
        return order[slot]

    return "\n".join(stream), [(place(slot), block, n) for slot, block, n in blocks]


def _after(stream: list[str]) -> list[int]:
    """For each token, the place after it; after an element's opening, the place after its end."""
    after, opened = list(range(1, len(stream) + 1)), []
    for i, token in enumerate(stream):
        if token == "/" and opened:
            after[opened.pop()] = i + 1
        elif token not in ("#", "/"):
            opened.append(i)
    return after


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places of two streams, -1 where one has no counterpart.

    On a mismatch, the siblings that follow in both streams are searched in step for the
    nearest common one, at the latest the end of the parent. What is searched is passed
    over, so the work is linear, and what is passed over is whole elements.
    """
    after_a, after_b, pairs, i, j = _after(a), _after(b), [], 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
            continue
        seen_a, seen_b, p, q = {}, {}, i, j
        while True:
            if p < len(a):
                seen_a.setdefault(a[p], p)
            if q < len(b):
                seen_b.setdefault(b[q], q)
            common = (p < len(a) and a[p] in seen_b and a[p]) or (q < len(b) and b[q] in seen_a and b[q])
            if common or (p >= len(a) and q >= len(b)):
                break
            # The end of the parent is the last sibling to look at.
            moved = p, q
            p = after_a[p] if p < len(a) and a[p] != "/" else p
            q = after_b[q] if q < len(b) and b[q] != "/" else q
            if (p, q) == moved:
                break
        to_i, to_j = (seen_a[common], seen_b[common]) if common else (len(a), len(b))
        pairs += [(x, -1) for x in range(i, to_i)] + [(-1, y) for y in range(j, to_j)]
        i, j = to_i, to_j
    return pairs + [(x, -1) for x in range(i, len(a))] + [(-1, y) for y in range(j, len(b))]


def generalize(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper that also matches ``stream``; tokens of optional groups start with '?'."""
    plain = [t.removeprefix("?") for t in wrapper]
    other = [t.removeprefix("?") for t in stream]
    return [("?" if i < 0 or j < 0 or wrapper[i][0] == "?" or stream[j][0] == "?" else "") + (plain[i] if i >= 0 else other[j])
            for i, j in align(plain, other)]


def slot_kinds(tokens: list[str]) -> list[str]:
    """For each slot of a stream: 'article', 'apart' (menus, adverts, forms ...), 'named' (apart only
    by a name or a form, which may enclose a whole page), 'enclosed' (an article element in one of
    these) or 'open'."""
    kinds, stack = [], ["open"]
    for token in tokens:
        if token == "#":
            kinds.append(stack[-1])
        elif token == "/":
            if len(stack) > 1:
                stack.pop()
        else:
            tag, *words = token.split(" ")
            kind = stack[-1]
            if tag in ("article", "main"):
                kind = "article" if kind in ("open", "article") else "enclosed"
            elif tag in APART_TAGS and tag != "form":
                kind = "apart"
            elif tag == "form" or tag not in PAGE_TAGS and not APART_WORDS.isdisjoint(words):
                kind = "apart" if kind == "apart" else "named"
            elif kind == "open" and tag not in PAGE_TAGS and (tag in APART_OUTSIDE or not APART_OUTSIDE.isdisjoint(words)):
                kind = "apart"
            elif kind == "open" and not ARTICLE.isdisjoint(words):
                kind = "article"
            stack.append(kind)
    return kinds


def beside(tokens: list[str], chosen: list[bool]) -> list[bool]:
    """Which slots stand in a container that also holds a chosen slot, or in a part of such a container.

    The page itself only counts as the container of what it holds directly.
    """
    outer, is_page, holds, stack = [0], [True], [], [0]  # containers are numbered from the outside in
    for token in tokens:
        if token == "#":
            holds.append(stack[-1])
        elif token == "/":
            if len(stack) > 1:
                stack.pop()
        elif token.split(" ")[0] in TEXT_TAGS:
            stack.append(stack[-1])
        else:
            outer.append(stack[-1])
            is_page.append(token.split(" ")[0] in PAGE_TAGS)
            stack.append(len(outer) - 1)
    with_chosen = {c for c, x in zip(holds, chosen) if x}
    found = []
    for c, around in enumerate(outer):
        found.append(c in with_chosen or c > 0 and found[around] and not is_page[around])
    return [found[c] for c in holds]


def article_slots(stream: str, wrapper: str, fixed: list[bool], linked: list[bool]) -> list[bool]:
    """Which slots of a page's stream hold its article, by the host's wrapper.

    ``fixed`` marks slots with one text on pages that differ, ``linked`` those that are mostly links.
    A fixed text beside a varying one, such as a recurring heading, belongs to the article.
    """
    tokens, frame = stream.split("\n"), [t.removeprefix("?") for t in wrapper.split("\n")]
    own, shared = slot_kinds(tokens), slot_kinds(frame)
    number = [0]
    for token in frame:
        number.append(number[-1] + (token == "#"))
    kinds = [shared[number[i]] if i >= 0 else None for i, j in align(frame, tokens) if j >= 0 and tokens[j] == "#"]
    kinds = [b if a is None or b in ("article", "enclosed") else a for a, b in zip(kinds, own)]
    if "article" in kinds:
        return [k in ("article", "enclosed") for k in kinds]
    if "open" not in kinds:
        return [k == ("enclosed" if "enclosed" in kinds else "named") for k in kinds]
    varying = [k == "open" and not (f or n) for k, f, n in zip(kinds, fixed, linked)]
    if not any(varying):
        return [k in ("open", "enclosed") for k in kinds]
    near = beside(tokens, varying)
    return [k == "enclosed" or k == "open" and b and not n for k, b, n in zip(kinds, near, linked)]


def infer_wrappers(streams: DataFrame) -> DataFrame:
    """One wrapper per host from distinct ``streams`` (host, stream)."""

    def merge(rows: pa.Table) -> pa.Table:
        wrapper = None
        for stream in sorted(rows["stream"].to_pylist(), key=lambda s: (-len(s), s)):
            wrapper = stream.split("\n") if wrapper is None else generalize(wrapper, stream.split("\n"))
        return pa.table({"host": rows["host"][:1], "stream": ["\n".join(wrapper)]})

    most = streams.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while True:
        parts = -(-most // STREAMS_PER_MERGE)
        part = F.pmod(F.xxhash64("stream"), F.lit(max(parts, 1))).alias("part")
        merged = streams.select("host", "stream", part).groupBy("host", "part").applyInArrow(merge, "host string, stream string")
        streams = written(merged, "wrappers")
        if parts <= 1:
            return streams.withColumnRenamed("stream", "wrapper")
        most = parts


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html).

    Blocks of text are joined by an empty line. A null html has no text. Pages without a
    url share a wrapper. Repeated rows are returned once each.
    """

    def parse_all(batches):
        for batch in batches:
            found = [parse(page or "") for page in batch.column(2).to_pylist()]
            blocks = [[{"slot": s, "text": t, "linked": 2 * n > len(t)} for s, t, n in b] for _, b in found]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([s for s, _ in found], pa.string()),
                                   pa.array([blake2b(s.encode("utf-8", "replace"), digest_size=16).hexdigest() for s, _ in found], pa.string()),
                                   pa.array(blocks, pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string()), ("linked", pa.bool_())])))],
                                  names=["page_id", "url", "stream", "digest", "blocks"])

    parsed = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        parse_all, "page_id long, url string, stream string, digest string, blocks array<struct<slot int, text string, linked boolean>>")
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    parsed = written(parsed.withColumn("host", host).withColumn("content", F.xxhash64("blocks.text")), "parsed-pages")

    streams = written(parsed.groupBy("host", "digest").agg(F.min("stream").alias("stream")), "token-streams")
    each = parsed.select("host", "digest", F.explode("blocks").alias("block")).select("host", "digest", "block.*")
    text = F.xxhash64("text")
    slots = each.groupBy("host", "digest", "slot").agg(
        (F.min(text) == F.max(text)).alias("fixed"), (F.avg(F.col("linked").cast("int")) > 0.5).alias("linked"))
    slots = slots.groupBy("host", "digest").agg(F.array_sort(F.collect_list(F.struct("slot", "fixed", "linked"))).alias("slots"))
    # Copies of one page say nothing about what its host repeats.
    contents = parsed.groupBy("host", "digest").agg(F.count_distinct("content").alias("contents"))
    slots = slots.join(contents, ["host", "digest"])

    def choose(batches):
        for batch in batches:
            hosts, digests, streams, wrappers, slots, contents = (c.to_pylist() for c in batch.columns)
            keep = [article_slots(s, w, [x["fixed"] and n >= DIFFERING_PAGES for x in f], [x["linked"] for x in f])
                    for s, w, f, n in zip(streams, wrappers, slots, contents)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(keep, pa.list_(pa.bool_()))], names=["host", "digest", "keep"])

    known = streams.join(infer_wrappers(streams.select("host", "stream")), "host").join(slots, ["host", "digest"])
    chosen = written(known.select("host", "digest", "stream", "wrapper", "slots", "contents").mapInArrow(
        choose, "host string, digest string, keep array<boolean>"), "article-slots")
    kept = F.filter("blocks", lambda b: F.get("keep", b["slot"]))
    main = F.coalesce(F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n"), F.lit(""))
    return parsed.join(chosen, ["host", "digest"], "left").select("page_id", "url", main.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
