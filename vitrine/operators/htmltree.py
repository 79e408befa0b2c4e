"""A small, tolerant HTML tree and the locator evaluator that reads it.

Pages are parsed once: plain markup with one pattern, the rest with the standard library's ``html.parser``. The tree keeps
every text node (whitespace-only ones included), closes void elements and the
implied ends of ``p``, ``li``, ``tr``, ``td``, ``th`` and ``option``, ignores stray
end tags and never inserts ``tbody``. Comments split text nodes but are otherwise
invisible. Walks are iterative, so deep or broken pages cannot overflow the stack.

Locators are plain Python values (``Step``, ``Text``, ``Records``): a path of
steps from the document root, followed by a reader. This module runs inside
Spark's Python workers; it imports nothing from Spark.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen frame".split()
)
# Start tags that close an open <p> (HTML's "close a p element" rule, the common part).
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Per start tag, the open elements that it ends, unless one of the second set lies in between.
IMPLIED_ENDS = {tag: [({"p"}, {"td", "th", "table", "button", "caption", "object"})] for tag in CLOSES_P} | {
    "li": [({"li"}, {"ul", "ol", "table"})],
    "td": [({"td", "th"}, {"tr", "table"})],
    "th": [({"td", "th"}, {"tr", "table"})],
    "tr": [({"tr"}, {"table"})],
    "option": [({"option"}, {"select", "datalist"})],
}
# Elements whose content is not, or not always, read as markup.
OPAQUE = frozenset("script style title textarea xmp iframe noembed noframes plaintext".split())

# Text up to a tag that every HTML parser reads alike: an end tag, or a start tag with its attributes. Those
# from the first that is not in double quotes on are a group of their own.
_NAME = r"[ \t\n\r\f]++[a-zA-Z_:][-a-zA-Z0-9_:.]*+"
_ALONE = r"(?=[ \t\n\r\f/>])"
PLAIN = re.compile(
    r"([^<]*+)<(?:/([a-zA-Z][-a-zA-Z0-9]*+)>|([a-zA-Z][-a-zA-Z0-9]*+)"
    rf"""((?:{_NAME}(?:="[^"]*+"|{_ALONE}))*+)((?:{_NAME}(?:="[^"]*+"|='[^']*+'|=[^ \t\n\r\f"'=<>`]++|{_ALONE}))*+)"""
    r"[ \t\n\r\f]*+(/?)>)")
ATTRIBUTE = re.compile(r"""([a-zA-Z_:][-a-zA-Z0-9_:.]*+)(?:="([^"]*+)")?""")
# A document type is left out of the tree.
SKIPPED = re.compile(r"([^<]*+)<!doctype [a-z ]*+>", re.IGNORECASE)


class Node:
    """An element, a text node (``tag == '#text'``) or a comment (``tag == '#comment'``)."""

    __slots__ = ("tag", "attrs", "children", "parent", "idx", "data", "pos", "end")

    def __init__(self, tag, attrs=None, parent=None, idx=0, data=None):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.idx = idx
        self.data = data
        self.pos = -1  # position in Document.elements
        self.end = -1  # position of the last descendant element

    @property
    def is_element(self):
        return self.tag[0] != "#"


class Document:
    """Parsed page: a root node, every element in document order, and an index by tag."""

    __slots__ = ("root", "elements", "_by_tag", "_by_class")

    def __init__(self, root, elements):
        self.root = root
        self.elements = elements
        self._by_tag = None
        self._by_class = {}

    def release(self):
        """Take the tree apart. Parents and children refer to each other, so that trees would otherwise pile up
        until the garbage collector looks for such cycles."""
        self.root.children = ()
        for el in self.elements:
            el.children = ()

    def tagged(self, tag):
        """(positions, elements) of one tag, in document order."""
        if self._by_tag is None:
            index = {}
            for el in self.elements:
                entry = index.get(el.tag)
                if entry is None:
                    entry = index[el.tag] = ([], [])
                entry[0].append(el.pos)
                entry[1].append(el)
            self._by_tag = index
        return self._by_tag.get(tag, ((), ()))

    def classed(self, tag, cls):
        """(positions, elements) of one tag whose class attribute equals ``cls``, in document order."""
        entry = self._by_class.get((tag, cls))
        if entry is None:
            kept = [el for el in self.tagged(tag)[1] if el.attrs.get("class") == cls]
            entry = self._by_class[(tag, cls)] = ([el.pos for el in kept], kept)
        return entry


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.counter = 0
        self.root = Node("#root", {}, None, 0)
        self.root.pos = -1
        self.stack = [self.root]
        self.open_tags = defaultdict(int)  # tells at once that nothing is there to close, however deep the nesting
        self.elements = []

    def read(self, text):
        """Feed a whole page. Plain tags and text are taken up directly, which is several times as fast as the
        standard parser. What is not plain goes through that parser, and so does all that follows if it stays open."""
        at, end = 0, len(text)
        while at < end:
            found = PLAIN.match(text, at)
            if found is None:
                found = SKIPPED.match(text, at)
                if found is None:
                    break
                if found[1]:
                    self.handle_data(_decoded(found[1]))
                at = found.end()
                continue
            data, closed, tag, attrs, odd, empty = found.groups()
            if data:
                self.handle_data(_decoded(data))
            at = found.end()
            if closed:
                self.handle_endtag(closed.lower())
                continue
            tag = tag.lower()
            start = found.end(1)
            if tag in OPAQUE:
                stop = text.find(f"</{tag}>", at)
                if stop < 0:
                    at = start
                    break
                at = stop + len(tag) + 3
            elif not odd and ("&" not in attrs or attrs.count("&") == attrs.count("&amp;")):
                values = {}
                if attrs:
                    for name, value in ATTRIBUTE.findall(attrs):
                        values.setdefault(name.lower(), value.replace("&amp;", "&"))
                self._open(tag, values)
                if empty and tag not in VOID:
                    self.handle_endtag(tag)
                continue
            parent = self.stack[-1]
            self.feed(text[start:at])
            if self.rawdata or tag in OPAQUE and self.stack[-1] is not parent:
                break
        self.feed(text[at:])

    def _close_to(self, i):
        while len(self.stack) > i:
            node = self.stack.pop()
            self.open_tags[node.tag] -= 1
            node.end = len(self.elements) - 1

    def _close_last(self, names, stop):
        for t in names:
            if self.open_tags[t]:
                break
        else:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in names:
                self._close_to(i)
                return
            if t in stop:
                return

    def _open(self, tag, attrs):
        for names, stop in IMPLIED_ENDS.get(tag, ()):
            self._close_last(names, stop)
        parent = self.stack[-1]
        self.counter += 1
        node = Node(tag, attrs, parent, self.counter)
        node.pos = len(self.elements)
        self.elements.append(node)
        parent.children.append(node)
        if tag in VOID:
            node.end = node.pos
        else:
            self.stack.append(node)
            self.open_tags[tag] += 1

    def handle_starttag(self, tag, attrs):
        amap = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        self._open(tag, amap)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID or not self.open_tags[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        last = parent.children[-1] if parent.children else None
        if last is not None and last.tag == "#text":
            last.data += data
        else:
            self.counter += 1
            parent.children.append(Node("#text", None, parent, self.counter, data))

    def handle_comment(self, data):
        parent = self.stack[-1]
        self.counter += 1
        parent.children.append(Node("#comment", None, parent, self.counter, data))

    def finish(self):
        self.close()
        self._close_to(1)
        self.root.end = len(self.elements) - 1
        return Document(self.root, self.elements)


def _decoded(text: str) -> str:
    return unescape(text) if "&" in text else text


def parse_html(text: str) -> Document:
    builder = _Builder()
    builder.read(text)
    return builder.finish()


# ---------------------------------------------------------------------------
# Locators


@dataclass(frozen=True)
class Step:
    """One location step: an axis and an element test.

    axis: ``desc`` (descendants), ``child``, ``parent``, ``ancestor``,
    ``fsib`` (later siblings), ``psib`` (earlier siblings) or ``self``.
    tag: a name, a tuple of names, or None for any element.
    cls: the class attribute must equal this exactly (spaces included).
    tokens: the class attribute must hold all these tokens.
    attrs: (name, value) pairs that must be equal; value None only requires presence.
    contains: (name, substring) pairs the attribute must contain.
    text: the element's first own text node must contain this.
    index: keep only the n-th (1-based) match per context node, like ``td[1]``.
    first: keep only the first node of the whole result, like ``(//x)[1]``.
    """

    axis: str = "desc"
    tag: str | tuple | None = None
    cls: str | None = None
    tokens: tuple = ()
    attrs: tuple = ()
    contains: tuple = ()
    text: str | None = None
    index: int | None = None
    first: bool = False


@dataclass(frozen=True)
class Text:
    """A field read from the nodes a path (or a union of paths) selects.

    read: ``own`` (direct text nodes), ``text`` (all descendant text nodes),
    ``string`` (an element's concatenated text, one value per element),
    ``attr:NAME`` (the attribute, skipped where absent) or ``attr0:NAME``
    (the attribute, ``''`` where absent). Results of a union are merged in
    document order, each node once. The value is always a list of strings.
    containing: keep only values that hold this text.
    """

    paths: tuple
    read: str = "own"
    containing: str = ""


@dataclass(frozen=True)
class Records:
    """Repeated records: one struct per node the path selects, with fields
    located relative to that node (``Text`` or nested ``Records``)."""

    path: tuple
    fields: tuple = field(default_factory=tuple)  # ((name, Text | Records), ...)


def _test(node, step):
    tag = step.tag
    if tag is not None:
        if isinstance(tag, tuple):
            if node.tag not in tag:
                return False
        elif node.tag != tag:
            return False
    attrs = node.attrs
    if step.cls is not None and attrs.get("class") != step.cls:
        return False
    if step.tokens:
        have = attrs.get("class", "")
        for t in step.tokens:
            if t not in have:
                return False
        have = have.split()
        for t in step.tokens:
            if t not in have:
                return False
    for name, value in step.attrs:
        got = attrs.get(name)
        if got is None or (value is not None and got != value):
            return False
    for name, sub in step.contains:
        got = attrs.get(name)
        if got is None or sub not in got:
            return False
    if step.text is not None:
        first = ""
        for ch in node.children:
            if ch.tag == "#text":
                first = ch.data
                break
        if step.text not in first:
            return False
    return True


def _axis(doc, node, axis, tag=None, cls=None):
    if axis == "desc":
        if node.end < node.pos + 1:
            return []
        if isinstance(tag, str):
            positions, elements = doc.tagged(tag) if cls is None else doc.classed(tag, cls)
            lo = bisect_right(positions, node.pos)
            hi = bisect_right(positions, node.end)
            return elements[lo:hi]
        return doc.elements[node.pos + 1 : node.end + 1]
    if axis == "child":
        return [c for c in node.children if c.tag[0] != "#"]
    if axis == "parent":
        p = node.parent
        return [p] if p is not None and p.tag[0] != "#" else []
    if axis == "ancestor":
        out = []
        p = node.parent
        while p is not None and p.tag[0] != "#":
            out.append(p)
            p = p.parent
        out.reverse()
        return out
    if axis in ("fsib", "psib"):
        p = node.parent
        if p is None:
            return []
        sibs = [c for c in p.children if c.tag[0] != "#"]
        i = next(k for k, c in enumerate(sibs) if c is node)
        return sibs[i + 1 :] if axis == "fsib" else sibs[:i]
    if axis == "self":
        return [node]
    raise ValueError(f"unknown axis {axis!r}")


def _indexed(step) -> bool:
    """True when the tag (and class) index alone answers a descendant step's test."""
    return (
        isinstance(step.tag, str) and not step.tokens and not step.attrs
        and not step.contains and step.text is None
    )


def select(doc, context, path):
    """Nodes selected by a path from a context node, in document order, each once."""
    current = [context]
    for step in path:
        # Descendants found through the tag (and class) index already pass a test on those alone.
        test = not (step.axis == "desc" and _indexed(step))
        if len(current) == 1:
            # One context node: an axis lists distinct nodes in document order already.
            matched = _axis(doc, current[0], step.axis, step.tag, step.cls)
            if test:
                matched = [n for n in matched if _test(n, step)]
            if step.index is not None:
                matched = matched[step.index - 1 : step.index]
            current = list(matched)
        else:
            seen = {}
            for node in current:
                matched = _axis(doc, node, step.axis, step.tag, step.cls)
                if test:
                    matched = [n for n in matched if _test(n, step)]
                if step.index is not None:
                    matched = matched[step.index - 1 : step.index]
                for n in matched:
                    seen[n.idx] = n
            current = [seen[k] for k in sorted(seen)]
        if step.first:
            current = current[:1]
        if not current:
            return []
    return current


def _text_nodes(node):
    out = []
    todo = [node]
    while todo:
        n = todo.pop()
        for ch in reversed(n.children):
            if ch.tag == "#text":
                out.append(ch)
            elif ch.tag[0] != "#":
                todo.append(ch)
            # comments are skipped
        # children were pushed reversed; text nodes must keep document order
    out.sort(key=lambda t: t.idx)
    return out


def _read(nodes, how):
    """(key, value) pairs; keys identify nodes so that unions keep each once."""
    out = []
    if how == "own":
        for n in nodes:
            for ch in n.children:
                if ch.tag == "#text":
                    out.append((ch.idx, ch.data))
    elif how == "text":
        for n in nodes:
            for t in _text_nodes(n):
                out.append((t.idx, t.data))
    elif how == "string":
        for n in nodes:
            out.append((n.idx, "".join(t.data for t in _text_nodes(n))))
    elif how.startswith("attr:"):
        name = how[5:]
        for n in nodes:
            v = n.attrs.get(name)
            if v is not None:
                out.append((n.idx, v))
    elif how.startswith("attr0:"):
        name = how[6:]
        for n in nodes:
            out.append((n.idx, n.attrs.get(name, "")))
    else:
        raise ValueError(f"unknown reader {how!r}")
    return out


def read_text(doc, context, loc: Text):
    merged = {}
    for path in loc.paths:
        for k, v in _read(select(doc, context, path), loc.read):
            if loc.containing in v:
                merged[k] = v
    return [merged[k] for k in sorted(merged)]


def evaluate(doc, context, loc):
    """Value of a locator: a list of strings (Text) or a list of dicts (Records)."""
    if isinstance(loc, Text):
        return read_text(doc, context, loc)
    if isinstance(loc, Records):
        return [
            {name: evaluate(doc, node, sub) for name, sub in loc.fields}
            for node in select(doc, context, loc.path)
        ]
    raise TypeError(f"not a locator: {loc!r}")


# Short constructors used by the layout profiles.


def d(tag=None, **kw) -> Step:
    return Step("desc", tag, **kw)


def c(tag=None, **kw) -> Step:
    return Step("child", tag, **kw)


def up(tag=None, **kw) -> Step:
    return Step("parent", tag, **kw)


def anc(tag=None, **kw) -> Step:
    return Step("ancestor", tag, **kw)


def fsib(tag=None, **kw) -> Step:
    return Step("fsib", tag, **kw)


def psib(tag=None, **kw) -> Step:
    return Step("psib", tag, **kw)


def me(tag=None, **kw) -> Step:
    return Step("self", tag, **kw)


def text(*steps, read="own", containing="") -> Text:
    return Text((tuple(steps),), read, containing)


def union(*paths, read="own") -> Text:
    return Text(tuple(tuple(p) for p in paths), read)


def records(path, **fields) -> Records:
    return Records(tuple(path), tuple(fields.items()))
