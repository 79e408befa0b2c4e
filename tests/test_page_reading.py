"""Plain markup is read directly, and gives the same tree as the standard parser. All markup is made up for the tests."""

import random

from pages import CARD_LISTING, CARD_PRODUCT, SITEMAP_PRODUCT, TABLE_PRODUCT
from vitrine.operators import htmltree

# Pieces of deliberately odd markup.
PIECES = """< > </ /> <!-- --> -- <p> </p> <script> </script> </SCRIPT> <style> </style> <title> </title> <textarea> </textarea> &amp; &lt
&copy=1 & " ' = <td> <tr> <table> </table> <li> <ul> <br> <br/> </br> text <![CDATA[x]]> <?pi?> <option> </B> <a-b> <x:y> <plaintext>
<a/href=u> <b/x>""".split() + [
    " ", "\xa0", "\x00", "<!doctype html>", '<a href="x&amp;y&lt;">', "<a href='q>r'>", "<a href=u/>", "<b x>", '<b x="1" X="2"/>', "</script >",
    '<iframe src="a"></iframe>', '<B CLASS="a b" id="c">', '<div a="1"b="2">', "<p\t>", "<noscript>", "</noscript>"]


def tree(doc):
    return [(e.tag, e.attrs, e.idx, e.pos, e.end, [(c.tag, c.idx, c.data) for c in e.children]) for e in [doc.root, *doc.elements]]


def read(text, by_standard_parser):
    builder = htmltree._Builder()
    try:
        (builder.feed if by_standard_parser else builder.read)(text)
        return tree(builder.finish())
    except (AssertionError, ValueError) as broken:
        return type(broken)


def test_odd_markup_gives_the_same_tree_as_the_standard_parser():
    rng = random.Random(7)
    for page in (CARD_LISTING, CARD_PRODUCT, SITEMAP_PRODUCT, TABLE_PRODUCT):
        assert read(page, False) == read(page, True)
    for _ in range(20_000):
        text = "".join(rng.choices(PIECES, k=rng.randint(1, 12)))
        assert read(text, False) == read(text, True), text


def test_plain_tags_do_not_go_through_the_standard_parser(monkeypatch):
    slow = []
    monkeypatch.setattr(htmltree._Builder, "handle_starttag", lambda self, tag, attrs: slow.append(tag))
    doc = htmltree.parse_html('<!DOCTYPE html><html><body class="a b"><a href="/x?a=1&amp;b=2">one &lt; two</a><br/></body></html>')
    assert slow == [] and [e.tag for e in doc.elements] == ["html", "body", "a", "br"]
    assert doc.elements[2].attrs == {"href": "/x?a=1&b=2"} and doc.elements[2].children[0].data == "one < two"
