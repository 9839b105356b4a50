"""A plain DOM built with html.parser, used to check the fast table tokenizer.

Element tree semantics follow a forgiving parser: an end tag closes the
most recent open element of its name (and anything opened after it), end
tags with no open element are ignored, void elements never hold children.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def descendants(self, tag):
        for c in self.children:
            if not isinstance(c, str):
                if c.tag == tag:
                    yield c
                yield from c.descendants(tag)


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        n = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(n)
        if tag not in VOID:
            self.stack.append(n)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, attrs, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def dom_rows(body, css_class="tablegrid_table"):
    b = Builder()
    b.feed(body)
    b.close()
    for t in b.root.descendants("table"):
        if css_class in (t.attrs.get("class") or "").split():
            return [[td.text().strip() for td in tr.descendants("td")] for tr in t.descendants("tr")]
    return None
