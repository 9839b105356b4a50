"""Cell text of result tables in stored HTML pages.

The only per-row Python here is ``table_rows``: a small tokenizer that
lists, for each descendant ``tr`` of the first table carrying a CSS class,
the stripped text of each of its descendant ``td`` elements (nested tables
included, ``th`` excluded). It runs on the executors, one page at a time;
everything after it (blank-row removal, record stitching, typing) is native
Spark.
"""

from __future__ import annotations

import html
import re

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paceline.sources.parsed_pages import map_pages

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<![^>]*>"
    r"|<\?[^>]*>"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_RAW_TEXT = ("script", "style")


def _has_class(attrs: str, css_class: str) -> bool:
    for name, value in _ATTR.findall(attrs or ""):
        if name.lower() == "class" and value:
            if value[0] in "\"'":
                value = value[1:-1]
            return css_class in html.unescape(value).split()
    return False


def table_rows(body: str | None, css_class: str = "tablegrid_table") -> list | None:
    """Rows of the first ``table`` whose class list holds ``css_class``.

    Returns one list per descendant ``tr`` in document order, holding the
    whitespace-stripped text of each descendant ``td`` (entities decoded).
    A row with only ``th`` cells is an empty list. None when no such table.
    """
    if body is None:
        return None
    rows: list[list[int]] = []
    cells: list[list[str]] = []
    stack: list[tuple[str, int]] = []  # open table / tr / td inside the target table
    found = False
    last = 0
    skip_until = None
    for m in _TOKEN.finditer(body):
        if skip_until is not None:
            if m.group(1) == "/" and (m.group(2) or "").lower() == skip_until:
                skip_until = None
                last = m.end()
            continue
        if found:
            text = body[last:m.start()]
            if text:
                text = html.unescape(text)
                for kind, idx in stack:
                    if kind == "td":
                        cells[idx].append(text)
        last = m.end()
        tag = m.group(2)
        if tag is None:
            continue
        tag = tag.lower()
        closing = m.group(1) == "/"
        attrs = m.group(3) or ""
        if not closing and tag in _RAW_TEXT and not attrs.rstrip().endswith("/"):
            skip_until = tag
            continue
        if not found:
            if not closing and tag == "table" and _has_class(attrs, css_class):
                found = True
                stack.append(("table", -1))
            continue
        if closing:
            if tag in ("table", "tr", "td"):
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
                if not stack:
                    break
            continue
        self_closing = attrs.rstrip().endswith("/")
        if tag == "table":
            if not self_closing:
                stack.append(("table", -1))
        elif tag == "tr":
            rows.append([])
            if not self_closing:
                stack.append(("tr", len(rows) - 1))
        elif tag == "td":
            cells.append([])
            idx = len(cells) - 1
            for kind, r in stack:
                if kind == "tr":
                    rows[r].append(idx)
            if not self_closing:
                stack.append(("td", idx))
    if not found:
        return None
    return [["".join(cells[i]).strip() for i in row] for row in rows]


ROWS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))


def html_table_rows(pages: DataFrame, css_class: str = "tablegrid_table") -> DataFrame:
    """``pages`` with ``body`` replaced by ``rows``: the cell texts of each table row.

    Each page is tokenized once, where the plan places it (see ``map_pages``).
    """
    return map_pages(pages, [T.StructField("rows", ROWS_TYPE)], lambda body: {"rows": table_rows(body, css_class)})


# Ship this module's code with the UDFs so that executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
