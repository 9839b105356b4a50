"""Race-catalogue and event-result XML pages, parsed on the executors.

Each page is parsed exactly once, where the plan places it (see
``map_pages``).

``parse_race_page`` and ``parse_result_page`` are small per-page helpers
over the standard library's expat-based ElementTree: they check that a page
is well-formed with the expected root and return the raw text of the
elements the catalogue keeps, as nested arrays. Cleaning, field lookup,
explosion into rows and every later step run as native Spark expressions.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paceline.sources.parsed_pages import map_pages
from paceline.sources.schemas import EVENT_FIELDS, RACE_ADDRESS_FIELDS, RACE_FIELDS

S = T.StringType()


def _text(el) -> str | None:
    return None if el is None else "".join(el.itertext())


def _parse(body: str | None, root_tag: str):
    """(status, root): 'missing' when not well-formed or the root is not ``root_tag``."""
    if body is None:
        return "missing", None
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, ValueError):
        return "missing", None
    if root.tag != root_tag:
        return "missing", None
    return "ok", root


def page_status(body: str | None, root_tag: str, item_tag: str) -> str:
    status, root = _parse(body, root_tag)
    if root is None:
        return status
    return "ok" if root.find(item_tag) is not None else "empty"


def parse_race_page(body: str | None) -> dict:
    """Status and, per ``race`` child of ``races``: whether it has a race_id child,
    the raw text of its own fields, its address fields (own child first, else
    the first ``address`` child) and its ``events/event`` children."""
    status, root = _parse(body, "races")
    if root is None:
        return {"status": status, "races": None}
    races = []
    for race in root.findall("race"):
        address = race.find("address")
        addr = []
        for name in RACE_ADDRESS_FIELDS:
            own = race.find(name)
            if own is None and address is not None:
                own = address.find(name)
            addr.append(_text(own))
        events = [
            {"has_id": ev.find("event_id") is not None, "fields": [_text(ev.find(n)) for n in EVENT_FIELDS]}
            for ev in race.findall("events/event")
        ]
        races.append(
            {
                "has_id": race.find("race_id") is not None,
                "fields": [_text(race.find(n)) for n in RACE_FIELDS] + addr,
                "events": events,
            }
        )
    status = "ok" if races else "empty"
    return {"status": status, "races": races}


def parse_result_page(body: str | None) -> dict:
    """Status and, per ``result`` child of ``results``, its fields as a name -> value
    mapping: only fields with both a ``name`` and a ``value`` child count, the
    name is stripped, and a repeated name keeps its last value."""
    status, root = _parse(body, "results")
    if root is None:
        return {"status": status, "results": None}
    results = []
    for res in root.findall("result"):
        fields = {}
        for field in res.findall("field"):
            n, v = field.find("name"), field.find("value")
            if n is not None and v is not None:
                fields[_text(n).strip()] = _text(v)
        results.append(fields)
    return {"status": "ok" if results else "empty", "results": results}


EVENT_TYPE = T.StructType([T.StructField("has_id", T.BooleanType()), T.StructField("fields", T.ArrayType(S))])
RACE_TYPE = T.StructType(
    [
        T.StructField("has_id", T.BooleanType()),
        T.StructField("fields", T.ArrayType(S)),
        T.StructField("events", T.ArrayType(EVENT_TYPE)),
    ]
)
RACE_PAGE_TYPE = T.StructType([T.StructField("status", S), T.StructField("races", T.ArrayType(RACE_TYPE))])
RESULT_PAGE_TYPE = T.StructType(
    [T.StructField("status", S), T.StructField("results", T.ArrayType(T.MapType(S, S)))]
)


def parse_race_pages(pages: DataFrame) -> DataFrame:
    """Race pages with ``body`` replaced by ``status`` and ``races`` (see ``parse_race_page``)."""
    return map_pages(pages, list(RACE_PAGE_TYPE.fields), parse_race_page)


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Result pages with ``body`` replaced by ``status`` and ``results`` (see ``parse_result_page``)."""
    return map_pages(pages, list(RESULT_PAGE_TYPE.fields), parse_result_page)


def page_statuses(pages: DataFrame, root_tag: str, item_tag: str) -> DataFrame:
    """Pages with ``body`` replaced by ``status``: 'missing', 'empty' or 'ok'."""
    return map_pages(
        pages, [T.StructField("status", S)], lambda b: {"status": page_status(b, root_tag, item_tag)}
    )


# Ship this module's code with the UDFs so that executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
