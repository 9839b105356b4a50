"""Crawl gaps and runner histories against plain Python over the stored tables."""

from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from paceline.jobs import catalog as jobs
from paceline.plans import catalog
from paceline.sources.tables import read_table


def _state(body):
    try:
        root = minidom.parseString((body or "").strip().encode()).documentElement
    except ExpatError:
        return "missing"
    if root.tagName != "results":
        return "missing"
    return "ok" if any(c.nodeName == "result" for c in root.childNodes) else "empty"


def _gaps(pages, events):
    newest, out = {}, set()
    for p in pages:
        key = p["race_id"], p["event_id"], p["page_no"]
        if key not in newest or (p["fetched_at"], p["page_id"]) > (newest[key]["fetched_at"], newest[key]["page_id"]):
            newest[key] = p
    of = {e: {} for e in events} | {(p["race_id"], p["event_id"]): {} for p in pages}
    for (race, event, number), p in newest.items():
        if number is not None and number >= 1:
            of[race, event][number] = _state(p["body"])
    for event, states in of.items():
        held = [n for n, s in states.items() if s != "missing"]
        end = min([n for n in held if states[n] == "empty"], default=max(held, default=0) + 1)
        first = None
        for n in range(1, end + 2):
            lacks = n <= end and n not in held
            if lacks and first is None:
                first = n
            if not lacks and first is not None:
                out.add((*event, first, n - 1, sum(k in states for k in range(first, n))))
                first = None
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_crawl_gaps_match_plain_python(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    pages = read_table(spark, root, "result_pages")
    events = jobs.race_events(spark, root)
    want = _gaps(pages.collect(), {(r["race_id"], r["event_id"]) for r in events.collect()})
    for bucket in (2, 1024):
        got = [tuple(r) for r in catalog.result_crawl_gaps(pages, events, bucket).collect()]
        assert len(got) == len(set(got)) and set(got) == want and want


# Runners and results built below are made up for the tests.


def _results(spark, rows):
    names = ["race_id", "event_id", "first_name", "last_name", "gender", "state", "age", "chip_time"]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))


def test_history_of_hand_made_runners(spark):
    marathon = spark.createDataFrame(
        [(2016, "1", "Zoë", "Strauß", "F", "MA", 36), (2016, "1", "Zoë", "Strauß", "F", "MA", 36), (2016, "2", "Bo", "Li", "M", "", 30), (2017, "3", "Al", "Ek", "M", "NY", 40)],
        "year int, bib string, fname string, lname string, gender string, state string, age smallint",
    )
    races = spark.createDataFrame([("r1", 1, 1, "5/1/2018"), ("r1", 2, 1, "5/1/1990"), ("r2", 1, 2, "soon")], "race_id string, page_no int, pos int, last_date string")
    events = spark.createDataFrame(
        [("r1", "a", 1, 1, 1, "26.2 Miles"), ("r1", "b", 1, 1, 2, "5K")], "race_id string, event_id string, page_no int, race_pos int, event_pos int, distance string"
    )
    results = _results(spark, [
        ("r1", "a", " ZOË", "STRAUSS ", "F", "MA", "39", "4:00:00"),  # born 1979, a year off
        ("r1", "a", "zoë", "strauss", "F", "MA", "37", "3:59:00"),  # born 1981
        ("r1", "b", "Zoë", "Strauß", "F", "MA", "38", "20:00"),  # another distance
        ("r1", "c", "Zoë", "Strauß", "F", "MA", "35", "3:00:00"),  # born 1983
        ("r2", "a", "Zoë", "Strauß", "F", "MA", "38", "3:00:00"),  # no readable date
        ("r1", "a", "Bo", "Li", "M", "", "32", "3:00:00"),  # no state
    ])
    got = {(r["year"], r["bib"]): (r["races"], r["best_seconds"]) for r in catalog.runner_race_history(marathon, results, races, events).collect()}
    assert got == {(2016, "1"): (2, 14340.0), (2016, "2"): (0, None), (2017, "3"): (0, None)}


def test_history_matches_all_pairs_of_stored_tables(spark, sf001):
    got = {(r["year"], r["bib"]): (r["races"], r["best_seconds"]) for r in jobs.runner_race_history(spark, sf001).collect()}
    fold = lambda first, last, gender, state: (first.strip().casefold(), last.strip().casefold(), gender, state) if all([first, last, gender, state]) else None
    dated, far = {}, {}
    for r in sorted(jobs.race_catalog_ingest(spark, sf001).collect(), key=lambda r: (r["page_no"], r["pos"])):
        dated.setdefault(r["race_id"], r["last_date"])
    for e in sorted(jobs.race_events(spark, sf001).collect(), key=lambda e: (e["page_no"], e["race_pos"], e["event_pos"])):
        far.setdefault((e["race_id"], e["event_id"]), e["distance"])
    runs = defaultdict(list)
    for r in jobs.event_results_ingest(spark, sf001).collect():
        year = dated.get(r["race_id"], "").rpartition("/")[2]
        if year.isdigit() and r["age"].isdigit():
            parts = [float(p) for p in r["chip_time"].split(":")] if r["chip_time"].count(":") in (1, 2) else None
            seconds = sum(p * 60**k for k, p in enumerate(reversed(parts))) if parts and far.get((r["race_id"], r["event_id"])) == "26.2 Miles" else None
            runs[fold(r["first_name"], r["last_name"], r["gender"], r["state"])].append((int(year) - int(r["age"]), r["race_id"], r["event_id"], seconds))
    want = {}
    for m in read_table(spark, sf001, "marathon_results").collect():
        who = fold(m["fname"] or "", m["lname"] or "", m["gender"], m["state"])
        own = [r for r in runs.get(who, []) if who and m["age"] is not None and abs(m["year"] - m["age"] - r[0]) <= 1]
        want[m["year"], m["bib"]] = len({r[1:3] for r in own}), min((r[3] for r in own if r[3] is not None), default=None)
    assert got == want
