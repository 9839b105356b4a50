"""Versions of crawled results, stalled events, difficult years and pacing styles."""

import collections
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.plans import catalog, races
from paceline.plans.pacing_styles import pacing_styles
from paceline.plans.result_history import merge_result_history, read_result_history
from paceline.plans.year_effects import solve_year_effects, year_adjusted_times
from paceline.sources.schemas import MARATHON_RESULTS, RACE_PAGES, RESULT_PAGES
from paceline.sources.tables import read_table
from paceline.streaming import stalled_events

START = dt.datetime(2024, 1, 1)


def counted(df):
    return collections.Counter(map(tuple, df.collect()))


def page(page_id, hours, *names, event="1", page_no=1, body=None):
    """A made-up fetch of a result page that lists runners with these first names."""
    results = "".join(f"<result><field><name>first_name</name><value>{n}</value></field></result>" for n in names)
    return page_id, "7", event, page_no, START + dt.timedelta(hours=hours), body or f"<results>{results}</results>"


def test_history_keeps_each_version(spark, scratch):
    pages = [
        page(1, 0, "Ada", "Bo"), page(2, 1, "Ada", "Bob"), page(3, 2, "Ada", "Bo"), page(4, 3, body="<error/>"), page(5, 4, "Ada"),
        page(6, 4, "Eve"), page(7, 5, "Eve"), page(8, 1, "Kim", page_no=2),
    ]
    want = {
        (1, 1, "Ada", 0, 3), (1, 2, "Bo", 0, 1), (1, 2, "Bob", 1, 2), (1, 2, "Bo", 2, 3), (1, 1, "Eve", 4, None), (2, 1, "Kim", 1, None),
    }
    hours = lambda t: None if t is None else (t - START).total_seconds() / 3600
    for order in range(3):
        random.Random(order).shuffle(pages)
        table = f"{scratch}/history{order}"
        assert read_result_history(spark, table).isEmpty()
        for some in (pages[:3], pages[3:6], pages[5:], pages[:4]):  # some of them twice
            merge_result_history(spark.createDataFrame(some, RESULT_PAGES), table)
        rows = read_result_history(spark, table).collect()
        assert sorted((r["page_no"], r["pos"], r["first_name"], hours(r["valid_from"]), hours(r["valid_to"])) for r in rows if r["valid_to"]) == sorted(w for w in want if w[4])
        assert {(r["page_no"], r["pos"], r["first_name"], hours(r["valid_from"]), hours(r["valid_to"])) for r in rows} == want and len(rows) == len(want)


def test_history_gives_the_ingest_of_any_time(spark, odd, scratch):
    pages = read_table(spark, odd, "result_pages")
    for part in (2, 0, 1):
        merge_result_history(pages.where(F.pmod("page_id", F.lit(3)) == part), f"{scratch}/history")
    history = read_result_history(spark, f"{scratch}/history").cache()
    times = sorted(r[0] for r in pages.select("fetched_at").distinct().collect())
    for at in (times[len(times) // 3], times[-1]):
        now = F.lit(str(at)).cast("timestamp_ntz")
        standing = history.where((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
        assert counted(standing.drop("valid_from", "valid_to")) == counted(catalog.results_table(pages.where(F.col("fetched_at") <= now)))


def test_stalled_events_are_reported_once_and_withdrawn(spark, scratch):
    src, out = f"{scratch}/pages", f"{scratch}/out"
    arriving = [
        [page(1, 0, "Ada", event="a"), page(2, 0, "Ada", event="b"), page(3, 24, "Ada", event="c")],  # 24 hours aren't too long
        [page(4, 25, "Ada", event="d"), page(5, 1, event="b", page_no=2)],  # b ends with an empty page; a is silent
        [page(6, 26, "Ada", event="d", page_no=2), page(7, -9, "Ada", event="a", page_no=3)],  # a late page changes nothing
        [page(8, 27, "Ada", event="a", page_no=2)],
        [page(9, 60, "Ada", event="d")],
    ]
    stalled = []
    for pages in arriving:
        spark.createDataFrame(pages, RESULT_PAGES).coalesce(1).write.mode("append").parquet(src)
        stalled_events.start(spark, src, out)
        stalled.append({(r["event_id"], r["pages"]) for r in stalled_events.current_stalled_events(spark, out).collect()})
    assert stalled == [set(), {("a", 1)}, {("a", 2)}, set(), {("a", 3), ("c", 1)}]
    reports = stalled_events.reports(spark, out).orderBy("batch_id", "event_id").collect()
    assert [(r["batch_id"], r["event_id"], r["report"]) for r in reports] == [(1, "a", "stalled"), (3, "a", "withdrawn"), (4, "a", "stalled"), (4, "c", "stalled")]


def test_stalled_events_match_plain_python(spark, odd, scratch):
    pages = read_table(spark, odd, "result_pages")
    for part in range(2):
        pages.where(F.pmod("page_id", F.lit(2)) == part).write.mode("append").parquet(f"{scratch}/pages")
        stalled_events.start(spark, f"{scratch}/pages", f"{scratch}/out")
    status = catalog.catalog_page_status(spark.createDataFrame([], RACE_PAGES), pages).select("page_id", "status")
    events = collections.defaultdict(list)
    for r in pages.drop("body").join(status, "page_id").collect():
        events[r["race_id"], r["event_id"]].append(r)
    clock = max(r["fetched_at"] for rows in events.values() for r in rows)
    want = {
        (*event, last, len({r["page_no"] for r in rows})) for event, rows in events.items()
        if clock - (last := max(r["fetched_at"] for r in rows)) > dt.timedelta(hours=24) and all(r["status"] != "empty" for r in rows)
    }
    assert want and {tuple(r) for r in stalled_events.current_stalled_events(spark, f"{scratch}/out").collect()} == want


def runs(spark, times):
    """Made-up results: (person, year) to seconds."""
    rows = []
    for (person, year), seconds in times.items():
        known = dict(bib=f"{person}", fname=f"P{person}", lname="X", country="USA", age=year - 1980, year=year, time_total=seconds and f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}")
        rows.append(tuple(known.get(f.name) for f in MARATHON_RESULTS.fields))
    return spark.createDataFrame(rows + rows[:3], MARATHON_RESULTS)


def test_year_effects_are_the_least_squares_fit(spark):
    rng = random.Random(4)
    groups = [(2015, 2016, 2017), (2018, 2019), (2021,)]  # nobody ran in years of two groups
    hard = {year: rng.uniform(0.9, 1.1) for years in groups for year in years}
    times = {(p, year): int(hard[year] * rng.uniform(9000, 20000)) for p in range(60) for year in groups[p % 3] if rng.random() < 0.7}
    got = {(int(r["bib"]), r["year"]): r for r in year_adjusted_times(runs(spark, times | {(99, 2015): None, (98, 2016): 0})).collect()}
    assert got.keys() == times.keys()
    people, years = sorted({p for p, _ in times}), sorted(hard)
    a, y = np.zeros((len(times) + 3, len(people) + len(years))), np.zeros(len(times) + 3)
    for k, ((person, year), seconds) in enumerate(times.items()):
        a[k, people.index(person)] = a[k, len(people) + years.index(year)] = 1
        y[k] = np.log(seconds)
    for k, group in enumerate(groups):
        a[len(times) + k, [len(people) + years.index(year) for year in group]] = 1
    fit = np.exp(np.linalg.lstsq(a, y, rcond=None)[0])
    for (person, year), r in got.items():
        assert r["seconds"] == times[person, year]
        assert r["year_factor"] == pytest.approx(fit[len(people) + years.index(year)], rel=1e-9)
        assert r["expected_seconds"] == pytest.approx(fit[people.index(person)], rel=1e-9)


def test_year_effects_without_pairs():
    assert solve_year_effects([]) == {}


def test_pacing_styles_divide_stored_results_well(spark, sf001):
    r = read_table(spark, sf001, "marathon_results")
    rows = pacing_styles(r).collect()
    assert len(rows) == r.select("year", "bib").distinct().count()
    paces = collections.defaultdict(dict)
    for p in races.segment_paces(r).where("check_point != 2.1").collect():
        paces[p["year"], p["bib"]][float(p["check_point"])] = p["pace"]
    assert all((row["profile"] is None) == any(x is None or x <= 0 for x in paces[row["year"], row["bib"]].values()) == (row["style"] is None) for row in rows)
    x, style = np.array([row["profile"] for row in rows if row["style"]]), np.array([row["style"] for row in rows if row["style"]])
    means = np.array([x[style == k].mean(axis=0) for k in range(1, 5)])
    assert (np.diff(means[:, -1]) >= 0).all()
    away = np.sqrt(np.square(x[:, None] - means).sum(axis=2))
    own = away[np.arange(len(x)), style - 1]
    assert (own <= 1.01 * away.min(axis=1)).all()
    rng, least = np.random.default_rng(0), np.inf
    for _ in range(20):
        centres = x[rng.choice(len(x), 4, replace=False)]
        for _ in range(40):
            near = np.square(x[:, None] - centres).sum(axis=2).argmin(axis=1)
            centres = np.array([x[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(4)])
        least = min(least, np.square(x - centres[near]).sum())
    assert np.square(own).sum() <= 1.05 * least


def test_pacing_styles_of_few_results(spark):
    even = {"5k": 5, "10k": 10, "15k": 15, "20k": 20, "half": 21.1, "25k": 25, "30k": 30, "35k": 35, "40k": 40}
    clock = lambda s: f"{s // 3600}:{s // 60 % 60:02}:{s % 60:02}"
    rows = []
    for bib, last in enumerate([600, 600, 900, None]):  # made up: all run evenly up to 40 km
        known = dict(bib=str(bib), year=2019, time_total=last and clock(12000 + last)) | {f"time_{c}": clock(int(300 * km)) for c, km in even.items()}
        rows.append(tuple(known.get(f.name) for f in MARATHON_RESULTS.fields))
    styles = {r["bib"]: r["style"] for r in pacing_styles(spark.createDataFrame(rows, MARATHON_RESULTS)).collect()}
    assert styles == {"0": 1, "1": 1, "2": 2, "3": None}
    assert pacing_styles(spark.createDataFrame(rows[3:], MARATHON_RESULTS)).first()["style"] is None
