import datetime
import html

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from paceline.plans import catalog, marathon_ingest
from paceline.sources.html_pages import table_rows
from paceline.sources.parsed_pages import map_pages
from paceline.sources.schemas import MARATHON_PAGES, RACE_PAGES, RESULT_FIELDS, RESULT_PAGES
from paceline.sources.tables import read_table
from paceline.sources.xml_pages import page_status, parse_result_page
from tests.html_dom import dom_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_table_rows_agree_with_a_dom_walk(data_dir, which):
    bodies = pq.read_table(f"{data_dir}/{which}/marathon_pages.parquet", columns=["body"]).column(0).to_pylist()
    for b in bodies:
        assert table_rows(b) == dom_rows(b)


def test_table_rows_edge_cases():
    body = (
        "<html><table class='x tablegrid_table'><tr><th>h</th></tr>"
        "<tr><td>&nbsp;a&amp;b </td><td></td><td><table><tr><td>in</td></tr></table></td></tr>"
        "<!-- <tr><td>hidden</td></tr> --></table></html>"
    )
    assert table_rows(body) == [[], ["a&b", "", "in", "in"], ["in"]]
    assert table_rows("<html><table class='other'><tr><td>x</td></tr></table></html>") is None


# Pages, runners, races and results below are made up for the tests; some are
# deliberately cut off or malformed.


def _page(rows, nxt=True, tail="</html>\n"):
    parts = ["<html><body><table class=\"tablegrid_table\"><tr class=\"tr_header\"><th>Bib</th></tr>"]
    for cells in rows:
        parts.append("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in cells) + "</tr>")
    parts.append("</table>")
    if nxt:
        parts.append("<input value='Next 25 Records'>")
    parts.append("</body>" + tail)
    return "".join(parts)


def _runner(i):
    ident = [str(100 + i), f"Last{i}, First{i}", str(30 + i), "F", "Town", "MA", "USA", "USA", ""]
    splits = ["0:20:00", "0:40:00", "1:00:00", "1:20:00", "1:24:00", "1:40:00", "2:00:00", "2:20:00", "2:40:00"]
    rest = ["0:06:00", "-", "2:50:00", str(i), str(i), str(i)]
    return [ident, ["wrapper"] + splits + rest, splits, rest]


def _pages_df(spark, pages):
    rows = [(pid, y, pno, datetime.datetime(2020, 1, 1, 0, 0, s), body) for pid, y, pno, s, body in pages]
    return spark.createDataFrame(rows, MARATHON_PAGES)


def test_blank_rows_stitching_and_fetch_choice(spark):
    r1, r2 = _runner(1), _runner(2)
    # page 0: a spacer of 3 empty cells (dropped) and a stray row of 4 empty cells (kept, it shifts stitching)
    p0 = _page(r1[:2] + [["", "", ""]] + r1[2:] + [["", "", "", ""]] + r2)
    # page 1 fetched twice: the later fetch wins even if stored first; 5 rows -> 1 record
    p1_new = _page(_runner(3) + [["only"]])
    p1_old = _page(_runner(4) + _runner(5))
    truncated = _page(_runner(6))[:-20]  # made up: a page cut off before </html>
    pages = _pages_df(
        spark,
        [(1, 2019, 0, 1, p0), (2, 2019, 1, 9, p1_new), (3, 2019, 1, 5, p1_old), (4, 2019, 2, 1, truncated)],
    )
    raw = marathon_ingest.raw_record_table(pages).orderBy("page_no", "record_no").collect()
    assert [(r["page_no"], r["record_no"]) for r in raw] == [(0, 1), (0, 2), (1, 1)]
    assert raw[0]["Bib"] == "101" and raw[0]["Official_Time"] == "2:50:00" and raw[0]["Division"] == "1"
    # shifted by the stray row: 4 empty cells + the next identity row without its bib
    assert raw[1]["Bib"] == "" and raw[1]["Citizen"] == "Town" and raw[1]["5K"] == "USA" and raw[1]["Pace"] is None
    assert raw[2]["Bib"] == "103"
    typed = marathon_ingest.pages_to_results(pages).orderBy("rowid").collect()
    assert typed[0]["rowid"] == 1 and typed[0]["lname"] == "Last1" and typed[0]["fname"] == "First1"
    assert typed[0]["age"] == 31 and typed[0]["place_overall"] == 1 and typed[0]["time_total"] == "2:50:00"
    reasons = {r["page_id"]: r["reason"] for r in marathon_ingest.quarantined_pages(pages).collect()}
    assert reasons == {3: "superseded", 4: "truncated"}


def test_page_status_order(spark):
    pages = _pages_df(
        spark,
        [
            (1, 2019, 0, 1, "<html>error</html>"),
            (2, 2019, 1, 1, "<html><table class='tablegrid_table'></table>No results found.</html>"),
            (3, 2019, 2, 1, _page(_runner(1), nxt=False)),
            (4, 2019, 3, 1, _page(_runner(1))),
        ],
    )
    got = {r["page_id"]: r["status"] for r in marathon_ingest.page_status(pages).collect()}
    assert got == {1: "missing", 2: "empty", 3: "last", 4: "ok"}


def test_html_round_trip_of_stored_results(spark, sf001):
    """Render stored result rows as pages, ingest them, and get the rows back."""
    r = read_table(spark, sf001, "marathon_results").where("year = 2018 and fname is not null").dropDuplicates(["bib"]).limit(60)
    rows = [x.asDict() for x in r.orderBy("bib").collect()]
    pages = []
    for p in range(0, len(rows), 25):
        body = []
        for i, x in enumerate(rows[p:p + 25]):
            splits = [x[c] or "" for c in ["time_5k", "time_10k", "time_15k", "time_20k", "time_half",
                                            "time_25k", "time_30k", "time_35k", "time_40k"]]
            rest = [x["time_pace"] or "", "-", x["time_total"] or "",
                    *(str(x[c]) if x[c] is not None else "" for c in ["place_overall", "place_gender", "place_division"])]
            ident = [x["bib"], f"{x['lname']}, {x['fname']}", str(x["age"]) if x["age"] is not None else "",
                     x["gender"] or "", x["city"] or "", x["state"] or "", x["country"] or "", "", ""]
            body += [ident, ["w"] + splits + rest, splits, rest]
        pages.append((p // 25, 2018, p // 25, 1, _page(body)))
    got = marathon_ingest.pages_to_results(_pages_df(spark, pages)).orderBy("rowid").collect()
    assert len(got) == len(rows)
    for g, x in zip(got, rows):
        for c in ["bib", "lname", "age", "time_5k", "time_total", "time_pace", "place_gender", "year"]:
            want = x[c] if x[c] is not None else ("" if c not in ("age", "place_gender") else None)
            assert g[c] == want, (c, g[c], x[c])
        assert g["fname"] == x["fname"].strip()


def _race_xml(races):
    return '<?xml version="1.0" encoding="UTF-8"?>\n<races>' + "".join(races) + "</races>"


def test_race_catalogue_fields_events_and_bad_pages(spark):
    race_a = (
        "<race><race_id> 7 </race_id><name>Fun, Run &amp; Walk\n</name><zipcode>02134</zipcode>"
        "<address><city>Boston</city><state>MA</state><zipcode>99999</zipcode></address>"
        "<events><event><event_id>70</event_id><name>5K</name><distance>5K</distance></event>"
        "<event><name>no id</name></event></events></race>"
    )
    race_b = "<race><race_id>8</race_id><name>Solo</name></race>"
    race_no_id = "<race><name>Nameless</name><events><event><event_id>90</event_id></event></events></race>"
    pages = spark.createDataFrame(
        [
            (1, 1, datetime.datetime(2020, 1, 1), _race_xml([race_a, race_no_id, race_b])),
            (2, 2, datetime.datetime(2020, 1, 1), _race_xml([race_b])[:-5]),
            (3, 3, datetime.datetime(2020, 1, 1), "<error>busy</error>"),
        ],
        RACE_PAGES,
    )
    races_rows = catalog.races_table(pages).orderBy("pos").collect()
    assert [(r["race_id"], r["pos"]) for r in races_rows] == [("7", 1), ("8", 3)]
    a = races_rows[0]
    assert a["name"] == "Fun  Run & Walk" and a["zipcode"] == "02134" and a["city"] == "Boston" and a["street"] == ""
    ev = catalog.events_table(pages).collect()
    assert [(e["race_id"], e["event_id"], e["race_pos"], e["event_pos"]) for e in ev] == [("7", "70", 1, 1)]
    status = {r["page_id"]: r["status"] for r in catalog.catalog_page_status(pages, spark.createDataFrame([], RESULT_PAGES)).collect()}
    assert status == {1: "ok", 2: "missing", 3: "missing"}


def _results_xml(results):
    out = []
    for fields in results:
        out.append("<result>" + "".join(fields) + "</result>")
    return '<?xml version="1.0"?><results>' + "".join(out) + "</results>"


def _f(name, value=None):
    v = "" if value is None else f"<value>{value}</value>"
    return f"<field><name>{name}</name>{v}</field>"


def test_result_fields_last_wins_and_half_formed_ignored(spark):
    body = _results_xml(
        [
            [_f("result_id", "1"), _f("bib", "10"), _f(" city ", " A, B "), _f("bib", "11"), _f("bib")],
            [_f("result_id", "2"), _f("division-3-placement", "4")],
        ]
    )
    assert page_status(body, "results", "result") == "ok"
    parsed = parse_result_page(body)
    assert parsed["results"][0]["bib"] == "11"
    pages = spark.createDataFrame(
        [
            (1, "r", "e", 1, datetime.datetime(2020, 1, 2), body),
            (2, "r", "e", 1, datetime.datetime(2020, 1, 1), _results_xml([[_f("result_id", "9")]])),
            (3, "r", "e", 2, datetime.datetime(2020, 1, 1), '<?xml version="1.0"?><results></results>'),
        ],
        RESULT_PAGES,
    )
    rows = catalog.results_table(pages).orderBy("pos").collect()
    assert [r["result_id"] for r in rows] == ["1", "2"]
    assert rows[0]["bib"] == "11" and rows[0]["city"] == "A  B" and rows[1]["bib"] == ""
    assert set(rows[0].asDict()) == {"race_id", "event_id", "page_no", "pos", *RESULT_FIELDS}
    per = catalog.results_per_event(catalog.parsed_result_pages(pages)).collect()[0]
    assert (per["pages"], per["results"], per["distinct_ids"]) == (2, 2, 2)


def test_only_a_few_parsed_pages_are_held_at_a_time(spark):
    """The most parsed pages alive at once, as each of them counts the others."""
    at_once = 32
    count = 20 * at_once
    pages = spark.createDataFrame([(k, str(k)) for k in range(count)], "page_id long, body string").coalesce(1)

    class Parsed(dict):
        alive = 0

        def __init__(self, body):
            super().__init__(copy=body)
            Parsed.alive += 1
            self["alive"] = Parsed.alive

        def __del__(self):
            Parsed.alive -= 1

    got = map_pages(pages, [StructField("copy", StringType()), StructField("alive", LongType())], Parsed).collect()
    assert [(r["page_id"], r["copy"]) for r in got] == [(k, str(k)) for k in range(count)]
    assert max(r["alive"] for r in got) <= 2 * at_once


def test_text_of_a_few_pages_is_held_at_a_time(spark):
    """The most memory that Python takes for pages, of which a task reads 60 MB."""
    size, count = 5_000, 12_000
    body = F.when(F.col("id") < count - 1, F.repeat(F.lit("x"), size)).otherwise("last")
    pages = spark.range(0, count, 1, 1).select(F.col("id").alias("page_id"), body.alias("body"))

    def parse(body):
        import tracemalloc

        if not tracemalloc.is_tracing():
            tracemalloc.start()
        held = tracemalloc.get_traced_memory()[1]
        if body == "last":
            tracemalloc.stop()
        return {"held": held}

    held = map_pages(pages, [StructField("held", LongType())], parse).agg(F.max("held")).first()[0]
    assert held < 400 * size


def test_result_caps_are_exact_per_event(spark):
    rows = []
    pid = 0
    for pno, n in [(1, 99), (2, 100), (3, 100)]:
        pid += 1
        res = [[_f("result_id", f"{pno}-{i}")] for i in range(n)]
        rows.append((pid, "r", "e", pno, datetime.datetime(2020, 1, 1), _results_xml(res)))
    rows.append((99, "r", "small", 1, datetime.datetime(2020, 1, 1), _results_xml([[_f("result_id", "x")]])))
    pages = spark.createDataFrame(rows, RESULT_PAGES)
    capped = catalog.cap_results_per_event(catalog.results_table(pages))
    counts = {r["event_id"]: r["count"] for r in capped.groupBy("event_id").count().collect()}
    assert counts == {"e": 200, "small": 1}
    last = capped.where("event_id = 'e'").agg(F.max(F.struct("page_no", "pos")).alias("m")).collect()[0]["m"]
    assert (last["page_no"], last["pos"]) == (3, 1)


def test_catalogue_jobs_run_on_the_odd_tables(spark, odd):
    races = catalog.races_table(read_table(spark, odd, "race_pages"))
    results = catalog.results_table(read_table(spark, odd, "result_pages"))
    assert races.count() > 0 and results.count() > 0
    assert catalog.cap_races(races, 3).count() == 3
    enriched = catalog.results_enriched(results, races, catalog.events_table(read_table(spark, odd, "race_pages")))
    assert enriched.count() == results.count()


def test_event_stats_caps_and_enrichment_match_brute_force(spark, sf001):
    import math

    from paceline.functions.times import chip_seconds

    pages = read_table(spark, sf001, "result_pages")
    race_pages = read_table(spark, sf001, "race_pages")
    results = catalog.results_table(pages)
    rows = results.select("race_id", "event_id", "page_no", "pos", "result_id", chip_seconds("chip_time").alias("s")).collect()
    by_event = {}
    for r in rows:
        by_event.setdefault((r["race_id"], r["event_id"]), []).append(r)
    # finish statistics: median at 1-based position ceil(n/2)
    stats = {(r["race_id"], r["event_id"]): r for r in catalog.event_finish_stats(results).collect()}
    for key, rs in by_event.items():
        times = sorted(r["s"] for r in rs if r["s"] is not None)
        if not times:
            assert key not in stats
            continue
        st = stats[key]
        assert (st["finishers"], st["fastest"], st["median"]) == (len(times), times[0], times[math.ceil(len(times) / 2) - 1])
    # caps: first 200 per event in (page_no, pos) order
    capped = {(r["race_id"], r["event_id"], r["page_no"], r["pos"]) for r in catalog.cap_results_per_event(results).collect()}
    want = set()
    for key, rs in by_event.items():
        for r in sorted(rs, key=lambda r: (r["page_no"], r["pos"]))[:200]:
            want.add((r["race_id"], r["event_id"], r["page_no"], r["pos"]))
    assert capped == want
    assert any(len(rs) > 200 for rs in by_event.values())
    # enrichment: first listing of each race and event
    races = catalog.races_table(race_pages).collect()
    first_race = {}
    for r in sorted(races, key=lambda r: (r["page_no"], r["pos"])):
        first_race.setdefault(r["race_id"], r)
    enriched = catalog.results_enriched(results, catalog.races_table(race_pages), catalog.events_table(race_pages)).collect()
    assert len(enriched) == len(rows)
    for e in enriched:
        fr = first_race.get(e["race_id"])
        assert e["race_name"] == (fr["name"] if fr else None) and e["state"] == (fr["state"] if fr else None)


def test_event_results_distinct_keeps_first_listing(spark, odd):
    results = catalog.results_table(read_table(spark, odd, "result_pages"))
    rows = results.where("result_id != ''").collect()
    first = {}
    copies = {}
    for r in sorted(rows, key=lambda r: (r["page_no"], r["pos"])):
        k = (r["race_id"], r["event_id"], r["result_id"])
        first.setdefault(k, r)
        copies[k] = copies.get(k, 0) + 1
    got = {(r["race_id"], r["event_id"], r["result_id"]): r for r in catalog.event_results_distinct(results).collect()}
    assert set(got) == set(first)
    for k, r in got.items():
        assert (r["page_no"], r["pos"], r["bib"], r["copies"]) == (first[k]["page_no"], first[k]["pos"], first[k]["bib"], copies[k])


def test_result_caps_cross_page_buckets(spark):
    """Small buckets force offsets to carry across bucket boundaries."""
    rows = []
    for pno in range(1, 12):
        for pos in range(1, 1 + (pno % 4) * 7):
            rows.append(("r", "e", pno, pos, f"{pno}-{pos}"))
    df = spark.createDataFrame(rows, "race_id string, event_id string, page_no int, pos int, result_id string")
    for n in (1, 7, 30, 60, 500):
        want = sorted(rows, key=lambda r: (r[2], r[3]))[:n]
        got = catalog.cap_results_per_event(df, n=n, bucket_pages=3).orderBy("page_no", "pos").collect()
        assert [tuple(r) for r in got] == want


def test_event_pace_distribution_matches_python(spark, odd):
    import math
    import re as _re

    results = catalog.results_table(read_table(spark, odd, "result_pages"))
    want = {}
    for r in results.select("race_id", "event_id", "pace").collect():
        m = _re.fullmatch(r"([0-9]+)(?::([0-5][0-9])){1,2}(\.[0-9]+)?", r["pace"] or "")
        secs = None
        if m:
            parts = r["pace"].split(":")
            last = float(parts[-1])
            secs = int(parts[0]) * 3600 + int(parts[1]) * 60 + last if len(parts) == 3 else int(parts[0]) * 60 + last
        k = (r["race_id"], r["event_id"], None if secs is None else math.floor(secs / 30))
        want[k] = want.get(k, 0) + 1
    got = {(r["race_id"], r["event_id"], r["pace_bucket"]): r["results"] for r in catalog.event_pace_distribution(results).collect()}
    assert got == want and len(got) > 1
