"""Rules that the stored tables happen not to exercise, on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from paceline import session
from paceline.jobs import loads
from paceline.plans import catalog, marathon_ingest, races
from paceline.sources.schemas import MARATHON_RESULTS
from paceline.streaming import result_pages


def _runner(**values):
    return tuple(values.get(f.name) for f in MARATHON_RESULTS.fields)


def test_names_link_across_years_whatever_their_case(spark):
    people = [("1", "Strau\u00df", 2015, 40), ("2", "STRAUSS", 2016, 41), ("3", "I\u015f\u0131k", 2015, 30), ("4", "Isik", 2016, 31)]
    rows = [_runner(bib=b, lname=n, fname="Ada", country="AUT", year=y, age=a) for b, n, y, a in people]
    links = {r["bib"]: r["person"] for r in races.runner_identity_links(spark.createDataFrame(rows, MARATHON_RESULTS)).collect()}
    assert links["1"] == links["2"] == "2015/1"
    assert links["3"] != links["4"]


@pytest.mark.parametrize("hidden", ["<!-- {} -->", "<!-- {}", "<script>var t = '{}';</script>", "<style>{}</style >"])
def test_a_table_that_is_not_shown_does_not_count(spark, hidden):
    table = '<table class="tablegrid_table"><tr class="tr_header"></tr></table>'
    at = dt.datetime(2020, 1, 1)
    pages = [(1, 2015, 1, at, f"<html>{table}</html>"), (2, 2015, 2, at, f"<html>{hidden.format(table)}</html>")]
    df = spark.createDataFrame(pages, "page_id long, year int, page_no int, fetched_at timestamp_ntz, body string")
    assert {r["page_id"]: r["status"] for r in marathon_ingest.page_status(df).collect()} == {1: "last", 2: "missing"}
    assert [(r["page_id"], r["reason"]) for r in marathon_ingest.quarantined_pages(df).collect()] == [(2, "missing")]


def test_hours_do_not_depend_on_the_session_zone(spark, scratch):
    at = dt.datetime(2020, 3, 8, 15, 59, 59, 999999)
    row = (1, "9", "8", 1, at, "<results><result/></results>")
    spark.createDataFrame([row], "page_id long, race_id string, event_id string, page_no int, fetched_at timestamp_ntz, body string").write.parquet(f"{scratch}/pages")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            out = f"{scratch}/{name}"
            result_pages.start_status_by_hour(spark, f"{scratch}/pages", out)
            assert [tuple(r) for r in result_pages.current_status_by_hour(spark, out).collect()] == [(dt.datetime(2020, 3, 8, 15), "ok", 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_session_without_shared_folder_is_refused(monkeypatch):
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        def getConf(self):
            return Conf()

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())


def test_a_rewritten_file_changes_the_fingerprint(spark: SparkSession, scratch):
    spark.range(5).coalesce(1).write.parquet(f"{scratch}/t")
    before = session.path_fingerprint(spark, f"{scratch}/t")
    part = next(f for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet"))
    assert session.path_fingerprint(spark, f"{scratch}/t") == before
    os.utime(f"{scratch}/t/{part}", (1, 1))
    assert session.path_fingerprint(spark, f"{scratch}/t") != before


def test_loading_results_again_leaves_one_copy(spark, data_dir):
    folder = f"{session.checkpoint_root(spark)}/paceline/tables".removeprefix("file:")
    first = loads.marathon_results_load(spark, f"{data_dir}/sf0.001").count()
    copies = len(os.listdir(folder))
    assert loads.marathon_results_load(spark, f"{data_dir}/sf0.001").count() == first
    assert len(os.listdir(folder)) == copies


def test_standings_share_places_and_count_a_result_once(spark):
    rows = [
        ("r", "e", 1, 1, "a", "F", "20:00"), ("r", "e", 1, 2, "b", "M", "20:00"), ("r", "e", 1, 3, "c", "M", "19:59.5"),
        ("r", "e", 2, 1, "a", "F", "18:00"), ("r", "e", 2, 2, "", "", "21:00"), ("r", "e", 2, 3, "", "F", "1:00:00"), ("r", "e", 2, 4, "d", "F", "-"),
    ]
    df = spark.createDataFrame(rows, "race_id string, event_id string, page_no int, pos int, result_id string, gender string, chip_time string")
    got = {(r["page_no"], r["pos"]): (r["place"], r["gender_place"], r["behind"]) for r in catalog.event_standings(df).collect()}
    assert got == {(1, 3): (1, 1, 0.0), (1, 1): (2, 1, 0.5), (1, 2): (2, 2, 0.5), (2, 2): (4, None, 60.5), (2, 3): (5, 2, 2400.5)}


def test_segment_paces_of_a_country(spark):
    rows = [_runner(bib="1", country="AUT", year=2015, time_5k="0:20:00", time_10k="0:45:00"), _runner(bib="2", country="AUT", year=2015, time_5k="0:30:00"), _runner(bib="3", country="FRA", year=2015)]
    got = {r["check_point"]: (r["runners"], r["pace"]) for r in races.country_segment_paces(spark.createDataFrame(rows, MARATHON_RESULTS), more_than=1).collect()}
    assert len(got) == 10 and got[0.5] == (2, 300.0) and got[1.0] == (1, 300.0) and got[4.2] == (0, None)
