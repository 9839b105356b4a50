"""Physical plan shape: single scans, pruning, no Python outside page parsing."""

import pytest

import paceline.jobs.races as race_jobs
import paceline.jobs.survey as survey_jobs
from paceline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ONE_SCAN = [
    (race_jobs, "top_runner_paces"), (race_jobs, "winner_pace_profile"), (race_jobs, "segment_paces"),
    (race_jobs, "elite_gap"), (race_jobs, "segment_pace_by_gender_year"),
    (survey_jobs, "consequence_mental_vs_physical"), (survey_jobs, "interview_mental_vs_physical"),
    (survey_jobs, "survey_answer_profile"), (survey_jobs, "survey_state_summary"),
]


@pytest.mark.parametrize("mod,name", ONE_SCAN, ids=[n for _, n in ONE_SCAN])
def test_reports_scan_their_table_once(spark, sf001, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf001))
    assert plan.count("FileScan parquet") == 1, plan


def test_named_runner_profiles_scan_once(spark, sf001):
    from paceline.plans import races
    from paceline.sources.tables import read_table

    r = read_table(spark, sf001, "marathon_results")
    assert _plan(races.runner_pace_by_year(r, "Saidrke")).count("FileScan parquet") == 1
    assert _plan(races.runner_pace_profile(r, "Saidrke")).count("FileScan parquet") == 1


ALL_NATIVE = [n for n in dir(race_jobs) if not n.startswith("_") and callable(getattr(race_jobs, n)) and n not in
              {"read_table", "DataFrame", "SparkSession", "annotations"}]


@pytest.mark.parametrize("name", ALL_NATIVE)
def test_race_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(race_jobs, name)(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = _plan(race_jobs.pace_by_age_group(spark, sf001))
    assert "ReadSchema: struct<age:smallint,time_pace:string,year:int>" in plan


def test_page_choice_reads_no_bodies(spark, sf001):
    from paceline.plans import marathon_ingest
    from paceline.sources.tables import read_table

    plan = _plan(marathon_ingest.latest_fetches(read_table(spark, sf001, "marathon_pages")))
    assert "body" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_pages_are_parsed_where_they_are_read(spark, sf001, scratch):
    from paceline.plans import catalog
    from paceline.sources.tables import read_table

    pages = read_table(spark, sf001, "result_pages")
    many = f"{scratch}/pages"
    pages.repartition(spark.sparkContext.defaultParallelism * 2).write.parquet(many)
    for stored in (pages, spark.read.schema(pages.schema).parquet(many)):
        assert "RoundRobinPartitioning" not in _plan(catalog.results_table(stored))


def test_standings_parse_each_page_once(spark, sf001, monkeypatch):
    from paceline.plans import catalog

    plans = []

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(catalog, "materialize", seen)
    catalog.event_standings(catalog.results_table(read_table(spark, sf001, "result_pages")))
    assert [plan.count("BatchEvalPython") for plan in plans] == [1]
