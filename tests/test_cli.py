import os

from paceline import cli
from paceline.plans import marathon_ingest
from paceline.sources.schemas import MARATHON_RESULTS
from paceline.plans import catalog
from paceline.sources.sinks import read_keyed
from paceline.sources.tables import read_table, table_path


def test_marathon_ingest_writes_year_partitions_and_quarantine(spark, odd, scratch):
    out, q = f"{scratch}/results", f"{scratch}/quarantine"
    cli.ingest_marathon_pages(spark, table_path(odd, "marathon_pages"), out, q)
    years = sorted(d for d in os.listdir(out) if d.startswith("year="))
    assert years == [f"year={y}" for y in range(2015, 2020)]
    written = spark.read.schema(MARATHON_RESULTS).parquet(out)
    expected = marathon_ingest.pages_to_results(read_table(spark, odd, "marathon_pages"))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert set(spark.read.parquet(q).columns) == {"page_id", "year", "page_no", "fetched_at", "reason"}
    # rerun: same table
    cli.ingest_marathon_pages(spark, table_path(odd, "marathon_pages"), out, q)
    assert spark.read.schema(MARATHON_RESULTS).parquet(out).count() == expected.count()


def test_raw_record_csv_has_a_header(spark, odd, scratch):
    cli.export_raw_records(spark, table_path(odd, "marathon_pages"), f"{scratch}/csv")
    back = spark.read.csv(f"{scratch}/csv", header=True)
    assert back.columns[:4] == ["year", "page_no", "record_no", "Bib"] and len(back.columns) == 27
    raw = marathon_ingest.raw_record_table(read_table(spark, odd, "marathon_pages"))
    assert back.count() == raw.count()
    # values are written unaltered, blanks included
    exact = spark.read.csv(f"{scratch}/csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    cols = ["Bib", "Name", "City", "Official_Time"]
    assert exact.select(*cols).exceptAll(raw.select(*cols).na.fill("")).count() == 0


def test_validation_splits_quarantine_and_clean(spark, odd, scratch):
    cli.validate_marathon_results(spark, table_path(odd, "marathon_results"), f"{scratch}/q", f"{scratch}/clean")
    q = spark.read.parquet(f"{scratch}/q")
    clean = spark.read.parquet(f"{scratch}/clean")
    assert q.count() > 0 and clean.count() > 0
    assert clean.join(q, ["year", "bib"], "left_semi").count() == 0


def test_catalogue_and_result_outputs(spark, odd, scratch):
    cli.ingest_race_catalog(spark, table_path(odd, "race_pages"), f"{scratch}/r", f"{scratch}/e", f"{scratch}/rq")
    lines = [r[0] for r in spark.read.text(f"{scratch}/r").collect()]
    assert lines and all(line.endswith(",") and line.count(",") == 16 for line in lines)
    cli.ingest_event_results(spark, table_path(odd, "result_pages"), f"{scratch}/res", f"{scratch}/resq")
    lines = [r[0] for r in spark.read.text(f"{scratch}/res").collect()]
    assert lines and all(line.count(",") == 16 for line in lines)
    cli.update_result_fetches(spark, table_path(odd, "result_pages"), f"{scratch}/fetches")
    cli.update_result_fetches(spark, table_path(odd, "result_pages"), f"{scratch}/fetches")
    t = read_keyed(spark, f"{scratch}/fetches")
    pages = spark.read.parquet(table_path(odd, "result_pages")).select("race_id", "event_id", "page_no", "page_id", "fetched_at").distinct()
    want = catalog.latest_result_pages(pages)
    assert sorted(map(repr, t.select(*want.columns).withColumn("fetches", t["fetches"].cast("long")).collect())) == sorted(map(repr, want.collect()))


def test_train_tree_saves_a_model_and_shows_held_out_rows(spark, odd, scratch, monkeypatch):
    from pyspark.ml import PipelineModel

    from paceline.plans import models

    shown, predict = [], models.predict
    monkeypatch.setattr(models, "predict", lambda model, rows: shown.append(rows) or predict(model, rows))
    cli.train_tree(spark, table_path(odd, "survey_stat"), "indexed", f"{scratch}/model")
    model = PipelineModel.load(f"{scratch}/model")
    assert len(model.stages) == 4
    assert shown[-1].count() > 0 and shown[-1].where(~models.split_flag(test_fraction=0.1)).count() == 0


def test_every_job_is_runnable_by_name(spark, odd, scratch):
    from paceline.jobs import available

    jobs = available()
    assert {"pace_by_age_group", "event_results_ingest", "stream_survey_treatment_counts", "score_survey_treatment"} <= set(jobs)
    assert len(jobs) >= 81
    cli.run_job(spark, "country_distribution", odd, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() > 0
    cli.run_job(spark, "treatment_counts", odd, f"{scratch}/csv", fmt="csv")
    assert spark.read.csv(f"{scratch}/csv", header=True).columns == ["treatment", "treat_count"]
