"""Batch entry points: ``python -m paceline.cli <command> [paths...]``.

Every command reads its input from the given paths and writes its outputs
to the given folders, overwriting them, so a rerun replaces the previous
run's results. Run ``python -m paceline.cli --help`` for the list.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from paceline.plans import catalog, marathon_ingest, models, races
from paceline.session import materialize
from paceline.sources.schemas import MARATHON_PAGES, MARATHON_RESULTS, RACE_PAGES, RESULT_PAGES, SURVEY_RESPONSES
from paceline.sources.sinks import upsert, upsert_latest, write_csv, write_delimited, write_partitioned
from paceline.sources.tables import read_csv_inferred


# Defaults for this command's own session, applied only where the user's
# configuration (spark-submit --conf, spark-defaults) sets nothing: page
# bodies run to ~90 KB, so Arrow batches of a few hundred pages keep the
# parsers' memory small.
SESSION_DEFAULTS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def _session() -> SparkSession:
    from pyspark import SparkConf

    given = SparkConf()
    builder = SparkSession.builder.appName("paceline")
    for key, value in SESSION_DEFAULTS.items():
        if not given.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def ingest_marathon_pages(spark, pages: str, out: str, quarantine: str) -> None:
    """HTML pages -> results table partitioned by year (only years read are replaced)."""
    p = spark.read.schema(MARATHON_PAGES).parquet(pages)
    write_partitioned(marathon_ingest.pages_to_results(p), out, "year", replace_only_written=True)
    marathon_ingest.quarantined_pages(p).write.mode("overwrite").parquet(quarantine)


def export_raw_records(spark, pages: str, out: str) -> None:
    p = spark.read.schema(MARATHON_PAGES).parquet(pages)
    write_csv(marathon_ingest.raw_record_table(p), out)


def pace_report(spark, pages: str, table: str, report: str) -> None:
    """Ingest pages into ``table``, then write the pace report computed from the written table."""
    p = spark.read.schema(MARATHON_PAGES).parquet(pages)
    write_partitioned(marathon_ingest.pages_to_results(p), table, "year", replace_only_written=True)
    written = spark.read.schema(MARATHON_RESULTS).parquet(table)
    races.pace_by_age_group(written).write.mode("overwrite").parquet(report)


def replace_marathon_years(spark, pages: str, table: str) -> None:
    """Overwrite only the year partitions that the pages cover; other years are kept."""
    p = spark.read.schema(MARATHON_PAGES).parquet(pages)
    write_partitioned(marathon_ingest.pages_to_results(p), table, "year", replace_only_written=True)


def validate_marathon_results(spark, results: str, quarantine: str, clean: str) -> None:
    """Flagged distinct rows to ``quarantine``; rows of unflagged (year, bib) to ``clean``."""
    r = spark.read.schema(MARATHON_RESULTS).parquet(results)
    flagged = races.marathon_results_validation(r)
    flagged.write.mode("overwrite").parquet(quarantine)
    bad = spark.read.parquet(quarantine).select("year", "bib")
    r.join(bad, ["year", "bib"], "left_anti").write.mode("overwrite").partitionBy("year").parquet(clean)


def ingest_race_catalog(spark, pages: str, races_out: str, events_out: str, quarantine: str) -> None:
    p = spark.read.schema(RACE_PAGES).parquet(pages)
    parsed = materialize(catalog.parsed_race_pages(p))
    rt = catalog.races_from_parsed(parsed)
    write_delimited(rt.drop("page_no", "pos"), races_out)
    write_delimited(catalog.events_from_parsed(parsed).select("race_id", "event_id", "name", "distance", "event_type"), events_out)
    catalog.quarantined_xml_pages(p, ["page_no"], "races", "race").write.mode("overwrite").parquet(quarantine)


def ingest_event_results(spark, pages: str, out: str, quarantine: str) -> None:
    p = spark.read.schema(RESULT_PAGES).parquet(pages)
    write_delimited(catalog.results_table(p).drop("page_no", "pos"), out)
    catalog.quarantined_xml_pages(p, catalog.RESULT_KEYS, "results", "result").write.mode("overwrite").parquet(quarantine)


def update_result_fetches(spark, pages: str, table: str) -> None:
    """Keep, per requested result page, its newest fetch and how many there were; later runs update the table."""
    p = spark.read.schema(RESULT_PAGES).parquet(pages)
    upsert(spark, table, catalog.fetch_history(p), catalog.RESULT_KEYS, catalog.merge_fetch_histories)


def load_survey(spark, source: str, name: str) -> None:
    from paceline.jobs.loads import load_survey_table

    load_survey_table(spark, source, name, preview=100)


def upsert_survey(spark, source: str, table: str) -> None:
    """Merge submissions into a table keyed by response_id; newer submissions win."""
    s = spark.read.schema(SURVEY_RESPONSES).parquet(source)
    upsert_latest(spark, table, s, ["response_id"], ["submitted_at"])


def train_tree(spark, source: str, kind: str, model_out: str, fmt: str = "parquet") -> None:
    """Fit one of the treatment trees, save it, print predictions for rows held out from training, and the report."""
    t = read_csv_inferred(spark, source) if fmt == "csv" else spark.read.parquet(source)
    fit = {"onehot": models.one_hot_report, "indexed": models.indexed_report, "tuned": models.tuned_report}[kind]
    report, model = fit(t)
    model.write().overwrite().save(model_out)
    held_out = models.train_test_split(t, models.HELD_OUT[kind])[1]
    models.predict(model, held_out).show(5, truncate=False)
    report.show(truncate=False)


def stream(spark, kind: str, source: str, out: str) -> None:
    """Run one streaming job over everything available at ``source``, then stop."""
    from paceline.streaming import marathon_pages, result_pages, survey

    starts = {
        "marathon-pages": marathon_pages.start,
        "result-pages": result_pages.start,
        "crawl-status": result_pages.start_status_by_hour,
        "survey-counts": survey.start_treatment_counts,
    }
    starts[kind](spark, source, out)


def run_job(spark, job: str, root: str, out: str, fmt: str = "parquet") -> None:
    """Run one named job over the tables under ``root`` and write its result to ``out``."""
    from paceline.jobs import available

    jobs = available()
    if job not in jobs:
        raise SystemExit(f"unknown job {job!r}; known jobs: {', '.join(sorted(jobs))}")
    result = jobs[job](spark, root)
    if fmt == "csv":
        write_csv(result, out)
    else:
        result.write.mode("overwrite").format(fmt).save(out)


def compact_stream(spark, kind: str, out: str) -> None:
    """Snapshot a stream's current state so later reads skip the batches it covers."""
    from paceline.streaming import marathon_pages, result_pages, survey

    compactors = {
        "marathon-pages": marathon_pages.compact_results,
        "result-pages": result_pages.compact_results,
        "survey-counts": survey.compact_treatment_counts,
    }
    compactors[kind](spark, out)


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="paceline", description=__doc__.splitlines()[0])
    sub = ap.add_subparsers(dest="cmd", required=True)

    def cmd(command, fn, *args, **kw):
        sp = sub.add_parser(command, help=(fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else None)
        for a in args:
            sp.add_argument(a)
        for k, v in kw.items():
            sp.add_argument(f"--{k}", default=v)
        sp.set_defaults(_fn=fn, _args=args, _kw=list(kw))

    cmd("ingest-marathon-pages", ingest_marathon_pages, "pages", "out", "quarantine")
    cmd("export-raw-records", export_raw_records, "pages", "out")
    cmd("pace-report", pace_report, "pages", "table", "report")
    cmd("replace-marathon-years", replace_marathon_years, "pages", "table")
    cmd("validate-marathon-results", validate_marathon_results, "results", "quarantine", "clean")
    cmd("ingest-race-catalog", ingest_race_catalog, "pages", "races_out", "events_out", "quarantine")
    cmd("ingest-event-results", ingest_event_results, "pages", "out", "quarantine")
    cmd("update-result-fetches", update_result_fetches, "pages", "table")
    cmd("load-survey", load_survey, "source", name="survey_responses")
    cmd("upsert-survey", upsert_survey, "source", "table")
    cmd("train-tree", train_tree, "source", "kind", "model_out", fmt="parquet")
    cmd("stream", stream, "kind", "source", "out")
    cmd("compact-stream", compact_stream, "kind", "out")
    cmd("run", run_job, "job", "root", "out", fmt="parquet")

    ns = ap.parse_args(argv)
    spark = _session()
    ns._fn(spark, *[getattr(ns, a) for a in ns._args], **{k: getattr(ns, k) for k in ns._kw})
    return 0


if __name__ == "__main__":
    sys.exit(main())
