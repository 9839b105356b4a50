"""Streams fed file by file, out of time order and with a restart, must end
equal to the batch jobs over the whole table. The stored tables are re-split
into files for this; no content is invented."""

import os

from pyspark.sql import functions as F

from paceline.plans import catalog, marathon_ingest, survey
from paceline.sources.tables import read_table
from paceline.streaming import marathon_pages, result_pages
from paceline.streaming import survey as survey_stream
from paceline.streaming.common import read_stream, run_available


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files in reverse of fetch order (newest first)."""
    ordered = df.withColumn("_k", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(F.col(df.columns[0]).desc())))
    for k in range(1, parts + 1):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k:02d}")
    return [f"{folder}/part{k:02d}" for k in range(1, parts + 1)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _feed(spark, parts, src, start, out, first, between=None):
    """Copy the first ``first`` parts into ``src``, run; then the rest, run again (a restart)."""
    for i, p in enumerate(parts):
        if i == first:
            start(spark, src, out)
            if between is not None:
                between(spark, out)
        spark.read.parquet(p).write.mode("append").parquet(src)
    start(spark, src, out)


def test_marathon_stream_equals_batch(spark, odd, scratch):
    pages = read_table(spark, odd, "marathon_pages")
    parts = _split_into_files(pages.select("fetched_at", "page_id", "year", "page_no", "body"), f"{scratch}/parts", 4)
    out = f"{scratch}/out"
    _feed(spark, parts, f"{scratch}/src", marathon_pages.start, out, 2, between=marathon_pages.compact_results)
    assert os.path.isdir(f"{out}/snapshots")
    assert _same(marathon_pages.current_results(spark, out), marathon_ingest.pages_to_results(pages))
    q = marathon_pages.quarantine(spark, out)
    assert _same(q.select("page_id", "reason"), marathon_ingest.quarantined_pages(pages).select("page_id", "reason"))


def test_result_stream_equals_batch(spark, odd, scratch):
    pages = read_table(spark, odd, "result_pages")
    parts = _split_into_files(pages.select("fetched_at", "page_id", "race_id", "event_id", "page_no", "body"), f"{scratch}/parts", 3)
    out = f"{scratch}/out"
    _feed(spark, parts, f"{scratch}/src", result_pages.start, out, 1, between=result_pages.compact_results)
    assert _same(result_pages.current_results(spark, out), catalog.results_table(pages))
    result_pages.compact_results(spark, out)
    assert _same(result_pages.current_results(spark, out), catalog.results_table(pages))


def test_crawl_status_counts_each_page_once(spark, odd, scratch):
    pages = read_table(spark, odd, "result_pages")
    parts = _split_into_files(pages.select("fetched_at", "page_id", "race_id", "event_id", "page_no", "body"), f"{scratch}/parts", 3)
    out = f"{scratch}/out"
    _feed(spark, parts, f"{scratch}/src", result_pages.start_status_by_hour, out, 2)
    got = result_pages.current_status_by_hour(spark, out)
    status = catalog.catalog_page_status(spark.createDataFrame([], read_table(spark, odd, "race_pages").schema), pages)
    want = status.groupBy(F.date_trunc("hour", "fetched_at").alias("hour"), "status").agg(F.count(F.lit(1)).alias("pages"))
    assert _same(got, want)


def test_survey_stream_counts_latest_answers(spark, odd, scratch):
    s = read_table(spark, odd, "survey_responses")
    parts = _split_into_files(s.select("submitted_at", *[c for c in s.columns if c != "submitted_at"]), f"{scratch}/parts", 3)
    out = f"{scratch}/out"
    _feed(spark, parts, f"{scratch}/src", survey_stream.start_treatment_counts, out, 1,
          between=survey_stream.compact_treatment_counts)
    assert os.path.isdir(f"{out}/snapshots")
    latest = survey.latest_responses(s)
    want = latest.groupBy("Country", "treatment").agg(F.count(F.lit(1)).alias("respondents"))
    assert _same(survey_stream.current_treatment_counts(spark, out), want)


def test_read_stream_accepts_a_single_file(spark, sf001, scratch):
    from paceline.sources.schemas import SURVEY_STAT

    df = read_stream(spark, SURVEY_STAT, f"{sf001}/survey_stat.parquet")
    sink = os.path.join(scratch, "sink")
    run_available(df.writeStream.format("parquet").option("path", sink), f"{scratch}/ck")
    assert spark.read.parquet(sink).count() == read_table(spark, sf001, "survey_stat").count()
