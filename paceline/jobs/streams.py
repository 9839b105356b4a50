"""Streaming jobs: each runs its stream over everything stored under ``root``,
then returns the current table the stream maintains."""

from __future__ import annotations

from paceline.session import work_dir
from paceline.sources.tables import table_path
from paceline.streaming import marathon_pages, result_pages, stalled_events, survey


def stream_marathon_pages_ingest(spark, root):
    """The page ingest as a restartable stream."""
    out = work_dir(spark, "stream_marathon_pages_ingest")
    marathon_pages.start(spark, table_path(root, "marathon_pages"), out)
    return marathon_pages.current_results(spark, out)


def stream_result_pages_ingest(spark, root):
    """The result ingest as a restartable stream."""
    out = work_dir(spark, "stream_result_pages_ingest")
    result_pages.start(spark, table_path(root, "result_pages"), out)
    return result_pages.current_results(spark, out)


def stream_crawl_status_by_hour(spark, root):
    """Running page counts per hour and status, late pages included."""
    out = work_dir(spark, "stream_crawl_status_by_hour")
    # one stored file: spread its pages over the cluster before checking them
    result_pages.start_status_by_hour(
        spark, table_path(root, "result_pages"), out, parse_partitions=spark.sparkContext.defaultParallelism
    )
    return result_pages.current_status_by_hour(spark, out)


def stream_survey_treatment_counts(spark, root):
    """Live respondents per country and treatment, latest answers only."""
    out = work_dir(spark, "stream_survey_treatment_counts")
    survey.start_treatment_counts(spark, table_path(root, "survey_responses"), out)
    return survey.current_treatment_counts(spark, out)


def stream_stalled_events(spark, root):
    """Events whose result pages stopped arriving before the last one was reached."""
    out = work_dir(spark, "stream_stalled_events")
    stalled_events.start(spark, table_path(root, "result_pages"), out, parse_partitions=spark.sparkContext.defaultParallelism)
    return stalled_events.current_stalled_events(spark, out)
