"""Jobs over ``<root>/marathon_pages.parquet`` (fetched HTML results pages)."""

from __future__ import annotations

from paceline.plans import marathon_ingest, races
from paceline.session import materialize
from paceline.sources.tables import read_table


def _p(spark, root):
    return read_table(spark, root, "marathon_pages")


def marathon_page_status(spark, root):
    """missing / empty / last / ok for every fetched results page."""
    return marathon_ingest.page_status(_p(spark, root))


def marathon_pages_to_results(spark, root):
    """The typed results table built from the latest usable fetch of every page."""
    return marathon_ingest.pages_to_results(_p(spark, root))


def marathon_raw_records(spark, root):
    """The 24 raw cells of every stitched record, for CSV export."""
    return marathon_ingest.raw_record_table(_p(spark, root))


def marathon_pages_to_pace_report(spark, root):
    """Pace per age decade and year computed from ingested pages."""
    return races.pace_by_age_group(marathon_ingest.pages_to_results(_p(spark, root)))


def marathon_year_replace(spark, root):
    """Stored results with the years covered by fresh pages replaced."""
    existing = read_table(spark, root, "marathon_results")
    fresh = materialize(marathon_ingest.pages_to_results(_p(spark, root)))
    return marathon_ingest.replace_years(existing, fresh)


def marathon_page_quarantine(spark, root):
    """Fetches that give no records: superseded by a later fetch, or unusable."""
    return marathon_ingest.quarantined_pages(_p(spark, root))
