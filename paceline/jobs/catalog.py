"""Jobs over ``<root>/race_pages.parquet`` and ``<root>/result_pages.parquet``."""

from __future__ import annotations

from paceline.plans import catalog, result_history
from paceline.session import materialize, work_dir
from paceline.sources.tables import read_table


def _races(spark, root):
    return read_table(spark, root, "race_pages")


def _results(spark, root):
    return read_table(spark, root, "result_pages")


def race_catalog_ingest(spark, root):
    """One cleaned row per catalogued race."""
    return catalog.races_table(_races(spark, root))


def race_events(spark, root):
    """One cleaned row per event of a catalogued race."""
    return catalog.events_table(_races(spark, root))


def event_results_ingest(spark, root):
    """One row per event result with fourteen named fields."""
    return catalog.results_table(_results(spark, root))


def catalog_page_status(spark, root):
    """missing / empty / ok for every race and result page fetch."""
    return catalog.catalog_page_status(_races(spark, root), _results(spark, root))


def latest_result_pages(spark, root):
    """Newest fetch and fetch count per requested result page."""
    return catalog.latest_result_pages(_results(spark, root))


def cap_races(spark, root):
    """The first 10,000 races in page order."""
    return catalog.cap_races(catalog.races_table(_races(spark, root)))


def cap_results_per_event(spark, root):
    """The first 200 results of every event in page order."""
    return catalog.cap_results_per_event(catalog.results_table(_results(spark, root)))


def results_per_event(spark, root):
    """Used pages, results and distinct result ids per event."""
    return catalog.results_per_event(catalog.parsed_result_pages(_results(spark, root)))


def catalog_results_enriched(spark, root):
    """Results with race name, state, event name, distance and chip seconds."""
    races = materialize(catalog.parsed_race_pages(_races(spark, root)))
    return catalog.results_enriched(
        catalog.results_table(_results(spark, root)), catalog.races_from_parsed(races), catalog.events_from_parsed(races)
    )


def event_finish_stats(spark, root):
    """Finishers, fastest and median chip time per event."""
    return catalog.event_finish_stats(catalog.results_table(_results(spark, root)))


def races_by_state(spark, root):
    """Distinct races per country and state."""
    return catalog.races_by_state(catalog.races_table(_races(spark, root)))


def result_page_quarantine(spark, root):
    """Result page fetches that give no results: superseded, or not a results document."""
    return catalog.quarantined_xml_pages(_results(spark, root), catalog.RESULT_KEYS, "results", "result")


def event_results_distinct(spark, root):
    """Each result id of an event once, at its first page position, with its copy count."""
    return catalog.event_results_distinct(catalog.results_table(_results(spark, root)))


def event_pace_distribution(spark, root):
    """Results per event and 30-second pace bucket."""
    return catalog.event_pace_distribution(catalog.results_table(_results(spark, root)))


def event_standings(spark, root):
    """Standings by chip time for every event, overall and per gender."""
    return catalog.event_standings(catalog.results_table(_results(spark, root)))


def result_crawl_gaps(spark, root):
    """The result pages each event still lacks, as page ranges for the next crawl."""
    return catalog.result_crawl_gaps(_results(spark, root), catalog.events_table(_races(spark, root)))


def runner_race_history(spark, root):
    """Each marathon runner's results in the catalogued races, with the best time over the same distance."""
    races = materialize(catalog.parsed_race_pages(_races(spark, root)))
    return catalog.runner_race_history(
        read_table(spark, root, "marathon_results"), catalog.results_table(_results(spark, root)),
        catalog.races_from_parsed(races), catalog.events_from_parsed(races),
    )


def event_results_history(spark, root):
    """Every version of each crawled result with the time it stood."""
    table = work_dir(spark, "result-history")
    result_history.merge_result_history(_results(spark, root), table)
    return result_history.read_result_history(spark, table)
