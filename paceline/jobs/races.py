"""Race-result jobs over ``<root>/marathon_results.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline import session
from paceline.plans import companions, forecast, pacing_styles as styles, races, runner_matches, year_effects, year_spans
from paceline.sources.tables import read_table


def _r(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "marathon_results")


def runners_by_age_group(spark, root):
    """Result rows per age decade and year."""
    return races.runners_by_age_group(_r(spark, root))


def pace_by_age_group(spark, root):
    """Mean pace seconds per age decade and year, half up to 2 places."""
    return races.pace_by_age_group(_r(spark, root))


def finish_by_place_band(spark, root):
    """Mean finish hours per 100-place gender band and gender for one year."""
    return races.finish_by_place_band(_r(spark, root))


def finish_by_year_gender(spark, root):
    """Mean finish hours per year and gender, 2 places."""
    return races.finish_by_year_gender(_r(spark, root))


def finish_by_top_country(spark, root):
    """Unrounded mean finish hours, every year, for the largest countries of a reference year."""
    return races.finish_by_top_country(_r(spark, root))


def loyal_runners(spark, root):
    """First 50 rows (by name and year) of runners with more than four good-place results."""
    return races.loyal_runners(_r(spark, root))


def loyal_runner_years(spark, root):
    """Every row of those runners, with their runner key."""
    return races.loyal_runner_years(_r(spark, root))


def top_runner_paces(spark, root):
    """Ten segment paces of the top ten finishers of one year."""
    return races.top_runner_paces(_r(spark, root))


def winner_pace_profile(spark, root):
    """The winner's nine segment paces against the even pace."""
    return races.winner_pace_profile(_r(spark, root))


def runner_pace_profile(spark, root):
    """Ten segment paces of everyone with one first name in a year, against even pace."""
    return races.runner_pace_profile(_r(spark, root))


def runner_pace_by_year(spark, root):
    """Ten segment paces of everyone with one first name, all years."""
    return races.runner_pace_by_year(_r(spark, root))


def age_distribution_by_gender(spark, root):
    """Rows per single age and gender."""
    return races.age_distribution_by_gender(_r(spark, root))


def finish_by_age_group(spark, root):
    """Mean finish hours per age decade over all years."""
    return races.finish_by_age_group(_r(spark, root))


def country_distribution(spark, root):
    """Rows per country of residence."""
    return races.country_distribution(_r(spark, root))


def pace_distribution(spark, root):
    """Rows per 30-second pace bucket."""
    return races.pace_distribution(_r(spark, root))


def elite_gap(spark, root):
    """Per segment: mean pace of the top ten, of the rest, and the gap."""
    return races.elite_gap(_r(spark, root))


def segment_paces(spark, root):
    """Long table of every row's seconds and pace per segment."""
    return races.segment_paces(_r(spark, root))


def runner_participation(spark, root):
    """Per runner key: rows, distinct years, first and last year, best time."""
    return races.runner_participation(_r(spark, root))


def positive_split_share(spark, root):
    """Share of runners slower in the second half, per year and gender."""
    return races.positive_split_share(_r(spark, root))


def segment_pace_by_gender_year(spark, root):
    """Mean segment pace per year, gender and segment."""
    return races.segment_pace_by_gender_year(_r(spark, root))


def country_segment_paces(spark, root):
    """Mean segment pace per country of residence with more than 150 result rows."""
    return races.country_segment_paces(_r(spark, root))


def finish_time_quantiles_approx(spark, root):
    """Approximate 10th/50th/90th percentile finish seconds per year and gender."""
    return races.finish_time_quantiles_approx(_r(spark, root))


def distinct_runners_approx(spark, root):
    """Approximate distinct runner keys per year."""
    return races.distinct_runners_approx(_r(spark, root))


def runner_identity_links(spark, root):
    """Each (year, bib) with the person it belongs to across years."""
    return races.runner_identity_links(_r(spark, root))


def home_city_heavy_hitters(spark, root):
    """Home towns with at least 1% of all rows, with their shares."""
    return races.home_city_heavy_hitters(_r(spark, root))


def marathon_results_distinct(spark, root):
    """The results table without exact repeats."""
    return races.marathon_results_distinct(_r(spark, root))


def marathon_results_validation(spark, root):
    """Distinct rows failing a check, with one flag per problem and their copy count."""
    return races.marathon_results_validation(_r(spark, root))


def runner_year_over_year(spark, root):
    """Per linked person and year: best finish seconds and the change from their previous race year."""
    return races.runner_year_over_year(_r(spark, root))


def pace_fade_by_age_group(spark, root):
    """Mean second-half over first-half time per age decade and year."""
    return races.pace_fade_by_age_group(_r(spark, root))


def finish_time_forecast(spark, root):
    """Finish times of the latest race, forecast from what is known at halfway."""
    return forecast.finish_time_forecast(_r(spark, root))


def runner_previous_result(spark, root):
    """Each result's most recent earlier result of the same runner, misspelt names included."""
    return runner_matches.runner_previous_result(_r(spark, root))


def runners_by_year_span(spark, root):
    """Approximate number of different runners over every span of race years, from stored yearly summaries."""
    folder = session.work_dir(spark, "year-summaries")
    year_spans.add_year_summaries(_r(spark, root), folder)
    return year_spans.runners_by_year_span(year_spans.read_year_summaries(spark, folder))


def year_adjusted_times(spark, root):
    """Each result with the difficulty of its year and its runner's time in an average year."""
    return year_effects.year_adjusted_times(_r(spark, root))


def pacing_styles(spark, root):
    """Each result's shape of segment paces, and which of four pacing styles it belongs to."""
    return styles.pacing_styles(_r(spark, root))


def runners_together(spark, root):
    """Pairs of runners who were within 20 seconds of each other at every checkpoint of a race."""
    return companions.runners_together(_r(spark, root))
