"""How slow each race year was, and what every person would run in an average year.

A finish time is taken as a person's level times the difficulty of its year.
Both are fitted to all results at once by least squares on logarithms. The
persons drop out of that fit: what is left is one equation a year, in which a
pair of years counts by the persons who ran in both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.times import duration_seconds
from paceline.plans.races import runner_identity_links
from paceline.session import materialize


def solve_year_effects(pairs: list[tuple[int, int, float, float]]) -> dict[int, float]:
    """Effects of years from rows (year, other year, weight, gap), each pair of years given both ways.

    They average 0 within each group of years that are linked by pairs.
    """
    years = sorted({p[0] for p in pairs})
    at = {year: k for k, year in enumerate(years)}
    weights, gaps = np.zeros((len(years), len(years))), np.zeros(len(years))
    for year, other, weight, gap in pairs:
        weights[at[year], at[other]] = weight
        gaps[at[year]] += gap
    linked = (weights > 0) | np.eye(len(years), dtype=bool)
    for _ in years:
        linked = linked @ linked
    # The differences alone leave a shift open in each group; the second term sets its sum to 0.
    equations = np.diag(weights.sum(axis=1)) - weights + linked * weights.max(initial=1.0)
    return dict(zip(years, np.linalg.solve(equations, gaps).tolist())) if years else {}


def fit_year_effects(timed: DataFrame) -> dict[int, float]:
    """The effect of each year on ``log_seconds``, from rows with ``person`` and ``year``.

    Years in which nobody ran who also ran in another are left out: their
    effect is 0. Only a row for each pair of years comes to the driver.
    """
    by_year = timed.groupBy("person", "year").agg(F.count("*").alias("n"), F.sum("log_seconds").alias("total"))
    persons = by_year.groupBy("person").agg(F.collect_list(F.struct("year", "n", "total")).alias("years"), F.sum("n").alias("n"))
    pairs = (
        persons.where(F.size("years") > 1)
        .select("n", "years", F.explode("years").alias("a")).select("n", "a", F.explode("years").alias("b")).where("a.year != b.year")
        .groupBy("a.year", F.col("b.year").alias("other"))
        .agg(F.sum(F.expr("a.n * b.n / n")).alias("weight"), F.sum(F.expr("(b.n * a.total - a.n * b.total) / n")).alias("gap"))
    )
    return solve_year_effects([tuple(p) for p in pairs.collect()])


def year_adjusted_times(r: DataFrame) -> DataFrame:
    """Each result with the difficulty of its year and its runner's time in an average year.

    Returns ``year``, ``bib``, ``person`` (of ``runner_identity_links``),
    ``seconds``, ``year_factor`` (above 1 in a slow year) and
    ``expected_seconds``, for every result with a readable time above 0.
    """
    results = r.select("year", "bib", duration_seconds("time_total").alias("seconds")).where("seconds > 0").distinct()
    persons = runner_identity_links(r).select("year", "bib", "person")
    timed = materialize(results.join(persons, ["year", "bib"]).withColumn("log_seconds", F.log("seconds")))
    effects = r.sparkSession.createDataFrame(list(fit_year_effects(timed).items()), "year int, effect double")
    timed = timed.join(F.broadcast(effects), "year", "left").fillna(0.0, ["effect"])  # a row for each year
    # Stored first, because Spark splits a person with very many results only between two shuffled tables.
    levels = materialize(timed.groupBy("person").agg(F.avg(F.col("log_seconds") - F.col("effect")).alias("level")))
    return timed.join(levels, "person").select(
        "year", "bib", "person", "seconds", F.exp("effect").alias("year_factor"), F.exp("level").alias("expected_seconds")
    )
