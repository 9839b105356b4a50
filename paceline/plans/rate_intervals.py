"""How sure the survey's shares per US state are.

A share from few respondents can be far from what all workers of that state
would answer. The intervals come from a Poisson bootstrap: every respondent
counts a Poisson(1) number of times, over and over, and the middle of the
resulting shares is kept. Respondents of one state who answered alike are
drawn together, since their counts add up to one Poisson number. So the survey
is read once, and the draws cost the same for any number of respondents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.plans.survey import STATE_SHARES, us_states

#: Each end of an interval then rests on about a hundred draws.
DRAWS = 4000


def draw_interval(weights: np.ndarray, counts: np.ndarray, matching: np.ndarray, level: float, rng: np.random.Generator) -> tuple[float, float]:
    """The middle ``level`` of the shares that repeated draws of respondents give.

    ``counts`` respondents, each of ``weights`` rows, do or don't match. Half a
    respondent is added to either side, so that a state where all or none
    match still gets an interval.
    """
    drawn = rng.poisson(counts, (DRAWS, len(counts))) * weights
    yes = drawn[:, matching].sum(axis=1) + rng.poisson(0.5, DRAWS)
    everyone = yes + drawn[:, ~matching].sum(axis=1) + rng.poisson(0.5, DRAWS)
    shares = yes[everyone > 0] / everyone[everyone > 0]
    low, high = np.quantile(shares, [(1 - level) / 2, (1 + level) / 2])
    return float(low), float(high)


def state_share_intervals(t: DataFrame, level: float = 0.95) -> DataFrame:
    """The three shares of ``survey_state_summary``, each with its interval.

    Returns ``state``, ``measure`` (that report's column), ``respondents``,
    ``share``, ``low`` and ``high``. Repeated rows count in the share, as they do in that
    report, but are drawn together: they don't make it any surer. The same
    rows in any order give the same intervals.
    """
    names = list(STATE_SHARES)
    answers = [F.coalesce(matches(), F.lit(False)).alias(name) for name, matches in STATE_SHARES.items()]
    people = us_states(t).select("response_id", "state", *answers).groupBy("response_id", "state", *names).agg(F.count("*").alias("copies"))
    alike = people.groupBy("state", "copies", *names).agg(F.count("*").alias("respondents"))

    def intervals(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["copies", *names])
        state, copies, counts = found["state"].iloc[0], found["copies"].to_numpy(), found["respondents"].to_numpy()
        rows = []
        for name in names:
            matching = found[name].to_numpy(bool)
            share = (copies * counts)[matching].sum() / (copies * counts).sum()
            rng = np.random.default_rng(zlib.crc32(f"{state} {name}".encode()))
            rows.append((state, name, counts.sum(), share, *draw_interval(copies, counts, matching, level, rng)))
        return pd.DataFrame(rows, columns=["state", "measure", "respondents", "share", "low", "high"])

    return alike.groupBy("state").applyInPandas(intervals, "state string, measure string, respondents long, share double, low double, high double")
