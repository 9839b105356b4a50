"""Runners who ran together, and intervals of the state shares."""

import random

import pytest
from oracle import assert_matches, duck

from paceline.plans import races_sql
from paceline.plans.companions import runners_together
from paceline.plans.rate_intervals import state_share_intervals
from paceline.plans.survey import survey_state_summary
from paceline.operators.segments import TIME_COLUMNS
from paceline.sources.schemas import MARATHON_RESULTS, SURVEY_STAT
from paceline.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pairs_match_a_comparison_of_all_runners(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    assert_matches(runners_together(read_table(spark, root, "marathon_results")), duck(root), races_sql.RUNNERS_TOGETHER_SQL)


# Results and survey answers below are made up for the tests.


def clock(seconds):
    return f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def results(spark, runners):
    """``runners`` as (year, bib, seconds at every checkpoint, None where unreadable)."""
    rows = []
    for year, bib, times in runners:
        given = {"year": year, "bib": bib, "rowid": 1} | {c: "-" if t is None else clock(t) for c, t in zip(TIME_COLUMNS, times)}
        rows.append(tuple(given.get(f.name) for f in MARATHON_RESULTS.fields))
    return spark.createDataFrame(rows, MARATHON_RESULTS)


def together(runners, seconds):
    """Compares every runner with every other."""
    found = set()
    for year, bib, a in set(runners):
        for other_year, other, b in set(runners):
            gaps = [abs(x - y) for x, y in zip(a, b) if None not in (x, y)]
            whole = None not in (a[4], b[4], a[9], b[9])
            if year == other_year and bib < other and whole and max(gaps) <= seconds:
                found.add((year, bib, other, len(gaps), max(gaps)))
    return found


@pytest.mark.parametrize("seconds", [0, 2, 5])
def test_gaps_across_borders_and_missing_times(spark, seconds):
    rng = random.Random(4)
    runners = []
    for k in range(300):
        pace = rng.choice([0, 1, 300, 305])
        times = [rng.choice([None, *[(i + 1) * pace + rng.randrange(7)] * 12]) for i in range(10)]
        runners.append((rng.choice([2018, 2019]), f"{k}", tuple(times)))
    runners += runners[:9]
    got = [tuple(x) for x in runners_together(results(spark, runners), seconds).collect()]
    assert len(got) == len(set(got)) and set(got) == together(runners, seconds)
    assert runners_together(results(spark, []), seconds).count() == 0


def test_a_crowded_cell_is_split_among_tasks(spark):
    crowd = [(2019, f"{k}", (*[None] * 4, 5000, *[None] * 4, 10000 + 4 * (k % 2))) for k in range(900)]
    lone = [(2019, f"lone {k}", (*[None] * 4, 6000 + 50 * k, *[None] * 4, 20000)) for k in range(100)]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pairs = runners_together(results(spark, crowd + lone).repartition(8), 5)
        assert len(pairs.collect()) == 900 * 899 // 2
        assert "skew=true" in pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def exported(spark, people):
    """``people`` as (response_id, state, treatment)."""
    rows = [
        tuple({"response_id": k, "Country": "United States", "state": state, "treatment": treatment}.get(f.name) for f in SURVEY_STAT.fields)
        for k, state, treatment in people
    ]
    return spark.createDataFrame(rows, SURVEY_STAT)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_shares_are_those_of_the_summary_and_intervals_repeat(spark, data_dir, which):
    t = read_table(spark, f"{data_dir}/{which}", "survey_stat")
    got = sorted(tuple(x) for x in state_share_intervals(t).collect())
    want = {(r["state"], name): r[name] for r in survey_state_summary(t).collect() for name in r.asDict() if name.endswith("percent")}
    assert {(state, name): share for state, name, _, share, _, _ in got} == pytest.approx(want)
    assert all(0 <= low <= high <= 1 for *_, low, high in got)
    assert got == sorted(tuple(x) for x in state_share_intervals(t.repartition(5)).collect())
    assert state_share_intervals(t.limit(0)).count() == 0


@pytest.mark.parametrize("size, true_share", [(12, 0.3), (60, 0.05), (200, 0.5)])
def test_intervals_cover_the_true_share_as_often_as_they_claim(spark, size, true_share):
    rng = random.Random(size)
    people = [(size * s + k, f"S{s}", "Yes" if rng.random() < true_share else "No") for s in range(500) for k in range(size)]
    found = state_share_intervals(exported(spark, people), 0.9).where("measure = 'treatpercent'").collect()
    covered = sum(r["low"] <= true_share <= r["high"] for r in found) / len(found)
    assert len(found) == 500 and 0.86 <= covered <= 0.96


def test_copies_do_not_narrow_an_interval(spark):
    people = [(k, "VT", "Yes" if k % 3 else None) for k in range(60)]
    once, often = (state_share_intervals(exported(spark, people * n)).where("measure = 'treatpercent'").first() for n in (1, 20))
    assert (once["respondents"], once["share"]) == (often["respondents"], often["share"]) == (60, pytest.approx(2 / 3))
    assert often["high"] - often["low"] >= 0.95 * (once["high"] - once["low"])
