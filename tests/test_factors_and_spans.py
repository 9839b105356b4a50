"""Treatment factors, answer patterns and runner counts over spans of years."""

import collections
import itertools
import random
from datetime import datetime, timedelta

import pytest
from oracle import assert_matches, duck

from paceline.functions.keys import runner_key
from paceline.plans import survey_factors, survey_sql
from paceline.plans.survey_factors import QUESTIONS, answer_patterns, chi_square_tail, treatment_factors
from paceline.plans.year_spans import add_year_summaries, read_year_summaries, runners_by_year_span
from paceline.sources.schemas import SURVEY_RESPONSES
from paceline.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_factor_strengths_match_expected_sql(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    got = treatment_factors(read_table(spark, root, "survey_responses"))
    assert_matches(got.select("question", "n", "chi2", "dof", "strength"), duck(root), survey_sql.TREATMENT_FACTOR_STRENGTHS_SQL)
    rows = sorted(got.collect(), key=lambda r: (r["p_value"], r["adjusted_p"]))
    assert len(rows) == 24 and all(a["adjusted_p"] <= b["adjusted_p"] and a["p_value"] <= a["adjusted_p"] for a, b in zip(rows, rows[1:]))


def test_chi_square_tails_match_printed_tables():
    for chi2, dof, p in [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (23.20925, 10, 0.01), (124.3421, 100, 0.05), (0, 3, 1), (5, 0, 1)]:
        assert chi_square_tail(chi2, dof) == pytest.approx(p, rel=1e-4)


# Survey answers below are made up for the tests.


def submissions(spark, rows):
    start = datetime(2020, 1, 1)
    full = [(k, start + timedelta(hours=at), *[answers.get(f.name) for f in SURVEY_RESPONSES.fields[2:]]) for k, at, answers in rows]
    return spark.createDataFrame(full, SURVEY_RESPONSES)


def test_a_hand_worked_factor(spark):
    cells = {("Yes", "Yes"): 30, ("Yes", "No"): 10, ("No", "Yes"): 10, ("No", "No"): 30}
    rows = [dict(benefits=b, treatment=t, leave="NA") for (b, t), n in cells.items() for _ in range(n)]
    s = submissions(spark, [(k, 1, r) for k, r in enumerate(rows)] + [(0, 0, dict(benefits="old", treatment="No")), (99, 0, dict(benefits="Yes"))])
    got = {r["question"]: r for r in treatment_factors(s).collect()}
    benefits = got["benefits"]
    assert (benefits["n"], benefits["dof"], benefits["chi2"], benefits["strength"]) == (80, 1, pytest.approx(20), pytest.approx(0.5))
    assert (benefits["p_value"], benefits["adjusted_p"]) == (pytest.approx(8e-6, abs=1e-6), pytest.approx(24 * 7.744e-6, abs=1e-6))
    assert tuple(got["leave"])[1:] == (80, 0.0, 0, 1.0, 1.0, None)
    assert tuple(got["Age"])[1:] == (0, 0.0, 0, 1.0, 1.0, None)
    assert {tuple(r)[1:] for r in treatment_factors(s.limit(0)).collect()} == {(0, 0.0, 0, 1.0, 1.0, None)}


def test_patterns_match_a_count_over_all_subsets(spark, monkeypatch):
    monkeypatch.setattr(survey_factors, "PASS_PATTERNS", 7)
    rng = random.Random(2)
    asked = ["Gender", "state", "benefits", "leave"]
    rows = [{q: rng.choice(["Yes", "Yes", "No & so", None, "NA"]) for q in asked} | {"treatment": rng.choice(["Yes", "No", "yes", None])} for _ in range(200)]
    s = submissions(spark, [(k, 1, r) for k, r in enumerate(rows)] + [(3, 0, dict(Gender="old"))])
    given, treated = collections.Counter(), collections.Counter()
    for r in rows:
        answers = [f"{q}={r[q]}" for q in asked if r[q] is not None]
        for size in range(1, 5):
            for pattern in itertools.combinations(answers, size):
                given[" & ".join(pattern)] += 1
                treated[" & ".join(pattern)] += r["treatment"] == "Yes"
    share = sum(r["treatment"] == "Yes" for r in rows) / 200
    got = {r["pattern"]: tuple(r)[1:] for r in answer_patterns(s, questions=[q for q in QUESTIONS if q in asked]).collect()}
    want = {p: (n, treated[p], pytest.approx(treated[p] / n / share)) for p, n in given.items() if n >= 20}
    assert 20 in given.values() and {p: v[1:] for p, v in got.items()} == want
    untreated = answer_patterns(submissions(spark, [(1, 0, dict(leave="x"))])).collect()
    assert [tuple(r) for r in untreated] == [("leave=x", 1, 1, 0, None)]
    assert answer_patterns(s.limit(0)).count() == 0


def test_respondents_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(survey_factors, "BLOCK_ROWS", 64)
    rng = random.Random(5)
    asked = QUESTIONS[:3] + QUESTIONS[-3:]
    rows = [{q: rng.choice("aab") for q in asked} | {"treatment": rng.choice(["Yes", "No"])} for _ in range(700)]
    s = submissions(spark, [(k, 1, r) for k, r in enumerate(rows)]).repartition(3)
    got = {r["pattern"]: (r["respondents"], r["treated"]) for r in answer_patterns(s, 0.05).collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        for size in range(1, 7):
            for some in itertools.combinations(asked, size):
                pattern = " & ".join(f"{q}={r[q]}" for q in some)
                want[pattern][0] += 1
                want[pattern][1] += r["treatment"] == "Yes"
    assert got == {p: tuple(n) for p, n in want.items() if n[0] >= 35}


def test_spans_count_runners_once_and_years_are_added_alone(spark, data_dir, scratch):
    r = read_table(spark, f"{data_dir}/sf0.01", "marathon_results")
    folder = f"{scratch}/summaries"
    add_year_summaries(r.where("year < 2019"), folder)
    assert runners_by_year_span(read_year_summaries(spark, folder)).count() == 10
    add_year_summaries(r.where("year = 2019"), folder)
    add_year_summaries(r.where("year = 2017"), folder)
    got = {(x["first_year"], x["last_year"]): x["runners"] for x in runners_by_year_span(read_year_summaries(spark, folder)).collect()}
    keys = collections.defaultdict(set)
    for year, key in r.select("year", runner_key()).collect():
        keys[year].add(key)
    want = {(a, b): len(set().union(*(keys[y] for y in range(a, b + 1))) - {None}) for a in keys for b in keys if a <= b}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(n, rel=0.05) for k, n in want.items())


def test_a_year_without_runner_keys_counts_none(spark, data_dir, scratch):
    r = read_table(spark, f"{data_dir}/sf0.001", "marathon_results").limit(5).selectExpr("* except (city, year)", "cast(null as string) as city", "2015 as year")
    add_year_summaries(r, f"{scratch}/none")
    assert [tuple(x) for x in runners_by_year_span(read_year_summaries(spark, f"{scratch}/none")).collect()] == [(2015, 2015, 0.0)]
