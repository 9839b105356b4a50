import pytest

from paceline.plans import survey, survey_sql
from paceline.sources.schemas import SURVEY_RESPONSES, SURVEY_STAT
from paceline.sources.tables import read_table
from tests.oracle import assert_matches, duck

S = [
    ("treatment_counts", survey.treatment_counts, survey_sql.TREATMENT_COUNTS_SQL),
    ("treatment_by_gender", survey.treatment_by_gender, survey_sql.TREATMENT_BY_GENDER_SQL),
    ("treatment_by_age", survey.treatment_by_age, survey_sql.TREATMENT_BY_AGE_SQL),
    ("treatment_by_family_history", survey.treatment_by_family_history, survey_sql.TREATMENT_BY_FAMILY_HISTORY_SQL),
    ("treatment_by_work_interfere", survey.treatment_by_work_interfere, survey_sql.TREATMENT_BY_WORK_INTERFERE_SQL),
    ("treatment_by_consequence", survey.treatment_by_consequence, survey_sql.TREATMENT_BY_CONSEQUENCE_SQL),
    ("treatment_by_obs_consequence", survey.treatment_by_obs_consequence, survey_sql.TREATMENT_BY_OBS_CONSEQUENCE_SQL),
    ("consequence_mental_vs_physical", survey.consequence_mental_vs_physical, survey_sql.CONSEQUENCE_MENTAL_VS_PHYSICAL_SQL),
    ("interview_mental_vs_physical", survey.interview_mental_vs_physical, survey_sql.INTERVIEW_MENTAL_VS_PHYSICAL_SQL),
    ("survey_latest_responses", survey.latest_responses, survey_sql.SURVEY_LATEST_RESPONSES_SQL),
    ("survey_answer_profile", survey.survey_answer_profile, survey_sql.SURVEY_ANSWER_PROFILE_SQL),
    ("survey_factor_crosstab", survey.survey_factor_crosstab, survey_sql.SURVEY_FACTOR_CROSSTAB_SQL),
    ("survey_answer_changes", survey.survey_answer_changes, survey_sql.SURVEY_ANSWER_CHANGES_SQL),
]
T = [
    ("treatment_by_company_support", survey.treatment_by_company_support, survey_sql.TREATMENT_BY_COMPANY_SUPPORT_SQL),
    ("interference_rate_by_state", survey.interference_rate_by_state, survey_sql.INTERFERENCE_RATE_BY_STATE_SQL),
    ("treatment_rate_by_state", survey.treatment_rate_by_state, survey_sql.TREATMENT_RATE_BY_STATE_SQL),
    ("high_support_rate_by_state", survey.high_support_rate_by_state, survey_sql.HIGH_SUPPORT_RATE_BY_STATE_SQL),
    ("support_share_by_state", survey.support_share_by_state, survey_sql.SUPPORT_SHARE_BY_STATE_SQL),
    ("survey_state_summary", survey.survey_state_summary, survey_sql.SURVEY_STATE_SUMMARY_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", S, ids=[c[0] for c in S])
def test_responses_match_expected_sql(spark, data_dir, which, name, fn, sql):
    root = f"{data_dir}/{which}"
    assert_matches(fn(read_table(spark, root, "survey_responses")), duck(root), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", T, ids=[c[0] for c in T])
def test_stat_matches_expected_sql(spark, data_dir, which, name, fn, sql):
    root = f"{data_dir}/{which}"
    assert_matches(fn(read_table(spark, root, "survey_stat")), duck(root), sql)


# Survey answers built below are made up for the tests.


def _stat(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in SURVEY_STAT.fields}
        base.update(response_id=i, Country="United States")
        base.update(r)
        full.append(tuple(base[f.name] for f in SURVEY_STAT.fields))
    return spark.createDataFrame(full, SURVEY_STAT)


def test_rates_keep_null_answers_in_the_denominator(spark):
    t = _stat(spark, [{"state": "CA", "treatment": "Yes"}, {"state": "CA", "treatment": "No"}, {"state": "CA"}])
    assert survey.treatment_rate_by_state(t).collect()[0]["treatpercent"] == pytest.approx(1 / 3)


def test_states_na_and_null_are_excluded(spark):
    t = _stat(spark, [{"state": "NA"}, {"state": None}, {"state": "CA"}, {"state": "CA", "Country": "United States "}])
    assert [r["state"] for r in survey.survey_state_summary(t).collect()] == ["CA"]
    assert survey.survey_state_summary(t).collect()[0]["respondents"] == 1


def test_support_share_truncates(spark):
    t = _stat(spark, [{"state": "CA", "company_support": "Low"}] + [{"state": "CA", "company_support": "High"}] * 2)
    got = {r["company_support"]: r["pct"] for r in survey.support_share_by_state(t).collect()}
    assert got == {"Low": 33, "High": 66}


def test_null_answer_group_has_zero_count(spark):
    base = {f.name: None for f in SURVEY_RESPONSES.fields}
    import datetime

    rows = []
    for i, v in enumerate(["Yes", None]):
        d = dict(base, response_id=i, submitted_at=datetime.datetime(2020, 1, 1), mental_health_consequence="No",
                 phys_health_consequence=v)
        rows.append(tuple(d[f.name] for f in SURVEY_RESPONSES.fields))
    s = spark.createDataFrame(rows, SURVEY_RESPONSES)
    got = {(r[0], r[1]): r[2] for r in survey.consequence_mental_vs_physical(s).collect()}
    assert got == {("mental", "No"): 2, ("physical", "Yes"): 1, ("physical", None): 0}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_export_audit_matches_expected_sql(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    found = survey.survey_export_audit(read_table(spark, root, "survey_responses"), read_table(spark, root, "survey_stat"))
    assert found.count() > 0
    assert_matches(found, duck(root), survey_sql.SURVEY_EXPORT_AUDIT_SQL)
