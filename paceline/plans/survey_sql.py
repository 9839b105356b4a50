"""Expected-result SQL (DuckDB dialect) stating what the survey analyses return.

Views: ``survey_responses`` and ``survey_stat`` as stored.
"""

from paceline.sources.schemas import SURVEY_ANSWERS

TREATMENT_COUNTS_SQL = "SELECT treatment, COUNT(*) AS treat_count FROM survey_responses GROUP BY 1"
TREATMENT_BY_GENDER_SQL = "SELECT Gender AS gender, treatment, COUNT(*) AS treat_count FROM survey_responses GROUP BY 1, 2"
TREATMENT_BY_AGE_SQL = "SELECT Age AS age, treatment, COUNT(*) AS treat_count FROM survey_responses GROUP BY 1, 2"
TREATMENT_BY_FAMILY_HISTORY_SQL = "SELECT family_history, treatment, COUNT(*) AS treat_count FROM survey_responses GROUP BY 1, 2"
TREATMENT_BY_WORK_INTERFERE_SQL = "SELECT work_interfere, treatment, COUNT(*) AS treat_count FROM survey_responses GROUP BY 1, 2"
TREATMENT_BY_COMPANY_SUPPORT_SQL = "SELECT company_support, treatment, COUNT(*) AS treat_count FROM survey_stat GROUP BY 1, 2"
TREATMENT_BY_CONSEQUENCE_SQL = "SELECT mental_health_consequence, treatment, COUNT(*) AS treat_count FROM survey_responses GROUP BY 1, 2"
TREATMENT_BY_OBS_CONSEQUENCE_SQL = "SELECT obs_consequence, treatment, COUNT(*) AS treat_count FROM survey_responses GROUP BY 1, 2"

_US = "FROM survey_stat WHERE Country = 'United States' AND state IS NOT NULL AND state <> 'NA'"

INTERFERENCE_RATE_BY_STATE_SQL = (
    "SELECT state, CAST(COUNT(*) FILTER (WHERE work_interfere IN ('Often', 'Sometimes')) AS DOUBLE) / COUNT(*) "
    f"AS oftensometimespercent {_US} GROUP BY state"
)
TREATMENT_RATE_BY_STATE_SQL = (
    f"SELECT state, CAST(COUNT(*) FILTER (WHERE treatment = 'Yes') AS DOUBLE) / COUNT(*) AS treatpercent {_US} GROUP BY state"
)
HIGH_SUPPORT_RATE_BY_STATE_SQL = (
    f"SELECT state, CAST(COUNT(*) FILTER (WHERE company_support = 'High') AS DOUBLE) / COUNT(*) AS highsupportpercent {_US} GROUP BY state"
)
SURVEY_STATE_SUMMARY_SQL = (
    "SELECT state, COUNT(*) AS respondents, "
    "CAST(COUNT(*) FILTER (WHERE work_interfere IN ('Often', 'Sometimes')) AS DOUBLE) / COUNT(*) AS oftensometimespercent, "
    "CAST(COUNT(*) FILTER (WHERE treatment = 'Yes') AS DOUBLE) / COUNT(*) AS treatpercent, "
    f"CAST(COUNT(*) FILTER (WHERE company_support = 'High') AS DOUBLE) / COUNT(*) AS highsupportpercent {_US} GROUP BY state"
)
SUPPORT_SHARE_BY_STATE_SQL = (
    f"SELECT state, company_support, cnt, CAST(cnt * 100 // SUM(cnt) OVER (PARTITION BY state) AS INTEGER) AS pct "
    f"FROM (SELECT state, company_support, COUNT(*) AS cnt {_US} GROUP BY 1, 2) t"
)
CONSEQUENCE_MENTAL_VS_PHYSICAL_SQL = (
    "SELECT 'mental' AS mental_physical, mental_health_consequence AS consequence, COUNT(mental_health_consequence) AS cnt "
    "FROM survey_responses GROUP BY 2 UNION ALL "
    "SELECT 'physical', phys_health_consequence, COUNT(phys_health_consequence) FROM survey_responses GROUP BY 2"
)
INTERVIEW_MENTAL_VS_PHYSICAL_SQL = (
    "SELECT 'mental' AS mental_physical, mental_health_interview AS interview, COUNT(mental_health_interview) AS cnt "
    "FROM survey_responses GROUP BY 2 UNION ALL "
    "SELECT 'physical', phys_health_interview, COUNT(phys_health_interview) FROM survey_responses GROUP BY 2"
)
SURVEY_LATEST_RESPONSES_SQL = (
    "SELECT DISTINCT * FROM survey_responses s WHERE submitted_at = "
    "(SELECT MAX(submitted_at) FROM survey_responses x WHERE x.response_id = s.response_id)"
)
SURVEY_ANSWER_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{q}' AS question, \"{q}\" AS answer, COUNT(*) AS responses FROM survey_responses GROUP BY 2"
    for q in SURVEY_ANSWERS
)
SURVEY_FACTOR_CROSSTAB_SQL = (
    f"WITH latest AS ({SURVEY_LATEST_RESPONSES_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{q}' AS question, \"{q}\" AS answer, treatment, COUNT(*) AS respondents FROM latest GROUP BY 2, 3"
        for q in SURVEY_ANSWERS
        if q != "treatment"
    )
)

SURVEY_ANSWER_CHANGES_SQL = (
    "WITH firsts AS (SELECT DISTINCT * FROM survey_responses s WHERE submitted_at = "
    "(SELECT MIN(submitted_at) FROM survey_responses x WHERE x.response_id = s.response_id)), "
    "lasts AS (SELECT DISTINCT * FROM survey_responses s WHERE submitted_at = "
    "(SELECT MAX(submitted_at) FROM survey_responses x WHERE x.response_id = s.response_id)), "
    "pairs AS (SELECT f.*, "
    + ", ".join(f'l."{q}" AS "l_{q}"' for q in SURVEY_ANSWERS)
    + " FROM firsts f JOIN lasts l USING (response_id) WHERE f.submitted_at < l.submitted_at) "
    + " UNION ALL ".join(
        f"SELECT '{q}' AS question, COUNT(*) AS resubmitters, "
        f'COUNT(*) FILTER (WHERE "{q}" IS DISTINCT FROM "l_{q}") AS changed FROM pairs'
        for q in SURVEY_ANSWERS
    )
)

SURVEY_EXPORT_AUDIT_SQL = (
    "WITH firsts AS (SELECT DISTINCT * FROM survey_responses s WHERE submitted_at = "
    "(SELECT MIN(submitted_at) FROM survey_responses x WHERE x.response_id = s.response_id)), "
    "exported AS (SELECT DISTINCT * FROM survey_stat) "
    "SELECT response_id, 'not_exported' AS problem, NULL AS question, NULL AS submitted, NULL AS exported "
    "FROM firsts WHERE response_id NOT IN (SELECT response_id FROM exported) UNION ALL "
    "SELECT response_id, 'not_submitted', NULL, NULL, NULL FROM exported WHERE response_id NOT IN (SELECT response_id FROM firsts)"
    + "".join(
        f" UNION ALL SELECT response_id, 'changed', '{q}', f.\"{q}\", e.\"{q}\" FROM firsts f JOIN exported e USING (response_id) "
        f'WHERE f."{q}" IS DISTINCT FROM e."{q}"'
        for q in ["Country", "state", "family_history", "treatment", "work_interfere", "mental_health_consequence"]
    )
)

# Without the p values, for which DuckDB has no function.
TREATMENT_FACTOR_STRENGTHS_SQL = (
    f"WITH pairs AS (SELECT * FROM ({SURVEY_FACTOR_CROSSTAB_SQL}) WHERE answer IS NOT NULL AND treatment IS NOT NULL), "
    "n AS (SELECT question, SUM(respondents) AS n, COUNT(DISTINCT answer) AS r, COUNT(DISTINCT treatment) AS c FROM pairs GROUP BY 1), "
    "a AS (SELECT question, answer, SUM(respondents) AS of_answer FROM pairs GROUP BY 1, 2), "
    "t AS (SELECT question, treatment, SUM(respondents) AS of_treatment FROM pairs GROUP BY 1, 2), "
    "cells AS (SELECT question, n, r, c, COALESCE(respondents, 0) AS seen, of_answer * of_treatment / n AS expected "
    "FROM n JOIN a USING (question) JOIN t USING (question) LEFT JOIN pairs USING (question, answer, treatment)) "
    "SELECT question, CAST(n AS BIGINT) AS n, IF(LEAST(r, c) < 2, 0, SUM((seen - expected) ^ 2 / expected)) AS chi2, "
    "IF(LEAST(r, c) < 2, 0, (r - 1) * (c - 1)) AS dof, "
    "IF(LEAST(r, c) < 2, NULL, SQRT(SUM((seen - expected) ^ 2 / expected) / (n * (LEAST(r, c) - 1)))) AS strength "
    "FROM cells GROUP BY question, n, r, c"
)
