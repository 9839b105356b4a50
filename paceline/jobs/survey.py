"""Survey jobs over ``<root>/survey_responses.parquet`` and ``<root>/survey_stat.parquet``."""

from __future__ import annotations

from paceline.plans import rate_intervals, survey, survey_factors
from paceline.sources.tables import read_table


def _s(spark, root):
    return read_table(spark, root, "survey_responses")


def _t(spark, root):
    return read_table(spark, root, "survey_stat")


def treatment_counts(spark, root):
    """Responses per treatment answer."""
    return survey.treatment_counts(_s(spark, root))


def treatment_by_gender(spark, root):
    """Responses per gender answer (as stored) and treatment answer."""
    return survey.treatment_by_gender(_s(spark, root))


def treatment_by_age(spark, root):
    """Responses per raw age answer and treatment answer."""
    return survey.treatment_by_age(_s(spark, root))


def treatment_by_family_history(spark, root):
    """Responses per family-history answer and treatment answer."""
    return survey.treatment_by_family_history(_s(spark, root))


def treatment_by_work_interfere(spark, root):
    """Responses per work-interference answer and treatment answer."""
    return survey.treatment_by_work_interfere(_s(spark, root))


def treatment_by_company_support(spark, root):
    """Cleaned-export rows per support level and treatment answer."""
    return survey.treatment_by_company_support(_t(spark, root))


def treatment_by_consequence(spark, root):
    """Responses per expected mental-health consequence answer and treatment answer."""
    return survey.treatment_by_consequence(_s(spark, root))


def treatment_by_obs_consequence(spark, root):
    """Responses per observed-consequence answer and treatment answer."""
    return survey.treatment_by_obs_consequence(_s(spark, root))


def interference_rate_by_state(spark, root):
    """Per US state, the share whose work is often or sometimes affected."""
    return survey.interference_rate_by_state(_t(spark, root))


def treatment_rate_by_state(spark, root):
    """Per US state, the share who sought treatment."""
    return survey.treatment_rate_by_state(_t(spark, root))


def high_support_rate_by_state(spark, root):
    """Per US state, the share reporting high company support."""
    return survey.high_support_rate_by_state(_t(spark, root))


def survey_state_summary(spark, root):
    """All three state shares and the respondent count in one row per state."""
    return survey.survey_state_summary(_t(spark, root))


def support_share_by_state(spark, root):
    """Count and truncated percent of each support level per state."""
    return survey.support_share_by_state(_t(spark, root))


def consequence_mental_vs_physical(spark, root):
    """Answer counts of the mental and physical health consequence questions."""
    return survey.consequence_mental_vs_physical(_s(spark, root))


def interview_mental_vs_physical(spark, root):
    """Answer counts of the mental and physical health interview questions."""
    return survey.interview_mental_vs_physical(_s(spark, root))


def survey_latest_responses(spark, root):
    """Each respondent's latest submission."""
    return survey.latest_responses(_s(spark, root))


def survey_answer_profile(spark, root):
    """Rows per answer of every question."""
    return survey.survey_answer_profile(_s(spark, root))


def survey_factor_crosstab(spark, root):
    """Respondents per question, answer and treatment, on latest submissions."""
    return survey.survey_factor_crosstab(_s(spark, root))


def survey_answer_changes(spark, root):
    """Per question, resubmitting respondents and how many changed their first answer."""
    return survey.survey_answer_changes(_s(spark, root))


def survey_export_audit(spark, root):
    """Answers and respondents in which the cleaned export departs from the first submissions."""
    return survey.survey_export_audit(_s(spark, root), _t(spark, root))


def survey_treatment_factors(spark, root):
    """Which questions' answers go with seeking treatment, tested on latest submissions."""
    return survey_factors.treatment_factors(_s(spark, root))


def treatment_answer_patterns(spark, root):
    """Answers that at least a tenth of respondents share, and how often those sought treatment."""
    return survey_factors.answer_patterns(_s(spark, root))


def state_share_intervals(spark, root):
    """The shares of every US state, each with the interval that its number of respondents supports."""
    return rate_intervals.state_share_intervals(_t(spark, root))
