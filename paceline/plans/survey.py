"""Workplace mental-health survey analyses.

``s`` is the 25-answer survey (``survey_responses``: response_id,
submitted_at and the answers); ``t`` is the cleaned nine-answer export
(``survey_stat``). Answers are compared exactly as stored; ``NA`` is an
ordinary text value and NULL is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.relational import conditional_rate, latest_per_key, share_of_group
from paceline.sources.schemas import SURVEY_ANSWERS


def _count_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("treat_count"))


def treatment_counts(s: DataFrame) -> DataFrame:
    return _count_by(s, "treatment")


def treatment_by_gender(s: DataFrame) -> DataFrame:
    return _count_by(s.select(F.col("Gender").alias("gender"), "treatment"), "gender", "treatment")


def treatment_by_age(s: DataFrame) -> DataFrame:
    return _count_by(s.select(F.col("Age").alias("age"), "treatment"), "age", "treatment")


def treatment_by_family_history(s: DataFrame) -> DataFrame:
    return _count_by(s, "family_history", "treatment")


def treatment_by_work_interfere(s: DataFrame) -> DataFrame:
    return _count_by(s, "work_interfere", "treatment")


def treatment_by_company_support(t: DataFrame) -> DataFrame:
    return _count_by(t, "company_support", "treatment")


def treatment_by_consequence(s: DataFrame) -> DataFrame:
    return _count_by(s, "mental_health_consequence", "treatment")


def treatment_by_obs_consequence(s: DataFrame) -> DataFrame:
    return _count_by(s, "obs_consequence", "treatment")


def us_states(t: DataFrame) -> DataFrame:
    """Rows from the United States with a real state (drops NULL and the text NA)."""
    return t.where((F.col("Country") == "United States") & F.col("state").isNotNull() & (F.col("state") != "NA"))


def _often():
    return F.col("work_interfere").isin("Often", "Sometimes")


def _treated():
    return F.col("treatment") == "Yes"


def _high():
    return F.col("company_support") == "High"


#: Columns of ``survey_state_summary``, and which respondents each one counts.
STATE_SHARES = {"oftensometimespercent": _often, "treatpercent": _treated, "highsupportpercent": _high}


def interference_rate_by_state(t: DataFrame) -> DataFrame:
    return us_states(t).groupBy("state").agg(conditional_rate(_often()).alias("oftensometimespercent"))


def treatment_rate_by_state(t: DataFrame) -> DataFrame:
    return us_states(t).groupBy("state").agg(conditional_rate(_treated()).alias("treatpercent"))


def high_support_rate_by_state(t: DataFrame) -> DataFrame:
    return us_states(t).groupBy("state").agg(conditional_rate(_high()).alias("highsupportpercent"))


def survey_state_summary(t: DataFrame) -> DataFrame:
    """All three state shares in one aggregate (one scan, one shuffle)."""
    return us_states(t).groupBy("state").agg(
        F.count(F.lit(1)).alias("respondents"), *[conditional_rate(matches()).alias(name) for name, matches in STATE_SHARES.items()]
    )


def support_share_by_state(t: DataFrame) -> DataFrame:
    """Count and truncated whole percent of each support level per state.

    Aggregates first, so the window only sees one row per (state, level).
    """
    counts = us_states(t).groupBy("state", "company_support").agg(F.count(F.lit(1)).alias("cnt"))
    return share_of_group(counts, "state", "cnt", "pct")


def _mental_vs_physical(s: DataFrame, mental: str, physical: str, answer: str) -> DataFrame:
    tagged = s.select(
        F.inline(
            F.array(
                F.struct(F.lit("mental").alias("mental_physical"), F.col(mental).alias(answer)),
                F.struct(F.lit("physical").alias("mental_physical"), F.col(physical).alias(answer)),
            )
        )
    )
    return tagged.groupBy("mental_physical", answer).agg(F.count(F.col(answer)).alias("cnt"))


def consequence_mental_vs_physical(s: DataFrame) -> DataFrame:
    """Answer counts of the mental and physical consequence questions; NULL group has cnt 0."""
    return _mental_vs_physical(s, "mental_health_consequence", "phys_health_consequence", "consequence")


def interview_mental_vs_physical(s: DataFrame) -> DataFrame:
    """Answer counts of the mental and physical interview questions; NULL group has cnt 0."""
    return _mental_vs_physical(s, "mental_health_interview", "phys_health_interview", "interview")


def latest_responses(s: DataFrame) -> DataFrame:
    """Each respondent's row with the greatest submitted_at (exact repeats collapse)."""
    cols = s.columns
    out = latest_per_key(s, ["response_id"], ["submitted_at"], [c for c in cols if c not in ("response_id", "submitted_at")])
    return out.select(*cols)


def _answers_long(s: DataFrame, questions, extra=()) -> DataFrame:
    structs = [F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in questions]
    return s.select(*extra, F.inline(F.array(*structs)))


def survey_answer_profile(s: DataFrame) -> DataFrame:
    """Rows per (question, answer) for all 25 questions, in one scan."""
    return _answers_long(s, SURVEY_ANSWERS).groupBy("question", "answer").agg(F.count(F.lit(1)).alias("responses"))


def survey_factor_crosstab(s: DataFrame) -> DataFrame:
    """Respondents per (question, answer, treatment) on each respondent's latest submission."""
    latest = latest_responses(s)
    questions = [q for q in SURVEY_ANSWERS if q != "treatment"]
    long = _answers_long(latest, questions, extra=["treatment"])
    return long.groupBy("question", "answer", "treatment").agg(F.count(F.lit(1)).alias("respondents"))


def survey_answer_changes(s: DataFrame) -> DataFrame:
    """Per question: respondents who resubmitted, and how many changed the answer
    they first gave (NULL compared as a value).

    One aggregate per respondent keeps the first and the latest submission
    (``min``/``max`` over structs led by ``submitted_at``, reduced before the
    shuffle), then one ``inline`` compares all 25 answers in a single pass.
    """
    answers = [F.col(q) for q in SURVEY_ANSWERS]
    per = s.groupBy("response_id").agg(
        F.min(F.struct(F.col("submitted_at"), *answers)).alias("_first"),
        F.max(F.struct(F.col("submitted_at"), *answers)).alias("_last"),
    ).where(F.col("_first.submitted_at") < F.col("_last.submitted_at"))
    pairs = per.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(q).alias("question"), (~F.col(f"_first.{q}").eqNullSafe(F.col(f"_last.{q}"))).alias("_changed"))
                    for q in SURVEY_ANSWERS
                ]
            )
        )
    )
    return pairs.groupBy("question").agg(
        F.count(F.lit(1)).alias("resubmitters"), F.count_if("_changed").alias("changed")
    )


EXPORTED_ANSWERS = ["Country", "state", "family_history", "treatment", "work_interfere", "mental_health_consequence"]


def survey_export_audit(s: DataFrame, t: DataFrame) -> DataFrame:
    """Where the cleaned export ``t`` departs from what respondents first submitted in ``s``.

    One row for each answer that differs (``changed``), and one for each
    respondent that only one table has (``not_exported``, ``not_submitted``).
    NULL equals NULL and differs from any text.
    """
    answers = F.struct(*[F.col(q) for q in EXPORTED_ANSWERS])
    first = s.groupBy("response_id").agg(F.min_by(answers, "submitted_at").alias("first"))
    exported = t.select("response_id", answers.alias("exported")).distinct()
    both = first.join(exported, "response_id", "full")
    alone = F.when(F.col("exported").isNull(), "not_exported").when(F.col("first").isNull(), "not_submitted")

    def finding(problem, question, submitted, value):
        return F.struct(problem.alias("problem"), question.cast("string").alias("question"), submitted.alias("submitted"), value.alias("exported"))

    none = F.lit(None).cast("string")
    changed = F.array(*[finding(F.lit("changed"), F.lit(q), F.col(f"first.{q}"), F.col(f"exported.{q}")) for q in EXPORTED_ANSWERS])
    differ = F.filter(changed, lambda x: ~x["submitted"].eqNullSafe(x["exported"]))
    return both.select("response_id", F.inline(F.when(alone.isNotNull(), F.array(finding(alone, none, none, none))).otherwise(differ)))
