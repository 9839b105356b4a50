"""Which survey answers go with seeking treatment: tests per question, and patterns of answers.

Both look at each respondent's latest submission. ``NA`` is an answer like any
other; NULL is none.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.relational import union_all
from paceline.plans.survey import latest_responses, survey_factor_crosstab
from paceline.session import materialize
from paceline.sources.schemas import SURVEY_ANSWERS

QUESTIONS = [q for q in SURVEY_ANSWERS if q != "treatment"]
#: Patterns that are made longer in one pass over the respondents.
PASS_PATTERNS = 200_000
#: Respondents in a block that is counted at once.
BLOCK_ROWS = 1 << 16


def chi_square_tail(chi2: float, dof: int) -> float:
    """Probability that a chi-square variable with ``dof`` degrees of freedom is at least ``chi2``."""
    if dof <= 0 or chi2 <= 0:
        return 1.0
    x = chi2 / 2
    # Two degrees more add one term to the tail.
    tail, shape = (math.erfc(math.sqrt(x)), 0.5) if dof % 2 else (math.exp(-x), 1.0)
    while shape < dof / 2:
        tail += math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
        shape += 1
    return min(1.0, tail)


def treatment_factors(s: DataFrame) -> DataFrame:
    """Chi-square test of every question against ``treatment``, and how strong the link is.

    Returns a row per question: ``n``, the respondents who answered both;
    ``chi2`` and ``dof``; ``p_value``; ``adjusted_p``, which allows for the
    number of questions tested (Holm's method); and ``strength`` from 0 to 1
    (Cramer's V), NULL where one of the two has a single answer. Respondents
    are counted once; the tests then run on one row for each pair of answers.
    """
    pairs = survey_factor_crosstab(s).dropna(subset=["answer", "treatment"])
    question = Window.partitionBy("question")
    expected = F.sum("respondents").over(Window.partitionBy("question", "answer")) * F.sum("respondents").over(Window.partitionBy("question", "treatment")) / F.sum("respondents").over(question)
    tests = pairs.withColumn("expected", expected).groupBy("question").agg(
        F.sum("respondents").alias("n"),
        # Pairs that nobody gave add what was expected of them.
        (F.sum((F.col("respondents") - F.col("expected")) ** 2 / F.col("expected") - F.col("expected")) + F.sum("respondents")).alias("sum"),
        F.count_distinct("answer").alias("r"), F.count_distinct("treatment").alias("c"),
    )
    # Questions that nobody answered are listed too.
    tests = s.sparkSession.createDataFrame([(q,) for q in QUESTIONS], "question string").join(tests, "question", "left").fillna(0)
    varied = F.least("r", "c") >= 2
    tests = tests.select(
        "question", "n",
        F.when(varied, F.greatest("sum", F.lit(0.0))).otherwise(0.0).alias("chi2"),
        F.when(varied, (F.col("r") - 1) * (F.col("c") - 1)).otherwise(0).cast("long").alias("dof"),
        F.when(varied, F.least("r", "c") - 1).alias("least"),
    )

    @F.pandas_udf("double")
    def tail(chi2: pd.Series, dof: pd.Series) -> pd.Series:
        return pd.Series([chi_square_tail(x, int(d)) for x, d in zip(chi2, dof)], dtype=float)

    tests = tests.withColumn("p", tail("chi2", "dof"))
    ascending = Window.orderBy("p", "question")  # one row for each question
    scaled = tests.withColumn("scaled", F.least(F.lit(1.0), (len(QUESTIONS) + 1 - F.row_number().over(ascending)) * F.col("p")))
    return scaled.select(
        "question", "n", "chi2", "dof", F.round("p", 6).alias("p_value"),
        F.round(F.max("scaled").over(ascending.rowsBetween(Window.unboundedPreceding, 0)), 6).alias("adjusted_p"),
        F.sqrt(F.try_divide("chi2", F.col("n") * F.col("least"))).alias("strength"),
    )


def _blocks(rows: DataFrame, answers: list[str]) -> DataFrame:
    """Blocks of respondents who were all ``treated`` or all not, with a bit for each of them under every one of ``answers``."""

    def run(batches):
        kept = {True: [], False: []}

        def block(side):
            bits = np.concatenate(kept[side], axis=1)
            kept[side] = []
            return pa.RecordBatch.from_arrays([pa.array([side]), pa.array([[b.tobytes() for b in bits]], pa.list_(pa.binary()))], ["treated", "held"])

        for batch in batches:
            given = batch["items"].flatten()
            number = pc.fill_null(pc.index_in(given, value_set=pa.array(answers, given.type)), -1).to_numpy()
            row = pc.list_parent_indices(batch["items"]).to_numpy()
            held = np.zeros((len(answers), len(batch)), bool)
            held[number[number >= 0], row[number >= 0]] = True
            treated = batch["treated"].to_numpy(zero_copy_only=False)
            for side in kept:
                of_side = held[:, treated == side]
                # Whole words of 64 bits; those at the end that stand for nobody are 0.
                kept[side].append(np.packbits(np.pad(of_side, ((0, 0), (0, -of_side.shape[1] % 64))), axis=1))
                if 8 * sum(b.shape[1] for b in kept[side]) >= BLOCK_ROWS:
                    yield block(side)
        for side in kept:
            if kept[side]:
                yield block(side)

    return rows.select("items", "treated").mapInArrow(run, "treated boolean, held array<binary>")


def _count_longer(blocks: DataFrame, groups: list[tuple[list[int], list[int]]]) -> DataFrame:
    """Who gives each pattern that is made of two from the same group: ``pattern``, ``respondents``, ``treated``.

    The patterns of a group are alike but for their last answer: a group is
    the answers they share, and those last ones in ascending order.
    """

    def run(batches):
        sizes = [len(last) * (len(last) - 1) // 2 for _, last in groups]
        totals = np.zeros((2, sum(sizes)), np.int64)
        for batch in batches:
            for treated, held in zip(batch["treated"].to_pylist(), batch["held"]):
                held = np.stack([np.frombuffer(b.as_buffer(), np.uint64) for b in held.values])
                at = 0
                for shared, last in groups:
                    of_group = held[last]
                    if shared:
                        of_group &= np.bitwise_and.reduce(held[shared])
                    for k in range(len(last) - 1):
                        both = np.bitwise_count(of_group[k] & of_group[k + 1 :]).sum(axis=1, dtype=np.int64)
                        totals[int(treated), at : at + len(both)] += both
                        at += len(both)
        patterns = [[*shared, a, b] for shared, last in groups for k, a in enumerate(last) for b in last[k + 1 :]]
        columns = [pa.array(patterns, pa.list_(pa.int32())), pa.array(totals.sum(axis=0)), pa.array(totals[1])]
        found = pa.RecordBatch.from_arrays(columns, ["pattern", "respondents", "treated"])
        yield found.filter(pc.greater(found["respondents"], 0))

    counts = blocks.mapInArrow(run, "pattern array<int>, respondents long, treated long")
    return counts.groupBy("pattern").agg(F.sum("respondents").alias("respondents"), F.sum("treated").alias("treated"))


def answer_patterns(s: DataFrame, min_share: float = 0.1, questions: list[str] = QUESTIONS) -> DataFrame:
    """Combinations of answers that at least ``min_share`` of all respondents give.

    Returns a row per ``pattern``, written ``question=value & question=value``
    in the order of ``questions``: the number of its ``answers``,
    ``respondents`` who give them all, how many of those were ``treated``, and
    ``lift``, their share of treated over that of everyone (NULL if nobody
    was). Respondents are packed into bits once. Patterns then grow by an answer
    at a time: one can only be frequent if it is so without either of its last
    two answers, so just those are counted, ``PASS_PATTERNS`` patterns in a pass.
    """
    spark = s.sparkSession
    # A number before each answer keeps the questions in order.
    answers = [F.when(F.col(q).isNotNull(), F.concat(F.lit(f"{k:03d}{q}="), F.col(q))) for k, q in enumerate(questions)]
    treated = F.coalesce(F.col("treatment") == "Yes", F.lit(False))
    rows = materialize(latest_responses(s).select(F.array_compact(F.array(*answers)).alias("items"), treated.alias("treated")))
    total, all_treated = rows.agg(F.count("*"), F.count_if("treated")).first()
    least = max(1, math.ceil(min_share * total - 1e-6))
    counts = rows.select(F.explode("items").alias("item"), "treated").groupBy("item").agg(F.count("*").alias("respondents"), F.count_if("treated").alias("treated"))
    single = sorted(counts.where(F.col("respondents") >= least).collect())  # each question has 1 / min_share of them at most
    names = [r["item"] for r in single]
    level = spark.createDataFrame([([k], r["respondents"], r["treated"]) for k, r in enumerate(single)], "pattern array<int>, respondents long, treated long")
    levels, size = [level], len(single)
    blocks = materialize(_blocks(rows, names)) if size > 1 else None
    while size > 1:
        shared = F.slice("pattern", 1, F.size("pattern") - 1).alias("shared")
        groups = level.groupBy(shared).agg(F.array_sort(F.collect_list(F.element_at("pattern", -1))).alias("last")).where(F.size("last") > 1)
        passes = math.ceil(size / PASS_PATTERNS)
        counted = []
        for k in range(passes):
            some = groups.where(F.pmod(F.xxhash64("shared"), F.lit(passes)) == k).collect()
            if some:
                counted.append(_count_longer(blocks, [(list(g["shared"]), list(g["last"])) for g in some]).where(F.col("respondents") >= least))
        if not counted:
            break
        level = materialize(union_all(*counted))
        levels.append(level)
        size = level.count()
    named = union_all(*levels).crossJoin(F.broadcast(spark.createDataFrame([(names,)], "names array<string>")))
    texts = F.transform("pattern", lambda k: F.substring(F.get("names", k), 4, 1 << 30))
    return named.select(
        F.array_join(texts, " & ").alias("pattern"), F.size("pattern").alias("answers"), "respondents", "treated",
        F.try_divide(F.col("treated") / F.col("respondents"), F.lit(all_treated / total if total else None).cast("double")).alias("lift"),
    )
