"""Runners who ran a race together, by their times at every checkpoint.

Two runners can only have been together if they passed halfway and the finish
within seconds of each other. So a year's runners are put into cells by
these two times, and are compared only with those in their own cell or just
across its border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.times import duration_seconds
from paceline.operators.segments import TIME_COLUMNS

#: Width of a cell, in multiples of the allowed gap: wider ones hold more runners, narrower ones are entered more often.
CELL_GAPS = 4


def runners_together(r: DataFrame, seconds: int = 20) -> DataFrame:
    """Pairs of runners who were never more than ``seconds`` apart at a checkpoint of the same race.

    Returns ``year``, ``bib``, ``other_bib`` (the greater of the two),
    ``checkpoints`` (how many both have a readable time for) and
    ``largest_gap`` in seconds. A checkpoint that either has no readable time
    for is passed over, but runners without a halfway or finish time are in no
    pair. Repeated rows count once.

    Both sides of the join come straight from a shuffle, so Spark splits a
    crowded cell among tasks.
    """
    width = CELL_GAPS * seconds + 1

    def cell(time: Column) -> Column:
        return F.floor(time / width)

    def cells_near(time: Column) -> Column:
        return F.explode(F.sequence(cell(time - seconds), cell(time + seconds)))

    times = F.struct(*[duration_seconds(c).cast("int").alias(c) for c in TIME_COLUMNS])
    runners = r.select("year", "bib", times.alias("at")).distinct().where("at.time_half is not null and at.time_total is not null")
    half, finish = F.col("at.time_half"), F.col("at.time_total")
    own = runners.select("*", cell(half).alias("half"), cell(finish).alias("finish"))
    others = runners.select("*", cells_near(half).alias("half")).select("year", "half", cells_near(finish).alias("finish"), F.col("bib").alias("other_bib"), F.col("at").alias("other_at"))
    gaps = [F.abs(F.col(f"at.{c}") - F.col(f"other_at.{c}")) for c in TIME_COLUMNS]
    pairs = own.join(others, ["year", "half", "finish"]).where((F.col("bib") < F.col("other_bib")) & (F.greatest(*gaps) <= seconds))
    seen = sum((gap.isNotNull().cast("int") for gap in gaps), F.lit(0))
    return pairs.select("year", "bib", "other_bib", seen.alias("checkpoints"), F.greatest(*gaps).alias("largest_gap"))
