"""Forecast of marathon finish times from what is known at halfway.

A robust linear regression learns, from earlier years, how much longer than
its first half a whole race takes. It sees a runner's half time, the shape of
the splits before it, age and gender, and nothing that is known only later. A
missing value counts as the mean of all runners, and being missing is a
feature of its own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.times import duration_seconds

#: Splits before the half, and the share of the half's distance that each is.
EARLY_SPLITS = {"time_5k": 5 / 21.1, "time_10k": 10 / 21.1, "time_15k": 15 / 21.1, "time_20k": 20 / 21.1}
NUMBERS = ["half_hours", "age", *(f"{c}_share" for c in EARLY_SPLITS)]
FLAGS = ["female", "male", *(f"no_{c}" for c in NUMBERS[1:])]
#: Fewer learning rows than this give a single ratio for all runners, and none at all this one.
LEAST_ROWS, USUAL_RATIO = 200, 2.1


def halfway_features(r: DataFrame) -> DataFrame:
    """What is known of each runner at halfway, for rows with a readable half time.

    Adds ``half_seconds``, the columns ``NUMBERS`` (NULL where unknown) and the
    0/1 columns ``FLAGS`` to the columns of ``r``. A split is told by how far
    it is from an even pace up to the half; one after the half time is unknown.
    """
    half = duration_seconds("time_half")
    rows = r.withColumn("half_seconds", half).where(F.col("half_seconds").isNotNull())
    shares = {
        f"{c}_share": F.when(duration_seconds(c) <= F.col("half_seconds"), F.try_divide(duration_seconds(c), F.col("half_seconds")) - F.lit(even))
        for c, even in EARLY_SPLITS.items()
    }
    rows = rows.withColumns({"half_hours": F.col("half_seconds") / 3600.0, "age": F.col("age").cast("double"), **shares})
    flags = {"female": F.col("gender") == "F", "male": F.col("gender") == "M", **{f"no_{c}": F.col(c).isNull() for c in NUMBERS[1:]}}
    return rows.withColumns({name: F.coalesce(flag, F.lit(False)).cast("double") for name, flag in flags.items()})


def fit_finish_ratio(learning: DataFrame) -> PipelineModel | float:
    """Learn ``ratio``, the finish over the half time, from rows of ``halfway_features``.

    Large errors count less than in least squares, so that a few wrong times
    don't bend the result. A number instead of a model if there are too few rows.
    """
    known = learning.agg(F.count("*").alias("rows"), F.sum("total_seconds").alias("total"), F.sum("half_seconds").alias("half"), *[F.count(c).alias(c) for c in NUMBERS]).first()
    if known["rows"] < LEAST_ROWS:
        return known["total"] / known["half"] if known["half"] else USUAL_RATIO
    numbers = [c for c in NUMBERS if known[c]]  # a column that nobody has can't be filled
    filled = [f"{c}_filled" for c in numbers]
    regression = LinearRegression(featuresCol="features", labelCol="ratio", predictionCol="predicted_ratio", loss="huber", epsilon=1.05, regParam=1e-6, maxIter=60)
    steps = [Imputer(inputCols=numbers, outputCols=filled), VectorAssembler(inputCols=filled + FLAGS, outputCol="features"), regression]
    return Pipeline(stages=steps).fit(learning)


def finish_time_forecast(r: DataFrame, year: int = 2019) -> DataFrame:
    """Forecast the finish time of every row of ``year`` with a readable half time.

    Returns ``bib``, ``half_seconds``, ``actual_seconds`` (NULL if unreadable)
    and ``predicted_seconds``, which is never NULL. Learns from all rows of
    earlier years whose half and finish times are readable.
    """
    rows = halfway_features(r.where(F.col("year") <= year)).withColumn("total_seconds", duration_seconds("time_total"))
    learning = rows.where((F.col("year") < year) & F.col("total_seconds").isNotNull() & (F.col("half_seconds") > 0))
    model = fit_finish_ratio(learning.withColumn("ratio", F.col("total_seconds") / F.col("half_seconds")))
    asked = rows.where(F.col("year") == year)
    if isinstance(model, PipelineModel):
        asked = model.transform(asked)
    else:
        asked = asked.withColumn("predicted_ratio", F.lit(float(model)))
    return asked.select("bib", "half_seconds", F.col("total_seconds").alias("actual_seconds"), (F.col("half_seconds") * F.greatest("predicted_ratio", F.lit(1.0))).alias("predicted_seconds"))
