"""Sorting results into pacing styles by the shape of their segment paces."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.segments import RACE_KM, SEGMENTS_NO_HALF, TIME_COLUMNS, segment_struct, with_split_seconds
from paceline.session import materialize


def pacing_profile() -> Column:
    """The nine segment paces over the even pace, of rows ``with_split_seconds``; NULL if one isn't above 0."""
    paces = [segment_struct(s)["pace"] for s in SEGMENTS_NO_HALF]
    known = F.forall(F.array(*paces), lambda pace: F.coalesce(pace > 0, F.lit(False)))
    return F.when(known, F.array(*[pace / (F.col("_s_time_total") / F.lit(RACE_KM)) for pace in paces]))


def fit_styles(profiles: DataFrame, styles: int, starts: int) -> np.ndarray:
    """Mean profiles of the best of ``starts`` k-means fits, the one that finishes fastest for its pace first."""
    different = profiles.select("profile").distinct().limit(styles + 1).collect()
    if len(different) <= styles:
        means = np.array([row["profile"] for row in different])
    else:
        points = profiles.select(array_to_vector("profile").alias("features"))
        fits = (KMeans(k=styles, seed=seed, maxIter=300, tol=1e-6).fit(points) for seed in range(starts))
        means = np.array(min(fits, key=lambda fit: fit.summary.trainingCost).clusterCenters())
    return means[np.argsort(means[:, -1], kind="stable")]


def pacing_styles(r: DataFrame, styles: int = 4, starts: int = 4) -> DataFrame:
    """Divide all results into ``styles`` groups of similar pacing.

    Returns ``year``, ``bib``, ``profile`` and ``style``, numbered from 1 for
    those who finish fastest for their pace. Results that lack a segment pace
    have neither profile nor style. With fewer different profiles than
    ``styles``, each is a style of its own.
    """
    rows = with_split_seconds(r.select("year", "bib", *TIME_COLUMNS).distinct()).select("year", "bib", pacing_profile().alias("profile"))
    # Sorted, because the fit draws its first means by position.
    rows = materialize(rows.repartition("year", "bib").sortWithinPartitions("year", "bib"))
    known = rows.where(F.col("profile").isNotNull())
    if known.isEmpty():
        return rows.withColumn("style", F.lit(None).cast("int"))
    distances = [
        F.struct(sum((F.col("profile")[i] - F.lit(float(x))) ** 2 for i, x in enumerate(mean)).alias("distance"), F.lit(style).alias("style"))
        for style, mean in enumerate(fit_styles(known, styles, starts), 1)
    ]
    nearest = F.array_min(F.array(*distances))["style"]
    return rows.withColumn("style", F.when(F.col("profile").isNotNull(), nearest))
