"""How many different runners took part over any span of years, from one small summary a year.

A summary is a sketch of the year's runner keys. Sketches of several years can
be merged, so a runner of several years counts once, and a new year is added
without reading the results of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.keys import runner_key
from paceline.sources.sinks import write_partitioned

#: Two to this power are the registers of a sketch; estimates are then within 5% (standard error 0.8%).
REGISTERS = 14


def add_year_summaries(r: DataFrame, folder: str) -> None:
    """Summarise every year in ``r`` and store it under ``folder``, replacing older summaries of these years."""
    write_partitioned(r.groupBy("year").agg(F.hll_sketch_agg(runner_key(), REGISTERS).alias("runners")), folder)


def read_year_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("runners binary, year int").parquet(folder)


def runners_by_year_span(summaries: DataFrame) -> DataFrame:
    """Estimated number of different runners from ``first_year`` to ``last_year``, for every two years with a summary.

    A summary is counted once for each span that holds its year; there are as
    many rows as pairs of race years.
    """
    years = F.broadcast(summaries.agg(F.collect_set("year").alias("years")))  # one row, bounded by the calendar
    spans = summaries.crossJoin(years).select("year", "runners", F.explode("years").alias("first_year"), "years").where("first_year <= year")
    spans = spans.select("runners", "year", "first_year", F.explode("years").alias("last_year")).where("last_year >= year")
    merged = spans.groupBy("first_year", "last_year").agg(F.hll_union_agg("runners").alias("runners"))
    return merged.select("first_year", "last_year", F.hll_sketch_estimate("runners").cast("double").alias("runners"))
