"""Every version of each crawled race result, with the time it stood.

The stored table holds two kinds of rows: one for each fetch of a page (without
``pos``), and one for each version of a result. With the fetches known, versions
can be taken apart again, so that a fetch older than those already merged
still falls into its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.plans.catalog import RESULT_KEYS, results_from_parsed
from paceline.session import materialize
from paceline.sources.schemas import RESULT_FIELDS
from paceline.sources.sinks import read_keyed, upsert
from paceline.sources.xml_pages import parse_result_pages

VALUES = ["pos", *RESULT_FIELDS]


def _fetched(pages: DataFrame) -> DataFrame:
    """Newly fetched pages as rows of the stored table: each fetch, and each result that it shows."""
    parsed = materialize(parse_result_pages(pages.select("page_id", *RESULT_KEYS, "fetched_at", "body")))
    fetches = parsed.select(*RESULT_KEYS, "page_id", "fetched_at")
    rows = fetches.unionByName(results_from_parsed(parsed, keep=["page_id", "fetched_at"]), allowMissingColumns=True)
    return rows.select(
        *RESULT_KEYS, *VALUES, F.col("fetched_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        "page_id", F.lit(False).alias("merged"),
    )


def _merge(rows: DataFrame) -> DataFrame:
    """Stored and new rows as one history."""
    fetch = F.col("pos").isNull()
    page = Window.partitionBy(*RESULT_KEYS).orderBy("at")
    # Of fetches at the same time, the one with the greatest id counts.
    fetches = materialize(
        rows.where(fetch).groupBy(*RESULT_KEYS, F.col("valid_from").alias("at"))
        .agg(F.max("page_id").alias("winner"), F.max(F.when(F.col("merged"), F.col("page_id"))).alias("before"))
        .withColumns({"number": F.row_number().over(page), "next_at": F.lead("at").over(page)})
    )
    known = F.col("before").eqNullSafe(F.col("winner"))
    old = rows.where(~fetch & F.col("merged")).join(fetches.where(known), RESULT_KEYS).where("at >= valid_from and (valid_to is null or at < valid_to)")
    new = rows.where(~fetch & ~F.col("merged")).join(fetches.where(~known), RESULT_KEYS).where("at = valid_from and page_id = winner")
    shown = old.unionByName(new).select(*RESULT_KEYS, *VALUES, "at", "number", "next_at")
    # Fetches in a row that show the same values have the same difference of their number and their rank.
    run = F.col("number") - F.dense_rank().over(Window.partitionBy(*RESULT_KEYS, *VALUES).orderBy("number"))
    versions = shown.withColumn("run", run).groupBy(*RESULT_KEYS, *VALUES, "run").agg(F.min("at").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to"))
    stored = versions.drop("run").unionByName(fetches.select(*RESULT_KEYS, F.col("at").alias("valid_from"), F.col("winner").alias("page_id")), allowMissingColumns=True)
    return stored.withColumn("merged", F.lit(True))


def merge_result_history(pages: DataFrame, table_dir: str) -> None:
    """Merge fetched result pages into the history stored under ``table_dir``.

    Pages may come in any order and more than once. Only the parts of the table
    that hold one of them are rewritten.
    """
    upsert(pages.sparkSession, table_dir, materialize(_fetched(pages)), RESULT_KEYS, _merge)


def read_result_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per version of a result, valid from ``valid_from`` until before ``valid_to`` (NULL: still).

    The rows valid at a time are what ingesting all pages fetched until then gives.
    """
    stored = read_keyed(spark, table_dir)
    if stored is None:
        texts = ", ".join(f"{name} string" for name in RESULT_FIELDS)
        return spark.createDataFrame([], f"race_id string, event_id string, page_no int, pos int, {texts}, valid_from timestamp_ntz, valid_to timestamp_ntz")
    return stored.where("pos is not null").select(*RESULT_KEYS, *VALUES, "valid_from", "valid_to")
