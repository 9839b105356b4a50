"""Continuous ingest of fetched marathon HTML pages into the results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.plans import marathon_ingest as mi
from paceline.sources.schemas import MARATHON_PAGES, MARATHON_RESULTS
from paceline.streaming.common import compact, current_inputs, read_batches, read_stream, run_available, write_batch

FETCHES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("problem", T.StringType()),
    ]
)
RECORDS = T.StructType([T.StructField("page_id", T.LongType())] + list(MARATHON_RESULTS.fields))


def _process(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        fetches = batch.select("page_id", "year", "page_no", "fetched_at", mi.page_problem(F.col("body")).alias("problem"))
        write_batch(fetches, f"{out_dir}/fetches", batch_id)
        records = mi.conform_results(
            mi.name_cells(mi.raw_records(batch, chosen_only=False), keep=["page_id"]), keep=["page_id"]
        )
        write_batch(records, f"{out_dir}/records", batch_id)

    return handle


def start(spark: SparkSession, pages_path: str, out_dir: str, timeout_s: float | None = None):
    """Ingest every page available under ``pages_path`` and stop (restartable)."""
    stream = read_stream(spark, MARATHON_PAGES, pages_path)
    return run_available(stream.writeStream.foreachBatch(_process(out_dir)), f"{out_dir}/_checkpoint", timeout_s)


def current_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The results table as of the last committed batch: records of the winning fetch per page."""
    fetches, records = current_inputs(spark, out_dir, FETCHES, RECORDS)
    chosen = mi.latest_fetches(fetches).select("page_id")
    return records.join(chosen, "page_id", "left_semi").select(*[f.name for f in MARATHON_RESULTS.fields])


def compact_results(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the current table so later reads skip the batches it covers."""
    return compact(spark, out_dir, FETCHES, RECORDS, mi.latest_fetches)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fetches that contribute nothing, with the reason."""
    fetches = read_batches(spark, f"{out_dir}/fetches", FETCHES)
    chosen = mi.latest_fetches(fetches).select("page_id", F.lit(True).alias("_c"))
    j = fetches.join(chosen, "page_id", "left")
    reason = F.when(F.col("_c").isNull(), "superseded").otherwise(F.col("problem"))
    return j.select("page_id", "year", "page_no", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())
