"""Live reports of events whose result pages stopped arriving too early.

The crawl's clock is the newest fetch of any page, so an event is reported
when others have gone on long enough without it. The state of each event lives
in the stream's checkpoint. Every batch writes the events that are stalled now,
and what changed against the batch before: new reports and withdrawn ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.sources.schemas import RESULT_PAGES
from paceline.sources.xml_pages import page_statuses
from paceline.streaming.common import numbered_dirs, read_batches, read_stream, run_available, write_batch

EVENT = ["race_id", "event_id"]
STALLED = "race_id string, event_id string, last_fetched_at timestamp_ntz, pages long"
#: Page numbers that one row of state may hold.
BUCKET_PAGES = 1024


def _newest(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Stalled events as of the newest batch, or the newest one before ``before``."""
    done = [n for n in numbered_dirs(spark, f"{out_dir}/stalled", "batch_id=", "_SUCCESS") if before is None or n < before]
    return spark.read.schema(STALLED).parquet(f"{out_dir}/stalled/batch_id={done[-1]}") if done else spark.createDataFrame([], STALLED)


def _report(out_dir: str, silence_hours: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.groupBy(*EVENT).agg(
            F.max("last_fetched_at").alias("last_fetched_at"), F.sum("pages").alias("pages"), F.bool_or("finished").alias("finished")
        ).persist()
        try:
            clock = F.lit(str(events.agg(F.max("last_fetched_at")).first()[0])).try_cast("timestamp_ntz")
            silent = F.col("last_fetched_at") + F.make_dt_interval(hours=F.lit(silence_hours)) < clock
            write_batch(events.where(~F.col("finished") & silent).drop("finished"), f"{out_dir}/stalled", batch_id)
        finally:
            events.unpersist()
        now, before = _newest(spark, out_dir), _newest(spark, out_dir, batch_id)
        silence = [*EVENT, "last_fetched_at"]
        reported = now.join(before, silence, "left_anti").withColumn("report", F.lit("stalled"))
        withdrawn = before.join(now, silence, "left_anti").withColumn("report", F.lit("withdrawn"))
        write_batch(reported.unionByName(withdrawn), f"{out_dir}/reports", batch_id)

    return handle


def start(
    spark: SparkSession, pages_path: str, out_dir: str, silence_hours: int = 24, timeout_s: float | None = None,
    parse_partitions: int | None = None,
):
    """Take in every result page available under ``pages_path``, report, and stop (restartable).

    An event is stalled if none of its fetches was an empty page, which ends
    every complete crawl, and its newest fetch lies more than ``silence_hours``
    before the newest of all. Pages may arrive late by any time. They are
    checked in as many tasks as the arriving files give, or in ``parse_partitions``.
    """
    stream = read_stream(spark, RESULT_PAGES, pages_path).select(*EVENT, "page_no", "fetched_at", "body")
    if parse_partitions:
        stream = stream.repartition(parse_partitions)
    fetches = page_statuses(stream, "results", "result")
    # Page numbers are kept in buckets, so that no event's state grows without bound in one row.
    state = fetches.groupBy(*EVENT, F.floor(F.col("page_no") / BUCKET_PAGES).alias("bucket")).agg(
        F.max("fetched_at").alias("last_fetched_at"), F.size(F.collect_set("page_no")).alias("pages"),
        F.bool_or(F.col("status") == "empty").alias("finished"),
    )
    writer = state.writeStream.outputMode("complete").foreachBatch(_report(out_dir, silence_hours))
    return run_available(writer, f"{out_dir}/_checkpoint", timeout_s)


def current_stalled_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The events that are stalled now: newest fetch and number of different pages fetched."""
    return _newest(spark, out_dir)


def reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """All reports so far, by ``batch_id``: each silence once as ``stalled``, and as ``withdrawn`` when it ended."""
    schema = spark.createDataFrame([], f"{STALLED}, report string").schema
    return read_batches(spark, f"{out_dir}/reports", schema)
