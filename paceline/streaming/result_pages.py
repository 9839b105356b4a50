"""Continuous ingest of event-result XML pages, and live crawl health counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.relational import latest_per_key
from paceline.plans import catalog
from paceline.sources.schemas import RESULT_FIELDS, RESULT_PAGES
from paceline.sources.xml_pages import page_statuses, parse_result_pages
from paceline.streaming.common import compact, current_inputs, numbered_dirs, read_batches, read_stream, run_available, write_batch

KEYS = ["race_id", "event_id", "page_no"]
FETCHES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("race_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)
RESULTS = T.StructType(
    [T.StructField("page_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("race_id", "event_id")]
    + [T.StructField("page_no", T.IntegerType()), T.StructField("pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RESULT_FIELDS]
)
OUTPUT_COLUMNS = ["race_id", "event_id", "page_no", "pos"] + RESULT_FIELDS


def _process(out_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_result_pages(
            batch.select("page_id", "race_id", "event_id", "page_no", "fetched_at", "body")
        ).persist()
        try:
            write_batch(parsed.select(*[f.name for f in FETCHES.fields]), f"{out_dir}/fetches", batch_id)
            rows = catalog.results_from_parsed(parsed, keep=["page_id"])
            write_batch(rows, f"{out_dir}/records", batch_id)
        finally:
            parsed.unpersist()

    return handle


def start(spark: SparkSession, pages_path: str, out_dir: str, timeout_s: float | None = None):
    """Ingest every result page available under ``pages_path`` and stop (restartable)."""
    stream = read_stream(spark, RESULT_PAGES, pages_path)
    return run_available(stream.writeStream.foreachBatch(_process(out_dir)), f"{out_dir}/_checkpoint", timeout_s)


def _chosen(fetches: DataFrame) -> DataFrame:
    return latest_per_key(fetches.select(*KEYS, "fetched_at", "page_id"), KEYS, ["fetched_at", "page_id"], [])


def current_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Results of the winning fetch of every requested page seen so far."""
    fetches, results = current_inputs(spark, out_dir, FETCHES, RESULTS)
    return results.join(_chosen(fetches).select("page_id"), "page_id", "left_semi").select(*OUTPUT_COLUMNS)


def compact_results(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the current results so later reads skip the batches it covers."""
    return compact(spark, out_dir, FETCHES, RESULTS, _chosen)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    fetches = read_batches(spark, f"{out_dir}/fetches", FETCHES)
    chosen = _chosen(fetches).select("page_id", F.lit(True).alias("_c"))
    j = fetches.join(chosen, "page_id", "left")
    reason = F.when(F.col("_c").isNull(), "superseded").when(F.col("status") == "missing", "missing")
    return j.select("page_id", *KEYS, "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


# ------------------------------------------------------------ crawl health


def start_status_by_hour(
    spark: SparkSession, pages_path: str, out_dir: str, timeout_s: float | None = None,
    parse_partitions: int | None = None,
):
    """Running page counts per (hour, status); no watermark, so late pages still count.

    The aggregate state (one row per hour and status) lives in the
    checkpoint; each batch writes the small complete result as a new version. Pages are
    checked in as many tasks as the arriving files give, or spread over
    ``parse_partitions`` tasks when the source delivers few large files.
    """
    stream = read_stream(spark, RESULT_PAGES, pages_path).select("fetched_at", "body")
    if parse_partitions:
        stream = stream.repartition(parse_partitions)
    statuses = page_statuses(stream, "results", "result")
    # Subtracting keeps the time without a zone; date_trunc would read it in the session's.
    into_hour = F.make_dt_interval(mins=F.minute("fetched_at"), secs=F.expr("extract(SECOND FROM fetched_at)"))
    counts = statuses.select((F.col("fetched_at") - into_hour).alias("hour"), "status").groupBy(
        "hour", "status"
    ).agg(F.count(F.lit(1)).alias("pages"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/status", batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle)
    return run_available(writer, f"{out_dir}/_checkpoint", timeout_s)


def current_status_by_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete version of the counts."""
    schema = T.StructType(
        [T.StructField("hour", T.TimestampNTZType()), T.StructField("status", T.StringType()), T.StructField("pages", T.LongType())]
    )
    done = numbered_dirs(spark, f"{out_dir}/status", "batch_id=", "_SUCCESS")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/status/batch_id={done[-1]}")
