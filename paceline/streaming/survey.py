"""Live respondent counts per country and treatment as submissions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.sources.schemas import SURVEY_RESPONSES
from paceline.streaming.common import numbered_dirs, read_batches, read_stream, run_available, write_batch

LATEST = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("Country", T.StringType()),
        T.StructField("treatment", T.StringType()),
    ]
)


def start_treatment_counts(spark: SparkSession, responses_path: str, out_dir: str, timeout_s: float | None = None):
    """Keep each respondent's latest (Country, treatment) in streaming state.

    A streaming aggregate per ``response_id`` (partial-aggregated before the
    shuffle) holds the greatest (submitted_at, Country, treatment); in update
    mode each batch emits only respondents whose latest answer changed, and
    those changes are appended under their batch id.
    """
    stream = read_stream(spark, SURVEY_RESPONSES, responses_path)
    latest = stream.groupBy("response_id").agg(F.max(F.struct("submitted_at", "Country", "treatment")).alias("_l"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select("response_id", "_l.submitted_at", "_l.Country", "_l.treatment"), f"{out_dir}/latest", batch_id
        )

    writer = latest.writeStream.outputMode("update").foreachBatch(handle)
    return run_available(writer, f"{out_dir}/_checkpoint", timeout_s)


def _latest_per_respondent(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """Each respondent's latest (submitted_at, Country, treatment): the newest
    snapshot plus the change batches after it (up to ``upto`` when given)."""
    changes = read_batches(spark, f"{out_dir}/latest", LATEST)
    snaps = numbered_dirs(spark, f"{out_dir}/snapshots", "upto=", "_SUCCESS")
    if upto is not None:
        snaps = [x for x in snaps if x <= upto]
        changes = changes.where(F.col("batch_id") <= upto)
    if snaps:
        changes = changes.where(F.col("batch_id") > snaps[-1]).drop("batch_id").unionByName(
            spark.read.schema(LATEST).parquet(f"{out_dir}/snapshots/upto={snaps[-1]}")
        )
    latest = changes.groupBy("response_id").agg(F.max(F.struct("submitted_at", "Country", "treatment")).alias("_l"))
    return latest.select("response_id", "_l.submitted_at", "_l.Country", "_l.treatment")


def compact_treatment_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot every respondent's latest answers so later reads skip older change batches."""
    batches = numbered_dirs(spark, f"{out_dir}/latest", "batch_id=", "_SUCCESS")
    if not batches:
        return None
    upto = batches[-1]
    _latest_per_respondent(spark, out_dir, upto).write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={upto}")
    return upto


def current_treatment_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Respondents per (Country, treatment), each counted once with their latest answers."""
    latest = _latest_per_respondent(spark, out_dir).select(F.struct("submitted_at", "Country", "treatment").alias("_l"))
    return latest.groupBy(F.col("_l.Country").alias("Country"), F.col("_l.treatment").alias("treatment")).agg(
        F.count(F.lit(1)).alias("respondents")
    )
