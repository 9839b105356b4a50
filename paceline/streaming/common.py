"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``folder/batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All committed micro-batch rows of ``folder`` (empty when there are none yet)."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(folder)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def run_available(stream_writer, checkpoint: str, timeout_s: float | None = None):
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder of files, or over one stored file.

    A single file is watched through its folder with a file-name filter, so
    later files of the same name pattern are picked up too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def numbered_dirs(spark: SparkSession, folder: str, prefix: str, marker: str) -> list[int]:
    """Numbers N of ``folder/<prefix>N`` directories that contain ``marker``."""
    jvm, p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), marker)):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The newest committed snapshot: its rows folder, written last, is complete."""
    done = numbered_dirs(spark, f"{out_dir}/snapshots", "upto=", "rows/_SUCCESS")
    return done[-1] if done else None


def current_inputs(spark: SparkSession, out_dir: str, fetch_schema, row_schema):
    """(fetches, rows) as of now: the newest snapshot plus every batch after it.

    Batches at or below the snapshot are skipped by partition pruning on
    ``batch_id``, so reads stay proportional to the snapshot and the recent
    batches rather than to the whole history.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    fetches = read_batches(spark, f"{out_dir}/fetches", fetch_schema)
    rows = read_batches(spark, f"{out_dir}/records", row_schema)
    snap = latest_snapshot(spark, out_dir)
    if snap is None:
        return fetches, rows

    def with_id(schema):
        return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    snap_f = spark.read.schema(with_id(fetch_schema)).parquet(f"{out_dir}/snapshots/upto={snap}/fetches")
    snap_r = spark.read.schema(with_id(row_schema)).parquet(f"{out_dir}/snapshots/upto={snap}/rows")
    recent_f = fetches.where(F.col("batch_id") > snap)
    recent_r = rows.where(F.col("batch_id") > snap)
    return snap_f.unionByName(recent_f), snap_r.unionByName(recent_r)


def compact(spark: SparkSession, out_dir: str, fetch_schema, row_schema, choose) -> int | None:
    """Write a snapshot of the winning fetches and their rows up to the newest batch.

    ``choose(fetches)`` returns the winning ``page_id`` values. A later
    fetch can still beat a snapshot winner, so the snapshot keeps the
    winners' metadata; superseded fetches and their rows are left out. The
    rows folder is written last and marks the snapshot as committed.
    """
    from pyspark.sql import functions as F

    batches = numbered_dirs(spark, f"{out_dir}/fetches", "batch_id=", "_SUCCESS")
    if not batches:
        return None
    upto = batches[-1]
    fetches, rows = current_inputs(spark, out_dir, fetch_schema, row_schema)
    fetches = fetches.where(F.col("batch_id") <= upto)
    rows = rows.where(F.col("batch_id") <= upto)
    winners = choose(fetches).select("page_id")
    base = f"{out_dir}/snapshots/upto={upto}"
    fetches.join(winners, "page_id", "left_semi").write.mode("overwrite").parquet(f"{base}/fetches")
    rows.join(winners, "page_id", "left_semi").write.mode("overwrite").parquet(f"{base}/rows")
    return upto
