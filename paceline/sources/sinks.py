"""Writers: CSV exports, comma-terminated text lines, partitioned tables and
keyed tables that are merged bucket by bucket."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.relational import latest_per_key
from paceline.session import materialize, path_exists


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """CSV with a header row, quoting fields that need it; no index column.

    Leading and trailing blanks are written as they are (Spark's CSV writer
    trims them unless told not to).
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def delimited_lines(df: DataFrame, trailing_comma: bool = True) -> DataFrame:
    """One ``value`` line per row: fields joined by commas, NULL as '', each
    field followed by a comma when ``trailing_comma`` (``a, NULL, c`` -> ``a,,c,``).

    Nothing is quoted, so text fields should be cleaned of commas first.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    line = F.concat_ws(",", *fields)
    if trailing_comma:
        line = F.concat(line, F.lit(","))
    return df.select(line.alias("value"))


def write_delimited(df: DataFrame, path: str, trailing_comma: bool = True) -> None:
    """Overwrite ``path`` with headerless, unquoted comma-terminated lines."""
    delimited_lines(df, trailing_comma).write.mode("overwrite").text(path)


def write_partitioned(df: DataFrame, path: str, by: str = "year", replace_only_written: bool = True) -> None:
    """Write a table partitioned by ``by``.

    With ``replace_only_written`` the overwrite is dynamic: only partitions
    present in ``df`` are replaced, and each is swapped in at job commit, so
    a failed run leaves every partition as it was.
    """
    mode = "dynamic" if replace_only_written else "static"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(by).parquet(path)


#: Buckets of a keyed table, its partitions. Stored tables depend on this number.
KEY_BUCKETS = 64


def read_keyed(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The rows of a keyed table, or None if nothing was merged into it yet."""
    return spark.read.parquet(table_dir).drop("key_bucket") if path_exists(spark, table_dir) else None


def upsert(spark: SparkSession, table_dir: str, fresh: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``fresh`` rows into a table partitioned by a hash of ``keys``, rewriting only the partitions they fall into.

    ``merge`` turns stored and fresh rows together into one row per key, with
    the columns of ``fresh``. The merged rows are written to the session's
    checkpoint folder first, because they replace files that they come from.
    A DataFrame over the table that was made before a merge must be made anew.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).cast("int")
    touched = [r[0] for r in fresh.select(bucket).distinct().collect()]  # one row a bucket
    if not touched:
        found = read_keyed(spark, table_dir)
        return fresh if found is None else found
    rows = fresh
    if path_exists(spark, table_dir):
        stored = spark.read.schema(T.StructType([*fresh.schema.fields, T.StructField("key_bucket", T.IntegerType())])).parquet(table_dir)
        rows = stored.where(F.col("key_bucket").isin(touched)).drop("key_bucket").unionByName(fresh)
    merged = materialize(merge(rows).select(*fresh.columns).withColumn("key_bucket", bucket).hint("rebalance", "key_bucket"))
    write_partitioned(merged, table_dir, "key_bucket")
    return read_keyed(spark, table_dir)


def upsert_latest(
    spark: SparkSession, table_dir: str, fresh: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``fresh`` rows into a keyed table: per key the row greatest in ``order`` survives."""
    return upsert(spark, table_dir, fresh, keys, lambda rows: latest_per_key(rows, list(keys), list(order), [c for c in rows.columns if c not in keys]))
