"""Reading training-data tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.session import work_dir
from paceline.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    upstream is computed twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
