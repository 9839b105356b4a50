"""Session-level helpers: where a job may write its intermediate state."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors must share.

    Raises an error where the session names none: a folder made up here would
    lie on one machine, and the others could not see it.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return d.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/paceline/{name}-{uuid.uuid4().hex}"


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a stored input: the name, length and modification time of every file.

    Used to key saved artefacts (such as fitted models) to the exact input they
    were built from.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df):
    """Write ``df`` once to the checkpoint folder and return a DataFrame reading it.

    For results that several branches of one plan consume (and that are
    costly to recompute, such as parsed pages): the lineage is cut, every
    branch reads the written copy, and a lost executor does not force a
    recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
