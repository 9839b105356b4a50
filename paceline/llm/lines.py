"""Removing lines that many documents repeat.

Line hashes are kept in sorted runs on levels, each hash in one run only. A new
batch of documents is merge-joined with the runs. Lines not found there are new
and become a run on the lowest level; lines found again are noted beside the
runs. When a level is full, its runs are merged into one on the next, so there
are only ever a few runs, and each hash is rewritten once a level. Whether a
line stays depends on how many documents hold it, in all batches, and which of
them has the largest id. Only lines found again, or often within one batch, are
counted for that.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.tables import stored
from paceline.llm.text_arrays import slices

BLANK = " \t\n\x0b\f\r"


def line_hash(line: str, least: int) -> bytes | None:
    """A 128-bit hash of a line without blanks around it, A-Z in lower case; None if it has under ``least`` characters."""
    line = line.strip(BLANK)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= least else None


@dataclass
class LineRuns:
    """Levelled runs of line hashes: ``line``, in how many documents of its first batch, and the largest ``doc_id`` among them.

    ``levels`` holds the runs of each level, and ``again`` what later batches
    found there, as DataFrames over stored files.
    """

    fan_in: int = 4
    levels: list[list[DataFrame]] = field(default_factory=list)
    again: list[DataFrame] = field(default_factory=list)

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``doc_id``, ``line``, each pair once. A document belongs to one batch."""
        batch = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        runs = [run for level in self.levels for run in level]
        if runs:
            known = reduce(DataFrame.unionByName, runs).toDF("line", "known_docs", "known_last")
            batch = stored(batch.join(known, "line", "left").sortWithinPartitions("line"), "line-batch")
            self.again.append(batch.where(F.col("known_docs").isNotNull()))
            batch = batch.where(F.col("known_docs").isNull()).select("line", "docs", "last_doc")
        else:
            batch = stored(batch.sortWithinPartitions("line"), "line-batch")
        self._put(0, batch)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            merged = reduce(DataFrame.unionByName, full).repartition("line").sortWithinPartitions("line")
            self._put(level + 1, stored(merged, "line-run"))

    def repeated(self, documents: int) -> DataFrame:
        """``line`` and ``last_doc`` of all lines that at least ``documents`` documents hold."""
        often = [run.where(F.col("docs") >= documents) for level in self.levels for run in level]
        if self.again:
            found = reduce(DataFrame.unionByName, self.again).groupBy("line").agg(
                (F.sum("docs") + F.max("known_docs")).alias("docs"), F.greatest(F.max("last_doc"), F.max("known_last")).alias("last_doc")
            )
            often.append(found.where(F.col("docs") >= documents))
        return reduce(DataFrame.unionByName, often).groupBy("line").agg(F.max("last_doc").alias("last_doc"))


def _hashed(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id`` and the distinct hashes of its lines."""

    def run(batches):
        for batch in slices(batches, "text"):
            found = [list({h for line in (text or "").split("\n") if (h := line_hash(line, least))}) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(found, pa.list_(pa.binary()))], ["doc_id", "lines"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lines array<binary>")


def drop_repeated_lines(docs: DataFrame, least: int = 20, documents: int = 3, batches: int = 5, runs: LineRuns | None = None) -> DataFrame:
    """Drop lines of ``least`` characters or more that ``documents`` documents or more hold.

    The document with the largest ``doc_id`` keeps its own. Lines are compared
    without blanks around them, A-Z in lower case. Returns ``doc_id``,
    ``text`` (the other lines, joined again), ``n_lines`` and ``n_dropped``
    for every row. A null or empty text is one empty line. Rows that repeat a
    ``doc_id`` count as documents of their own, and lines of a row without
    ``doc_id`` count, but stay. With the ``runs`` of earlier calls, lines of
    the documents given there count too; what those calls returned stands.
    """
    hashed = stored(_hashed(docs, least).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "lines")
    runs = LineRuns() if runs is None else runs
    for k in range(batches):
        runs.add(hashed.where(F.col("batch") == k).select("doc_id", F.explode("lines").alias("line")))
    # Stored first, because Spark splits a very common line only between two shuffled tables.
    repeated = stored(runs.repeated(documents), "repeated-lines")
    dropped = (
        hashed.select("doc_id", F.explode("lines").alias("line")).join(repeated, "line").where("doc_id < last_doc")
        .groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    )

    def rebuild(batches):
        for batch in slices(batches, "text"):
            texts, counts, gone = [], [], []
            for text, drop in zip(batch["text"].to_pylist(), batch["dropped"].to_pylist()):
                lines, drop = (text or "").split("\n"), set(drop or ())
                kept = [line for line in lines if line_hash(line, least) not in drop] if drop else lines
                texts.append("\n".join(kept))
                counts.append(len(lines))
                gone.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(dropped, "doc_id", "left")
    return joined.mapInArrow(rebuild, "doc_id long, text string, n_lines long, n_dropped long")
