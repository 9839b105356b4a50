"""Short codes for vectors, by a codebook for each part of them.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position. Codebooks are fitted by
Lloyd's method. Between rounds every part keeps its entry and its exact
distance to it. If that entry stayed where it was, only entries that moved can
be nearer, and only those are compared; the other parts look at all entries.
All arithmetic is on whole numbers, so results don't depend on how rows are
spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.tables import stored

#: Labels that hold a larger share of all rows than one in so many are joined by broadcast; there are at most so many.
FREQUENT = 10_000


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to each entry, all of them whole numbers."""
    most = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * vectors.shape[1] * float(most) ** 2 < 2**53:  # no sum is rounded in double precision
        a, b = vectors.astype(float), entries.astype(float)
        return (np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T).astype(np.int64)
    return np.stack([np.square(vectors - entry).sum(axis=1) for entry in entries], axis=1)


def assign(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each part, the lower-numbered of equals, and its distance.

    ``codes`` and ``errors`` are those of the round before, and ``moved`` says
    which entries have changed since.
    """
    codes, errors = codes.copy(), errors.copy()
    lost = np.flatnonzero(moved[codes])
    if len(lost):
        found = squared_distances(parts[lost], book)
        codes[lost] = found.argmin(axis=1)
        errors[lost] = found.min(axis=1)
    rest, active = np.setdiff1d(np.arange(len(parts)), lost, assume_unique=True), np.flatnonzero(moved)
    if len(rest) and len(active):
        found = squared_distances(parts[rest], book[active])
        entry, error = active[found.argmin(axis=1)], found.min(axis=1)
        nearer = (error < errors[rest]) | ((error == errors[rest]) & (entry < codes[rest]))
        codes[rest[nearer]], errors[rest[nearer]] = entry[nearer], error[nearer]
    return codes, errors


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Assign all parts of ``vector`` anew: ``code`` (a byte for each part) and ``errors``."""
    count, _, width = books.shape

    def run(batches):
        for batch in batches:
            if len(batch):
                parts = _matrix(batch["vector"]).reshape(len(batch), count, width)
                codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), count).astype(np.int64)
                errors = _matrix(batch["errors"])
                new = [assign(parts[:, k], books[k], moved[k], codes[:, k], errors[:, k]) for k in range(count)]
                codes = np.stack([c for c, _ in new], axis=1).astype(np.uint8)
                errors = np.stack([e for _, e in new], axis=1)
                columns = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(errors), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["vector"], *columns], ["vec_id", "label", "vector", "code", "errors"])

    return rows.select("vec_id", "label", "vector", "code", "errors").mapInArrow(run, rows.schema)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of its parts, rounded down. Entries without parts stay."""
    count, entries, width = books.shape

    def run(batches):
        sums = np.zeros((count, entries, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                parts = _matrix(batch["vector"]).reshape(len(batch), count, width)
                codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), count)
                for k in range(count):
                    np.add.at(sums[k, :, :width], codes[:, k], parts[:, k])
                    sums[k, :, width] += np.bincount(codes[:, k], minlength=entries)
        used = np.flatnonzero(sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    totals = rows.select("vector", "code").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    found = totals.toPandas()  # at most one row for each number in the codebooks, and one for each entry
    sums = np.zeros(count * entries * (width + 1), np.int64)
    sums[found["place"]] = found["total"]
    sums = sums.reshape(count, entries, width + 1)
    rows_of = sums[:, :, width:]
    return np.where(rows_of > 0, sums[:, :, :width] // np.maximum(rows_of, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Replace each vector by ``parts`` entry numbers of one byte; returns the rows, and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    left out. Components times ``scale`` are rounded down to whole numbers.
    Codebooks begin as the parts of the vectors with the smallest ``vec_id``,
    at most ``entries`` (256 is the most a byte can number), and are fitted
    to all vectors. Rows are ``vec_id``, ``label``, ``code`` and ``error``, the
    squared distance between a vector and what its code stands for, in units
    of 1 / ``scale``.

    Vectors that are null or hold a null or non-finite number are dropped, and
    so are those of another length than most. Repeated rows are coded like any
    other. The length must be a multiple of ``parts``. Codebooks are an array
    by part, entry and position; it has no entries if no vector is left.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>")).where(real & (F.size("embedding") > 0))
    size = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = size["n"] if size else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    rows = good.where(F.size("embedding") == length).select(
        "vec_id", "label", whole.alias("vector"), F.lit(bytes(parts)).alias("code"), F.array_repeat(F.lit(0).cast("long"), parts).alias("errors")
    )
    first = rows.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1 if first else 1).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds if first else 0):
        rows = stored(_assigned(rows, books, moved), "vector-codes")
        fitted = _means(rows, books)
        moved, books = (fitted != books).any(axis=2), fitted
    if first:
        rows = _assigned(rows, books, moved)
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, x: total + x)
    return rows.select("vec_id", "label", "code", error.alias("error")), books


def with_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with the same ``key``, nulls together.

    Rows of frequent keys meet their sum by broadcast, so no task gets all of
    them; the rest is joined by shuffle. ``rows`` is read several times.
    """
    sums = rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name), F.count("*").alias("_rows"))
    least = rows.count() / FREQUENT
    often = F.broadcast(sums.where(F.col("_rows") > least).drop("_rows"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    seldom = rows.join(often, same, "left_anti").join(sums.where(F.col("_rows") <= least).drop("_rows"), same)
    return rows.join(often, same).unionByName(seldom).drop("_key")
