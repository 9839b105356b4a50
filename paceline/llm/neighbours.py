"""Nearest neighbours by cosine, with an adaptive scan of dimensions.

Unit vectors are dealt to lists around centroids, and a query probes the lists
whose centroids are nearest. Within a list, vectors are turned by a random
rotation and lie in blocks of columns. After each block the partial distance
of a candidate is tested: if it could hardly belong to a vector near enough,
the candidate is given up, so that most are never read to the end. What is
left is measured exactly, on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.tables import stored

#: Vectors that centroids are fitted to, lists, and the share of lists that a query probes.
SAMPLE_ROWS, LISTS, PROBED = 10_000, 32, 0.8
#: Columns in a block, and how sure the test is (larger: fewer candidates are given up).
BLOCK, SURENESS = 16, 1.0
#: Vectors and queries of a list that meet in one group, about.
GROUP_VECTORS, GROUP_QUERIES = 4096, 256


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for each ``size``."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in double precision; scaled first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def fit_centroids(vectors: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means."""
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:lists]]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centroids)
    return centroids


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Pairs (query, vector) of unit vectors that may be among the query's ``k`` nearest here.

    The first vectors are read whole and set each query's limit. The others
    come in portions, each four times as large as all before. They are read
    block by block, only as long as the test lets them, and what is left of a
    portion tightens the limits for the next. Also returns the share of all
    columns that was read.
    """
    size, turn = queries.shape[1], rotation(queries.shape[1])
    near, far = queries @ turn, vectors @ turn
    done = min(len(vectors), max(4 * k, 64))
    best = 2 - 2 * near @ far[:done].T
    q, v = np.nonzero(best <= (np.partition(best, k - 1, axis=1)[:, k - 1, None] if done > k else np.inf) + 1e-9)
    pairs, columns_read = [(q, v)], best.size * size
    while done < len(far):
        best = np.partition(best, k - 1, axis=1)[:, :k]
        limit, portion = best.max(axis=1), far[done : 5 * done]
        asked, found, partial = np.repeat(np.arange(len(near)), len(portion)), np.tile(np.arange(len(portion)), len(near)), None
        for at in range(0, size, BLOCK):
            columns, read = slice(at, at + BLOCK), min(at + BLOCK, size)
            columns_read += len(asked) * (read - at)
            if at == 0:
                a, b = near[:, columns], portion[:, columns]
                partial = (np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1)[None] - 2 * a @ b.T).ravel()
            else:
                partial += np.square(near[asked, columns] - portion[found, columns]).sum(axis=1)
            # The fewer columns are unread, the less the whole distance can differ from the estimate.
            slack = (1 + SURENESS * np.sqrt((1 - read / size) / read)) ** 2
            stay = partial * size / read <= limit[asked] * slack + 1e-9
            asked, found, partial = asked[stay], found[stay], partial[stay]
        pairs.append((asked, found + done))
        whole = np.full((len(near), len(portion)), np.inf)
        whole[asked, found] = partial
        best, done = np.concatenate([best, whole], axis=1), done + len(portion)
    q, v = (np.concatenate(side) for side in zip(*pairs))
    return q, v, columns_read / (len(near) * len(far) * size)


def _best(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    return frame.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, lists: int = LISTS, probed: float = PROBED) -> DataFrame:
    """The ``k`` vectors nearest to each query, itself aside, by cosine.

    Both tables have ``vec_id`` and ``embedding``, and queries are among the
    vectors. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties by smaller ``vec_id``. Vectors that are null, all zero, or hold a null
    or non-finite number take no part, nor do those without ``vec_id`` or of
    another length than most. Equal vectors are searched once: at most ``k``
    + 1 of them, those with the smallest ids, can be in a result. Centroids
    are fitted to at most ``SAMPLE_ROWS`` different vectors; all vectors are
    indexed. With fewer than ``lists`` * ``k`` different vectors, all lists
    are probed.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("vec_id").isNotNull() & real & F.exists("embedding", lambda x: x != 0))

    result = "query_id long, rank int, vec_id long, score double"
    good = usable(vectors)
    size = good.groupBy(F.size("embedding").alias("n")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct(F.xxhash64("embedding")).alias("kinds")
    ).orderBy(F.desc("rows"), "n").first()
    if size is None:
        return spark.createDataFrame([], result)
    of_size = F.size("embedding") == size["n"]
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = good.where(of_size).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    asked = usable(queries).where(of_size).distinct()
    # Drawn by a hash of the vector, so that a frequent one counts once.
    draw = F.xxhash64("embedding")
    drawn = good.where(of_size & (F.pmod(draw, F.lit(size["kinds"])) < 1.2 * SAMPLE_ROWS)).select("embedding").distinct()
    sample = drawn.orderBy(draw, "embedding").limit(SAMPLE_ROWS).toPandas()
    centroids = fit_centroids(unit(np.stack(sample["embedding"])), lists)
    few = len(sample) < lists * k  # some lists may then hold less than k vectors
    probes = len(centroids) if few else max(1, round(probed * len(centroids)))

    def deal(most: int):
        def run(batches):
            for batch in batches:
                if len(batch):
                    data = unit(batch["embedding"].values.to_numpy()[batch["embedding"].offsets[0].as_py() :][: len(batch) * size["n"]].reshape(len(batch), -1))
                    lists = np.argsort(-(data @ centroids.T), axis=1, kind="stable")[:, :most]
                    yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], pa.array(list(lists), pa.list_(pa.int64()))], ["vec_id", "embedding", "lists"])

        return run

    schema = "vec_id long, embedding array<double>, lists array<long>"
    indexed = stored(distinct.select("vec_id", "embedding").mapInArrow(deal(1), schema).select("vec_id", "embedding", F.col("lists")[0].alias("list")), "vectors")
    classes = asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding")
    probing = stored(classes.mapInArrow(deal(probes), schema).select("vec_id", "embedding", F.explode("lists").alias("list")), "queries")

    # Both sides of a list are cut into parts, and each pair of parts is a group of its own.
    parts = indexed.groupBy("list").agg(F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("v")).join(
        probing.groupBy("list").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("q")), "list"
    )
    parts = F.broadcast(parts)  # a row for each list

    def part(own: str, other: str):
        mine, every = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return "vec_id", "embedding", "list", mine, every

    left, right = indexed.join(parts, "list").select(*part("v", "q")), probing.join(parts, "list").select(*part("q", "v"))

    def search(candidates, wanted):
        if not len(candidates) or not len(wanted):
            return pd.DataFrame({"query": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        candidates = candidates.sort_values("vec_id")
        a, b = unit(np.stack(wanted["embedding"])), unit(np.stack(candidates["embedding"]))
        q, v, _ = scan(a, b, min(k + 1, len(b)))
        found = pd.DataFrame({"query": wanted["vec_id"].to_numpy()[q], "vec_id": candidates["vec_id"].to_numpy()[v], "score": (a[q] * b[v]).sum(axis=1)})
        return _best(found, k + 1)

    found = left.groupBy("list", "v", "q").cogroup(right.groupBy("list", "v", "q")).applyInPandas(search, "query long, vec_id long, score double")
    order = [F.desc("score"), F.col("vec_id")]
    top = found.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("n") <= k + 1)
    members = asked.join(classes.withColumnRenamed("vec_id", "query"), "embedding").select(F.col("vec_id").alias("query_id"), "query")
    ranked = members.join(top, "query").where("query_id != vec_id")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
