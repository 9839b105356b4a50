"""Near-duplicate documents by one-permutation MinHash.

Each text becomes a set of word shingles. One hash per shingle fills a row of
bins with the smallest hash that falls into each (one-permutation hashing); a
bin left empty borrows from a full one that it picks at random, the same way
for every text (optimal densification). Runs of bins form bands, and texts
that agree on a band are candidates. In every band bucket each text is tied to
the bucket's smallest id only, so candidate edges number at most one per text
and band. The clusters that these stars form are then compared on full
shingle sets, in blocks of bounded size, so that every link counts even where
the centre of a star is not itself similar enough.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.graph import connected
from paceline.llm.tables import stored
from paceline.llm.text_arrays import LOWER, SPACES, mix, shingles, slices, span_hashes, text_bytes, word_spans

#: Bins to a band, and the chance of missing a pair just at the threshold.
BAND_ROWS, MISS = 6, 1e-6
#: Texts and shingles that one block of a cluster holds on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 128, 1 << 18


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    data, starts = text_bytes(batch["text"])
    data = LOWER[data]
    begin, end, words = word_spans(data, starts, ~SPACES)
    hashes = span_hashes(data, begin, end)
    return [shingles(hashes[words[i] : words[i + 1]], size) for i in range(len(batch))]


def donors(bins: int) -> np.ndarray:
    """Row j: how early the bin j, if empty, would pick each other bin."""
    order = np.argsort(mix(np.arange(bins * bins, dtype=np.uint64).reshape(bins, bins) + np.uint64(1)), axis=1)
    return np.argsort(order, axis=1).astype(np.int32)


def signature(sorted_hashes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, empty bins filled from the full ones they pick."""
    bins = len(picks)
    where = (sorted_hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    firsts = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]]))
    full = where[firsts].astype(np.int64)
    out = np.zeros(bins, np.uint64)
    out[full] = sorted_hashes[firsts]
    if len(full) < bins:
        empty = np.setdiff1d(np.arange(bins), full, assume_unique=True)
        out[empty] = out[full[np.argmin(picks[np.ix_(empty, full)], axis=1)]]
    return out


def _digest(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set, digest_size=16).digest()


def sketch(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Per document: a hash of the text, shingle count, a digest of the shingle set, and a hash for each band."""

    def run(batches):
        picks = donors(bands * BAND_ROWS)
        for batch in slices(batches, "text"):
            sets = _sets(batch, words)
            full = [s for s in sets if len(s)]
            keys = np.zeros((len(full), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            if full:
                rows = np.stack([signature(s, picks) for s in full]).reshape(len(full), bands, BAND_ROWS)
                for k in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(31) + rows[:, :, k])
            ends = np.cumsum([0, *[bands * bool(len(s)) for s in sets]])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    batch["text_hash"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64))),
                ],
                ["doc_id", "text_hash", "n_shingles", "digest", "bands"],
            )

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>")


def star_edges(sketches: DataFrame) -> DataFrame:
    """Tie each ``node`` to the smallest one in each of its band buckets."""
    entries = sketches.select("node", F.explode("bands").alias("band"))
    centres = entries.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    return entries.join(centres, "band").where("node != centre").select("node", "centre").distinct()


def block_links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set it hangs together with through links between ``left`` and ``right``.

    ``left`` and ``right`` number the sets on either side; every pair across
    is compared: 100 * intersection >= percent * union.
    """
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    used = np.bincount(columns, minlength=len(values)) > 1  # the others are in no intersection
    number = np.cumsum(used) - 1
    rows, columns = rows[used[columns]], number[columns[used[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(used.sum()), 4096):
        here = slice(*np.searchsorted(columns, [at, at + 4096]))
        part = np.zeros((len(sets), 4096), np.float32)
        part[rows[here], columns[here] - at] = 1
        common += part[left] @ part[right].T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common)
    near = np.zeros((len(sets), len(sets)), bool)
    near[np.ix_(left, right)] = linked
    near |= near.T
    root = np.full(len(sets), -1)
    for first in range(len(sets)):
        if root[first] < 0:
            root[first], todo = first, [first]
            while todo:
                new = np.flatnonzero(near[todo.pop()] & (root < 0))
                root[new] = first
                todo.extend(new.tolist())
    return root


def confirmed_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within clusters, confirmed on full shingle sets.

    Each ``node`` of a ``cluster`` stands for the text of ``doc_id`` whose
    shingle set has that ``digest``; ``n_shingles`` is the set's size.
    A large cluster is dealt into blocks, and each pair of its blocks is one
    group, so no group grows with the cluster. Returns a spanning forest of
    each group's links.
    """
    kind = clusters.schema["node"].dataType.simpleString()
    blocks = clusters.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = clusters.join(blocks, "cluster").select(
        "node", "doc_id", "digest", "cluster", "blocks", F.pmod(F.xxhash64("node", F.lit("block")), "blocks").cast("int").alias("block")
    )

    def run(batches):
        for batch in slices(batches, "text"):
            sets = _sets(batch, words)
            own = pa.array([_digest(s) == d for s, d in zip(sets, batch["digest"].to_pylist())], pa.bool_())  # a repeated id brings other texts too
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in ("node", "cluster", "blocks", "block")], pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "cluster", "blocks", "block", "shingles"],
            ).filter(own)

    texts = docs.select(F.col("doc_id").cast("long"), "text").hint("merge")  # clusters grow with the input, so they are never broadcast
    sets = members.join(texts, "doc_id").select("node", "digest", "cluster", "blocks", "block", "text").mapInArrow(
        run, f"node {kind}, cluster {kind}, blocks int, block int, shingles binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = sets.select("*", other.alias("other")).select(
        "node", "cluster", "block", "shingles", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    )

    def link(key, group):
        group = group.sort_values("node", ignore_index=True)
        sides = [np.flatnonzero(group["block"] == key[k]) for k in (1, 2)]
        if len(group) < 2 or not all(map(len, sides)):
            return pd.DataFrame({"node": [], "near": []}, dtype=group["node"].dtype)
        ids = group["node"].to_numpy()
        root = block_links([np.frombuffer(s, np.uint64) for s in group["shingles"]], *sides, percent)
        kept = ids[root] != ids
        return pd.DataFrame({"node": ids[kept], "near": ids[root][kept]})

    return paired.groupBy("cluster", "a", "b").applyInPandas(link, f"node {kind}, near {kind}")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` of each row, and whether it is the ``first`` of its group."""
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))
    sketches = stored(sketch(docs, words, bands), "sketches")
    named = sketches.where("doc_id is not null and n_shingles > 0")
    classes = stored(
        named.groupBy("digest").agg(F.min_by(F.struct("n_shingles", "bands"), "doc_id").alias("one"), F.min(F.struct("doc_id", "text_hash")).alias("first")).select("digest", "first", "first.doc_id", "one.*"),
        "classes",
    )
    node, id_of = F.col("doc_id"), F.col("component")
    if not classes.groupBy("doc_id").count().where("count > 1").isEmpty():
        # An id with several texts can't stand for each of them: nodes are then strings that sort by id, then digest.
        shift = F.expr("9223372036854775808BD")
        node = F.concat(F.lpad((F.col("doc_id") + shift).cast("string"), 20, "0"), F.hex("digest"))
        id_of = (F.substring("component", 1, 20).cast("decimal(20,0)") - shift).cast("long")
    classes = classes.withColumn("node", node)
    clusters = connected(star_edges(classes)).toDF("node", "cluster").join(classes.select("node", "doc_id", "digest", "n_shingles"), "node")
    groups = connected(confirmed_links(docs, stored(clusters, "clusters"), words, percent)).toDF("node", "component")
    found = classes.join(groups, "node", "left").select(
        "digest", F.coalesce(id_of, "doc_id").alias("component_id"), F.when(F.col("component").isNull() | (F.col("component") == F.col("node")), F.col("first")).alias("first")
    )
    is_first = F.coalesce(F.struct("doc_id", "text_hash") == F.col("first"), F.lit(False))
    single = sketches.where("doc_id is null or n_shingles = 0").select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("first"))
    return named.join(found, "digest").select("doc_id", "text_hash", "n_shingles", "component_id", is_first.alias("first")).unionByName(single)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` of their union.

    Words are runs of bytes other than white space, A-Z in lower case. A text
    of fewer words is one shingle; a null text, or one without words, has none
    and is linked with nothing. Links chain: a group is all that can be
    reached. Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` of the group) and ``kept`` (it is
    that one). Rows that repeat a ``doc_id`` are compared each by its own
    text. A row without ``doc_id`` is in no group: its ``component_id`` is
    null, and it is kept.
    """
    found = _grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id")
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, one with the smallest ``doc_id``.

    Different texts under one ``doc_id`` are documents of their own; of rows
    equal in both, one stays. Rows without ``doc_id`` all stay.
    """
    extra = _grouped(docs, words, percent).where(~F.col("first")).select(F.col("doc_id").alias("extra"), "text_hash").distinct()
    kept = docs.join(extra, (docs["doc_id"] == extra["extra"]) & (F.xxhash64(docs["text"]) == extra["text_hash"]), "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))
