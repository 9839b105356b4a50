"""Sharding by fixed virtual slots.

A record's slot depends on its key alone. A small table maps slots to shards,
and only that table is edited to even out the shards or to add one, so few
records ever move. Every edit is kept as a version.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.session import path_exists, work_dir

#: Virtual slots; also the most rows that the slot map can have.
SLOTS = 4096


def slot_of(slots: int = SLOTS) -> Column:
    """The slot of a document: a hash of ``doc_id``, or of the text where there is none."""
    return F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text"))), F.lit(slots)).cast("int")


def record_size() -> Column:
    """UTF-8 bytes of the text plus 16 for the record's header; a null text has no bytes."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")


def rebalance(weights: np.ndarray, owner: np.ndarray, shards: int, tolerance: float = 0.001) -> np.ndarray:
    """Edit a slot-to-shard map until shard weights differ by at most ``tolerance`` of their mean.

    Each step moves one slot from the heaviest shard to the lightest, or swaps
    one for a slot of any lighter shard, whichever evens them out most. A
    shard that no step helps, such as one with a single huge slot, is set
    aside, and the others are evened out among themselves. It ends when no
    step helps any shard.
    """
    owner = owner.copy()
    load = np.bincount(owner, weights, minlength=shards)
    left, changed = np.ones(shards, bool), False
    while True:
        high, low = int(np.where(left, load, -1).argmax()), int(load.argmin())
        if not left.any() or load[high] - load[low] <= tolerance * load[left].mean():
            if left.all() or not changed:
                return owner
            left[:], changed = True, False  # what moved since may help those set aside
            continue
        give = np.flatnonzero((owner == high) & (weights > 0))
        moved = weights[give][:, None] - np.append(0, weights)[None, :]
        gap = load[high] - load[np.append(low, owner)]
        gain = np.where(moved > 0, moved * (gap - moved), 0)
        i, j = np.unravel_index(int(gain.argmax()), gain.shape)
        if gain[i, j] <= 0:
            left[high] = False
            continue
        to = int(owner[j - 1]) if j else low
        owner[give[i]] = to
        if j:
            owner[j - 1] = high
        load[high] -= moved[i, j]
        load[to] += moved[i, j]
        changed = True


def write_map(spark: SparkSession, path: str, version: int, owner: np.ndarray) -> None:
    """Store a slot-to-shard map as one version of the table at ``path``."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(owner)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of a stored map: ``slot``, ``shard``."""
    return spark.read.schema("slot int, shard int").parquet(f"{path}/version={version}")


def newest_map(spark: SparkSession, path: str, shards: int, slots: int = SLOTS) -> tuple[int, np.ndarray]:
    """The newest version stored at ``path`` and its map, for ``shards`` shards.

    Without one, version -1 deals the slots out in turn. Slots of shards that
    are no longer wanted are dealt out as well; new shards begin empty.
    """
    dealt = np.arange(slots) % shards
    if not path_exists(spark, path):
        return -1, dealt
    stored = spark.read.schema("slot int, shard int, version int").parquet(path)
    version = stored.agg(F.max("version")).first()[0]
    rows = read_map(spark, path, version).orderBy("slot").collect()  # a row for each slot
    if len(rows) != slots:
        raise ValueError(f"the map at {path} has {len(rows)} slots, not {slots}")
    owner = np.array([row["shard"] for row in rows])
    return version, np.where(owner < shards, owner, dealt)


def balanced_map(docs: DataFrame, shards: int, path: str | None = None, slots: int = SLOTS, tolerance: float = 0.001) -> DataFrame:
    """Measure the bytes in each slot, and edit the map at ``path`` until it spreads them evenly.

    The edit starts from the newest stored version, so only slots that even
    the shards out, or fill new ones, change their shard; a higher
    ``tolerance`` moves fewer. The result is stored as the next version. Of two
    runs that edit the same version, one fails. ``path`` defaults to a new
    folder in the session's checkpoint folder. Returns the new version with
    each slot's ``bytes`` and ``rows``.
    """
    spark = docs.sparkSession
    path = path or work_dir(spark, "slot-map")
    used = docs.select(slot_of(slots).alias("slot"), record_size().alias("size")).groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    found = used.collect()  # a row for each slot at most
    weights = np.zeros(slots)
    for row in found:
        weights[row["slot"]] = row["bytes"]
    version, owner = newest_map(spark, path, shards, slots)
    write_map(spark, path, version + 1, rebalance(weights, owner, shards, tolerance))
    measured = spark.createDataFrame(found, "slot int, bytes long, rows long")
    return read_map(spark, path, version + 1).join(F.broadcast(measured), "slot", "left").fillna(0)


def shard_documents(docs: DataFrame, shards: int, path: str | None = None, tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1), near equal in bytes; texts aren't shuffled.

    Given the ``path`` of an earlier call, most documents stay in their shard
    (see ``balanced_map``). An input column called ``shard`` is replaced. Rows
    that repeat a ``doc_id`` share a shard; an empty table gives no rows.
    """
    slot_map = balanced_map(docs, shards, path, tolerance=tolerance).select("slot", "shard")
    rows = docs.select(slot_of().alias("slot"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"]).alias("doc"))
    return rows.join(F.broadcast(slot_map), "slot").select("doc.*", "shard")


def shard_positions(docs: DataFrame, shards: int, path: str | None = None) -> DataFrame:
    """Where each document stands: ``shard``, and its ``position`` there, from 0 without gaps.

    Positions follow the slots of a shard, then ``doc_id``. They are counted
    slot by slot, so no task sorts a whole shard. Also returns ``doc_id``,
    ``size``, ``text_crc32`` (of the UTF-8 text; null as empty) and
    ``virtual_slot``.
    """
    slot_map = balanced_map(docs, shards, path)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select("doc_id", record_size().alias("size"), crc.alias("text_crc32"), slot_of().alias("slot"))
    place = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(F.broadcast(starts), "slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("position"), F.col("slot").alias("virtual_slot")
    )
