"""Mixing sources to target weights, by blocks.

Documents fall into blocks of their source by hash. For every source, whole
blocks are drawn in random order until its target is met as nearly as they
allow; sources above their own size are taken more than once. A splitting tree then halves the drawn
blocks again and again: at each fork a multivariate-hypergeometric draw says
how many blocks of each source go left, so every output shard gets a fair
sample of the mix while the totals stay exact. The plan has a row for each
block, and documents are only filtered or repeated by it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Blocks of a source. Sources times blocks is the length of the plan.
BLOCKS = 256
#: A block is large if it has this share of what is left to fill.
LARGE = 1 / 16
#: A longer plan isn't broadcast.
BROADCAST_ROWS = 200_000
#: Bytes of text that one task shuffles, about. Larger output shards are several partitions.
PART_BYTES = 256 << 20


def word_count() -> Column:
    """Words of the text: runs without white space; a null text has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def block_of() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(BLOCKS)).cast("int")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float) -> list[float]:
    """Share ``total`` by weight; no source gets over ``repeats`` times its size, and the
    others share what it leaves."""
    out, open_, left = [0.0] * len(sizes), list(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > repeats * sizes[i]]
        if not full:
            for i in open_:
                out[i] = unit * weights[i]
            break
        for i in full:
            out[i] = float(repeats * sizes[i])
            left -= out[i]
        open_ = [i for i in open_ if i not in full]
    return out


def draw_blocks(blocks: list[tuple[int, int]], target: float, rng: np.random.Generator) -> list[int]:
    """Draw (block, size) pairs in random order, pass after pass, until ``target`` is met.

    In a pass that not all blocks fit into, those that are large against what
    is left to fill are placed first and small ones fill up; one more is taken
    if that lands nearer to the target.
    """
    drawn, left, total = [], target, sum(size for _, size in blocks)
    while left > 1e-6 and total > 0:
        order = [blocks[i] for i in rng.permutation(len(blocks))]
        if total <= left + 1e-6:
            drawn += [block for block, _ in order]
            left -= total
            continue
        fits, spare = set(), []
        for block, size in sorted(order, key=lambda b: b[1] < LARGE * left):
            if size <= left + 1e-6:
                fits.add(block)
                left -= size
            else:
                spare.append((size, block))
        if spare and min(spare)[0] - left < left:
            fits.add(min(spare)[1])
        drawn += [block for block, _ in order if block in fits]
        break
    return drawn


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deal the block quotas of all sources out to ``shards`` leaves; the leaves sum to ``quotas``."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    half = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(half, left, rng) + split_quotas(quotas - half, shards - left, rng)


def measure_blocks(docs: DataFrame) -> list[Row]:
    """``source``, ``block``, ``words`` and ``bytes`` of every block."""
    rows = docs.select("source", block_of().alias("block"), word_count().alias("words"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    return rows.groupBy("source", "block").agg(F.sum("words").alias("words"), F.sum("bytes").alias("bytes")).collect()


def plan_mix(
    spark: SparkSession, measured: list[Row], weights: Sequence[float], share: float, repeats: float, shards: int, seed: int
) -> DataFrame:
    """For every block of every source: its source's size and target, and the shards that take it."""
    blocks: dict[str | None, list[tuple[int, int]]] = {}
    for source, block, size, _ in sorted(measured, key=lambda r: (r[0] is None, r[0] or "", r[1])):
        blocks.setdefault(source, []).append((block, size))
    totals = [sum(size for _, size in own) for own in blocks.values()]
    targets = target_sizes(totals, [weights[i % len(weights)] for i in range(len(totals))], share * sum(totals), repeats)
    drawn = [
        draw_blocks(own, target, np.random.default_rng([seed, zlib.crc32((source or "").encode()), source is None]))
        for (source, own), target in zip(blocks.items(), targets)
    ]
    leaves = split_quotas(np.array([len(d) for d in drawn], np.int64), shards, np.random.default_rng(seed)) if blocks else []
    at, takes = [0] * len(drawn), {}
    for shard, quota in enumerate(leaves):
        for k, n in enumerate(quota):
            for block in drawn[k][at[k] : at[k] + n]:
                takes.setdefault((k, block), []).append(shard)
            at[k] += n
    rows = [
        (source, block, totals[k], targets[k], takes.get((k, block), []))
        for k, (source, own) in enumerate(blocks.items())
        for block, _ in own
    ]
    plan = spark.createDataFrame(rows, "source string, block int, source_size long, target double, shards array<int>")
    return F.broadcast(plan) if len(rows) <= BROADCAST_ROWS else plan


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "of").withColumnRenamed("block", "part")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").cast("string").alias("source"), block_of().alias("block"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part"))).select("doc", "source_size", "target", "shards")


@dataclass
class Mix:
    """A planned mix. ``blocks`` has each block's source size, target and output shards;
    an output shard is ``pieces`` partitions."""

    blocks: DataFrame
    shards: int
    pieces: int
    seed: int

    def describe(self, docs: DataFrame) -> DataFrame:
        """Each document with its share in the mix, as ``plan_documents`` returns it."""
        return _with_plan(docs, self.blocks)

    def draw(self, docs: DataFrame) -> DataFrame:
        """The documents of the mix, as ``mix_documents`` returns them."""
        order = F.xxhash64("doc.doc_id", "copy", F.lit(self.seed))
        piece = (F.col("to") * self.pieces + F.pmod(order, F.lit(self.pieces))).cast("int")
        rows = self.describe(docs).select("doc", F.posexplode("shards").alias("copy", "to"))
        return rows.repartitionById(self.shards * self.pieces, piece).sortWithinPartitions(order).select("doc.*")


def measure_and_plan(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2, shards: int = 64, seed: int = 0
) -> Mix:
    """Measure all blocks once and plan the mix.

    Sources are weighted in code-point order, a null source last, by
    ``weights`` over and over; together they get ``share`` times the words of
    all documents. No document is taken more than ``repeats`` times, rounded
    up.
    """
    measured = measure_blocks(docs)
    blocks = plan_mix(docs.sparkSession, measured, weights, share, repeats, shards, seed)
    return Mix(blocks, shards, max(1, math.ceil(share * sum(r["bytes"] for r in measured) / (shards * PART_BYTES))), seed)


def plan_documents(docs: DataFrame, *args, **kwargs) -> DataFrame:
    """Each document with its share in the mix: ``source_size``, ``target``, and ``shards``, the output shard of each copy.

    Takes the arguments of ``measure_and_plan``. The document itself is in the struct ``doc``.
    """
    return measure_and_plan(docs, *args, **kwargs).describe(docs)


def mix_documents(docs: DataFrame, *args, **kwargs) -> DataFrame:
    """The mix that ``measure_and_plan`` plans, with the columns of ``docs``, shuffled within each output shard.

    An output shard is one partition for every ``PART_BYTES`` of its expected
    text, next to each other, so that no task grows with the input. Documents
    that the mix leaves out are gone, and those it repeats occur as often as
    it says.
    """
    return measure_and_plan(docs, *args, **kwargs).draw(docs)
