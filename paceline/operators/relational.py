"""Relational building blocks: counts, rates, shares, semi-joins, top-k, latest rows.

Every operator returns a lazy DataFrame; aggregations are expressed with
``groupBy().agg()`` so Spark plans a partial (map-side) aggregate before the
shuffle, which keeps a hot key down to one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(keys) -> list:
    if isinstance(keys, (str, Column)):
        return [keys]
    return list(keys)


def conditional_rate(predicate: Column) -> Column:
    """Aggregate: matching rows over all rows (0..1); NULL answers stay in the denominator."""
    return F.count_if(F.coalesce(predicate, F.lit(False))) / F.count(F.lit(1))


def share_of_group(counts: DataFrame, group, count_col: str = "cnt", name: str = "pct") -> DataFrame:
    """Each count's truncated whole percent of its group total.

    Runs after aggregation, so the window only sees one row per category.
    """
    total = F.sum(count_col).over(Window.partitionBy(*_cols(group)))
    pct = F.col(count_col) * 100
    return counts.withColumn(name, ((pct - pct % total) / total).cast("int"))


def semi_join(df: DataFrame, keys_df: DataFrame, on, broadcast_bound: int | None = None) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys_df`` (NULL never matches).

    Pass ``broadcast_bound`` only when ``keys_df`` holds at most that many
    rows by construction (for example a top-``n``); the key side is then
    broadcast and ``df`` is not shuffled. Otherwise Spark plans a shuffle
    join, which adaptive execution can split for skewed keys.
    """
    if broadcast_bound is not None:
        keys_df = F.broadcast(keys_df)
    return df.join(keys_df, on=on, how="left_semi")


def repeat_entities(df: DataFrame, key: Column, qualifies: Column, more_than: int, key_name: str = "_key") -> DataFrame:
    """All rows of each non-NULL key that has more than ``more_than`` qualifying rows."""
    keyed = df.withColumn(key_name, key)
    good = (
        keyed.where(qualifies & F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > more_than)
        .select(key_name)
    )
    return keyed.join(good, on=key_name, how="left_semi")


def top_k(df: DataFrame, order: Sequence, n: int) -> DataFrame:
    """Global sort on several keys, then the first ``n`` rows (planned as a top-k)."""
    return df.orderBy(*order).limit(n)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per key: the ``carry`` columns of the row greatest in ``order``.

    A ``max`` over a struct whose leading fields are ``order``; it aggregates
    partially before the shuffle, so a key repeated many times costs one
    partial row per task rather than one task holding every copy.
    """
    carry = [c for c in carry if c not in keys]
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + [c for c in carry if c not in order]])).alias("_w")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_w")[c].alias(c) for c in list(order) + [c for c in carry if c not in order]])


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out
