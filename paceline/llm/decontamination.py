"""Removing benchmark text from training documents.

Benchmark items are cut into windows of normalised words, and each window is
filed under its longest word. That table is a broadcast hash set: every word
of every document is looked up in it, and only where one is found is the
window around it compared, word for word. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.tables import stored

#: Anything but digits, ASCII letters and non-ASCII characters parts words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_WORD = BETWEEN.replace("[", "[^")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: About as many windows are broadcast at a time; more are looked up in several rounds.
BROADCAST_ROWS = 2_000_000


def _parts(text: str) -> Column:
    """The words of a text, with '' after the last and, if it begins between words, before the first."""
    return F.split(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), BETWEEN)


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """The distinct windows of ``length`` words of all items.

    An item of fewer words is one window; one without words has none. Columns:
    ``gram`` (the words, A-Z in lower case), its ``length`` in words, the
    ``items`` that hold it, its longest word as ``anchor`` and, from 0, the
    ``place`` of that word.
    """
    words = F.array_remove(F.transform(_parts("text"), lambda w: F.translate(w, UPPER, LOWER)), "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    longest = F.least(F.size("words"), F.lit(length))
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - longest + 1), lambda i: F.slice("words", i, longest))
    grams = items.select("item_id", F.explode(grams).alias("gram")).groupBy("gram").agg(F.collect_set("item_id").alias("items"))
    anchor = F.array_max(F.transform("gram", lambda w, i: F.struct(F.length(w), F.xxhash64(w), i.alias("place"), F.lower(w).alias("anchor"))))
    return grams.select(F.array_join("gram", " ").alias("gram"), "items", F.size("gram").alias("length"), anchor.alias("by")).select(
        "gram", "length", "items", "by.anchor", "by.place"
    )


def _occurrences(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """Where the windows ``grams``, which are broadcast, occur in the texts of ``docs``."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _parts("text").alias("parts"))
    starts_between = (F.element_at("parts", 1) == "").cast("int")
    looked_up = (
        texts.select("doc_id", "text_hash", "parts", starts_between.alias("lead"), F.posexplode_outer("parts").alias("at", "word"))
        .withColumn("anchor", F.lower("word"))
        .join(F.broadcast(grams), "anchor")
    )
    first = F.col("at") - F.col("place")
    # No lambda here: with one, Spark would copy all words of a text for each of them.
    around = F.when(first >= 0, F.translate(F.array_join(F.slice("parts", first + 1, F.col("length")), " "), UPPER, LOWER))
    return looked_up.where(F.col("gram").isNull() | (around == F.col("gram"))).select(
        "doc_id", "text_hash", (F.size("parts") - 1 - F.col("lead")).cast("long").alias("n_words"), "items",
        F.when(F.col("gram").isNotNull(), F.struct((first - F.col("lead")).alias("at"), "length")).alias("span"),
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Find the words of each document that lie in benchmark text.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window), ``spans`` (those occurrences: index of
    the first word, words) and ``items`` (the benchmark items they come from).
    Rows equal in ``doc_id`` and text are one document and give one row. A
    null or empty text has no words. Items without an ``item_id`` mark words
    but aren't listed.
    """
    grams = benchmark_windows(benchmark, length)
    blocks = -(-grams.count() // BROADCAST_ROWS)
    if blocks > 1:
        grams = stored(grams, "benchmark-windows")
    in_block = F.pmod(F.xxhash64("gram"), F.lit(max(blocks, 1)))
    # The '' after each text finds this row, so that every document comes through the first round.
    always = docs.sparkSession.range(1).select(*[F.lit("" if f.name == "anchor" else None).cast(f.dataType).alias(f.name) for f in grams.schema])
    first = grams.where(in_block == 0) if blocks > 1 else grams
    rounds = [first.unionByName(always), *[grams.where(in_block == k) for k in range(1, blocks)]]
    found = reduce(DataFrame.unionByName, [_occurrences(docs, some) for some in rounds])
    hits = found.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    return hits.withColumn("n_hit", _covered("spans").cast("long"))


def _covered(spans: str) -> Column:
    """Words inside sorted spans, each counted once."""

    def add(so_far: Column, span: Column) -> Column:
        end = span["at"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(so_far["end"], span["at"]))
        return F.struct(F.greatest(so_far["end"], end).alias("end"), (so_far["n"] + new).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda x: x["n"])


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of the words, and one at least, are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 13, percent: int = 5) -> DataFrame:
    """``docs`` without the documents that ``is_contaminated`` names; other rows are as they were."""
    bad = benchmark_hits(docs, benchmark, length).where(is_contaminated(percent)).select(F.col("doc_id").alias("id"), "text_hash")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["id"]) & (F.xxhash64(docs["text"]) == bad["text_hash"]), "left_anti")


def cut_benchmark_text(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id`` and ``text`` of every document, without the words that are hit and what stands after each."""
    hits = benchmark_hits(docs, benchmark, length).where("n_hit > 0").select(F.col("doc_id").alias("id"), "text_hash", "spans")
    pieces = F.regexp_extract_all("text", F.lit(f"{IN_WORD}(?:{BETWEEN})?"), F.lit(0))
    kept = F.filter(pieces, lambda _, i: ~F.exists("spans", lambda s: (s["at"] <= i) & (i < s["at"] + s["length"])))
    texts = docs.select("doc_id", "text")
    joined = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    cut = F.concat(F.regexp_extract("text", f"^(?:{BETWEEN})?", 0), F.array_join(kept, ""))
    return joined.select("doc_id", F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut).alias("text"))
