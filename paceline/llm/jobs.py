"""Jobs over stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.llm.alignment import align_tokens, count_links, score_links
from paceline.llm.byte_pairs import BytePairs, digest_ids, encode_texts
from paceline.llm.captures import archive_pages, read_captures
from paceline.llm.decontamination import benchmark_hits, is_contaminated
from paceline.llm.languages import fit_languages, identify_languages
from paceline.llm.lines import drop_repeated_lines
from paceline.llm.mixing import measure_and_plan, word_count
from paceline.llm.near_duplicates import near_duplicates
from paceline.llm.neighbours import nearest_neighbours
from paceline.llm.quality import fit_quality, score_quality
from paceline.llm.sharding import shard_positions
from paceline.llm.tables import read, stored
from paceline.llm.token_files import read_token_files, store_tokens
from paceline.llm.vector_codes import compress_vectors, with_total


def _tokenizer(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """A fixed fold of each document, by its ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every text with a model that has not seen the held-out fifth of the labels."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    scored = score_quality(docs, fit_quality(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Identify the language of every text with a model that has not seen the held-out third."""
    docs = read(spark, root, "documents")
    found = identify_languages(docs, fit_languages(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in 40 shards of near equal bytes; ``slot`` is the place within the shard."""
    placed = shard_positions(read(spark, root, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles."""
    return near_duplicates(read(spark, root, "documents"), words=3, percent=85)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Measure how much of each document is benchmark text, by windows of 13 words."""
    hits = benchmark_hits(read(spark, root, "documents"), read(spark, root, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), is_contaminated().alias("contaminated")
    )


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that three or more documents repeat, and digest what is left of each text."""
    kept = drop_repeated_lines(read(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix sources 3 : 1 : 2 to 150% of all words, store the mix, and count how many of its words each document gave."""
    docs = read(spark, root, "documents")
    mix = measure_and_plan(docs)
    mixed = stored(mix.draw(docs), "mix", compression="zstd")
    drawn = mixed.groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of")).agg(F.count("*").alias("drawn"))
    sizes = mix.describe(docs).select("doc.*", "source_size", "target").select("doc_id", "source", word_count().alias("size"), "source_size", "target")
    # Rows that repeat a doc_id within a source are drawn equally often.
    sizes = sizes.withColumn("rows", F.count("*").over(Window.partitionBy("doc_id", "source")))
    found = sizes.join(drawn, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")), "left")
    copies = F.coalesce(F.col("drawn") / F.col("rows"), F.lit(0)).cast("long")
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Store all texts as ids of ``byte_bpe_50k.json`` and check them by reading the files back."""
    files, dictionary = store_tokens(read(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return read_token_files(files, dictionary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Store all pages in WARC archives and read every record back through the merged index."""
    return read_captures(archive_pages(read(spark, root, "pages")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Search all embeddings for the five nearest to every fiftieth of them."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def byte_pair_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode all texts by the ranks of ``byte_bpe_multi_50k.tiktoken``, decode them again, and digest both."""
    vocabulary = BytePairs.load(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    return digest_ids(encode_texts(read(spark, root, "documents"), vocabulary), vocabulary)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` over all texts, and score their links."""
    docs = read(spark, root, "documents")
    aligned = align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest, "links"), "alignment")
    scored = score_links(rows, count_links(rows))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress all embeddings to 16 bytes each, and add up their errors by label."""
    coded, books = compress_vectors(read(spark, root, "embeddings"))
    totals = with_total(stored(coded, "coded"), "label", "error", "label_error")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return totals.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
