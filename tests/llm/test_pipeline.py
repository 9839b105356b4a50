"""What each stage of the corpus pipeline keeps, drops and adds, on made-up documents."""

import collections
import random

import pytest
from test_documents import quality_texts, words

import corpus_pipeline
from paceline.llm.tables import read

SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven grey owls watch from above"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts (ids below 120), bad ones, and from id 1000 on copies, benchmark text and odd rows."""
    root, rng = str(tmp_path_factory.mktemp("tables")), random.Random(8)
    texts = dict(enumerate(quality_texts()))
    extra = {1000: texts[3], 1001: texts[3] + " end", 1002: texts[5] + " " + PASSAGE, 1003: None, 1004: ""}
    rows = [(k, t, None, rng.choice(["a", "b", None])) for k, t in (texts | extra).items()]
    spark.createDataFrame(rows + rows[4:5], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(k < 120)) for k in texts if k % 3], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("fox", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df):
    return collections.Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_stages_keep_good_single_clean_documents(spark, folder):
    docs = read(spark, folder, "documents")
    given = ids(docs)
    good = ids(corpus_pipeline.quality(spark, docs, folder))
    assert sum(k < 120 for k in good) > 116 and sum(120 <= k < 1000 for k in good) < 0.03 * len(given)
    single = ids(corpus_pipeline.near_duplicates(spark, docs, folder))
    assert not {1000, 1001} & set(single) and {3, 4, 1003, 1004} <= set(single) and set(single.values()) == {1}
    clean = ids(corpus_pipeline.decontamination(spark, docs, folder))
    assert clean == given - collections.Counter([1002])


def test_mixing_and_sharding_change_no_document(spark, folder):
    docs = read(spark, folder, "documents").dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: tuple(r) for r in docs.collect()}
    mixed = corpus_pipeline.mixing(spark, docs, folder)
    assert mixed.columns == docs.columns and max(ids(mixed).values()) <= 2
    assert all(texts[r["doc_id"]] == tuple(r) for r in mixed.collect())
    sharded = corpus_pipeline.sharding(spark, docs, folder).collect()
    assert {r["doc_id"]: tuple(r)[:-1] for r in sharded} == texts and len(sharded) == len(texts)
    assert {r["shard"] for r in sharded} <= set(range(corpus_pipeline.SHARDS))


def test_the_whole_pipeline_applies_every_decision(spark, folder):
    corpus = corpus_pipeline.run(spark, folder)
    found = ids(corpus)
    assert corpus.columns == ["doc_id", "text", "lang", "source", "shard"]
    assert not {1000, 1001, 1002} & set(found) and sum(k < 120 for k in found) > 60
    assert sum(120 <= k < 1000 for k in found) < 0.03 * len(found) + 3


def test_an_empty_table_gives_an_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read(spark, folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    corpus = corpus_pipeline.run(spark, str(tmp_path))
    assert corpus.count() == 0 and corpus.columns[-1] == "shard"
