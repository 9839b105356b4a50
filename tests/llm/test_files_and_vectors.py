"""Token files, web archives and vector search, by round trips and brute force."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.llm.captures import KEY, archive_pages, merge_runs, read_captures, url_key
from paceline.llm.neighbours import nearest_neighbours, scan, unit
from paceline.llm.token_files import TokenFile, read_token_files, store_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with byte_bpe_50k.json")
def test_token_files_give_back_every_text(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    odd = [None, "", " ", "a  b   c\n\n d\t\te", "don't <|endoftext|> stop", "<|endoftext|>", " x y \x1c z", "你好 \U0001f600!", "long " * 5000]
    texts = odd + ["".join(rng.choices(["ab", "the ", " ", "\n", "1", "é", "."], k=rng.randrange(200))) for _ in range(300)]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    files, dictionary = store_tokens(docs, TOKENIZER)
    got = {r["doc_id"]: r for r in read_token_files(files, dictionary).collect()}
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for doc_id, text in sorted(zip(ids, texts)):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[doc_id]["start"], np.frombuffer(got[doc_id]["ids"], "<u4").tolist()) == (start, want)
        start += len(want)
    with pytest.raises(ValueError, match="dictionary"):
        TokenFile(files.first()["file"], dictionary + b"x")
    empty, dictionary = store_tokens(docs.limit(0), TOKENIZER)
    assert read_token_files(empty, dictionary).count() == 0


@pytest.mark.parametrize("fan_in", [2, 3, 64])
def test_archives_give_back_every_page(spark, monkeypatch, fan_in):
    from paceline.llm import captures

    monkeypatch.setattr(captures, "FAN_IN", fan_in)
    monkeypatch.setattr(captures, "PART_ROWS", 20)
    rng = random.Random(2)
    urls = [None, "", "http://[bad", *[f"https://www.{h}.example:80/{p}?q=1#x" for h in "ab" for p in "xyz"]]
    rows = [(k, rng.choice(urls), rng.choice([None, "", "<p>same</p>", f"<p>é {k}</p>\r\n\r\nend"])) for k in rng.sample(range(1000), 150)]
    pages = spark.createDataFrame(rows + [(None, "u", "h")], "page_id long, url string, html string").repartition(7)
    index = archive_pages(pages)
    entries = [tuple(r) for r in index.orderBy("part").select("part", *KEY).collect()]
    assert len({e[0] for e in entries}) > 3
    assert sorted(entries) == sorted(entries, key=lambda e: e[1:]) and len(entries) == len(rows)
    last = {}
    for k, _, html in rows:
        last[html or ""] = max(k, last.get(html or "", k))
    want = set()
    for k, _, html in rows:
        body, first = (html or "").encode(), last[html or ""]
        want.add((k, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "response" if first == k else "revisit", None if first == k else first))
    assert {tuple(r) for r in read_captures(index).collect()} == want
    assert read_captures(archive_pages(pages.limit(0))).count() == 0


def test_captures_of_a_page_are_in_order_of_time(spark, monkeypatch):
    from paceline.llm import captures

    monkeypatch.setattr(captures, "FAN_IN", 2)
    monkeypatch.setattr(captures, "PART_ROWS", 10)
    rng = random.Random(5)
    rows = [(k, f"http://{rng.choice('ab')}.example/", f"<p>{k % 9}</p>", rng.choice([None, f"2024-0{rng.randrange(1, 10)}-01T00:00:00Z"])) for k in range(80)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, seen string").repartition(6)
    index = archive_pages(pages, F.col("seen"))
    parts = {r["part"]: [] for r in index.select("part").distinct().collect()}
    for r in index.collect():
        parts[r["part"]].append(tuple(r[c] for c in KEY))
    assert len(parts) > 3 and [e for k in sorted(parts) for e in parts[k]] == sorted((url_key(url), seen or captures.NO_TIME, k) for k, url, _, seen in rows)
    assert read_captures(index).count() == 80


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(3)
    for k in range(9):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_url_keys_sort_by_site():
    assert url_key("HTTPS://WWW.News.example.org:443/A?b=C#d") == "org,example,news)/a?b=c"
    assert url_key(None) == "-"


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 24)).astype("float32")
    vectors[100:200] = vectors[100]  # a hundred equal vectors
    vectors[300] = 2 * vectors[301]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    bad = [(900, None), (910, [0.0] * 24), (920, [1.0] * 23 + [float("nan")]), (930, [1.0] * 23 + [None]), (940, [1.0]), (None, [1.0] * 24), (950, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0"), probed=1.0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 10):
        scores = unit @ unit[query]
        scores[query] = -2
        want = np.lexsort((np.arange(600), -np.round(scores, 10)))[:5]
        got = found[found["query_id"] == query].sort_values("rank")
        assert got["rank"].tolist() == [1, 2, 3, 4, 5]
        np.testing.assert_allclose(got["score"], scores[got["vec_id"]], atol=1e-12)
        hits += len(set(want) & set(got["vec_id"]))
        if 100 <= query < 200:
            assert got["vec_id"].tolist() == want.tolist()
    assert set(found["query_id"]) == set(range(0, 600, 10)) and hits >= 0.95 * 300
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_most_candidates_are_given_up_early():
    vectors = unit(np.random.default_rng(3).normal(size=(4096, 64)))
    queries, v, share = scan(vectors[:200], vectors, 6)
    near = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :6]
    found = set(zip(queries.tolist(), v.tolist()))
    assert share < 0.55 and len(found) < 0.05 * 200 * 4096
    assert np.mean([(q, x) in found for q, row in enumerate(near.tolist()) for x in row]) > 0.95


def test_neighbours_of_very_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_neighbours(table, table.where("vec_id = 1")).collect()] == [(1, 1, 2, 0.0)]


def test_few_vectors_lose_no_neighbour(spark):
    table = spark.createDataFrame([(k, np.eye(4)[k].tolist()) for k in range(4)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table).toPandas()
    assert {q: sorted(g["vec_id"]) for q, g in found.groupby("query_id")} == {q: [v for v in range(4) if v != q] for q in range(4)}


def test_a_frequent_vector_takes_one_centroid_at_most(spark, monkeypatch):
    from paceline.llm import neighbours

    fitted, fit = [], neighbours.fit_centroids
    monkeypatch.setattr(neighbours, "fit_centroids", lambda vectors, lists: fitted.append(vectors) or fit(vectors, lists))
    vectors = np.random.default_rng(1).normal(size=(1500, 24))
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 1")).toPandas()
    assert len(fitted[0]) == len(np.unique(fitted[0], axis=0)) == 1001
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = np.delete(unit @ unit[query], query)
        hits += (group["score"] >= np.sort(scores)[-5] - 1e-9).sum()
    assert hits >= 0.9 * 5 * 75
