"""Operators on documents against plain Python, on small made-up tables with odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.llm import decontamination, jobs
from paceline.llm.decontamination import benchmark_hits, cut_benchmark_text, drop_contaminated, is_contaminated
from paceline.llm.graph import connected
from paceline.llm.languages import fit_languages, forward_backward, identify_languages
from paceline.llm.lines import LineRuns, drop_repeated_lines
from paceline.llm.mixing import draw_blocks, mix_documents, plan_documents, split_quotas, target_sizes
from paceline.llm.near_duplicates import drop_near_duplicates, near_duplicates
from paceline.llm.quality import fit_quality, keep_good, score_quality
from paceline.llm.sharding import newest_map, read_map, rebalance, shard_documents, shard_positions

DOCS = "doc_id long, text string, lang string, source string, shard string, slot int"


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, None if i is None else f"s{i % 3}", "old", 7) for i, t in zip(ids, texts)], DOCS)


def words(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


def near_texts():
    """A base text, edited copies of edited copies, exact copies, and odd ones."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  WORDS"]
    for _ in range(12):
        text = words(rng, rng.choice([9, 40, 160])).split()
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(text))
            for _ in range(max(1, len(text) // 60)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
    return texts


def expected_groups(texts, size, percent):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    texts = near_texts()
    got = near_duplicates(table(spark, texts), size, percent).collect()
    want = expected_groups(texts, size, percent)
    assert len({root for _, root in want.values()}) < len(texts) - 10
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_a_large_cluster_in_several_blocks_loses_no_link(spark, monkeypatch):
    from paceline.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_TEXTS", 4)
    texts = near_texts()
    got = near_duplicates(table(spark, texts), 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected_groups(texts, 3, 85)


def test_dropping_near_duplicates_keeps_one_of_each(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", None, "x", "lost", "lost"], [4, 2, 3, 2, None, None])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.where("doc_id is not null").collect()) == [(2, "a b c d e f"), (2, "x"), (3, "")]
    assert kept.where("doc_id is null").count() == 2
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_are_documents_of_their_own(spark):
    rng = random.Random(8)
    a, b, c = (words(rng, 60, 10**6) for _ in range(3))
    docs = table(spark, [a, a, b, b, c + " end", c, c, c], [3, 5, 5, -7, 3, 3, 9, 3])
    groups = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert groups == {(3, 3), (5, 3), (5, -7), (-7, -7), (9, 3)}
    kept = [(r["doc_id"], r["text"].removesuffix(" end")) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted([(3, a), (-7, b), (3, c)])
    lone = drop_near_duplicates(table(spark, [a, a, b], [3, 5, 5]))
    assert {(r["doc_id"], r["text"]) for r in lone.collect()} == {(3, a), (5, b)}


def test_connected_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(60), 60)
    edges = [(a, b) for a, b in zip(order[:40], order[1:40])] + [(a, b) for a, b in zip(order[40:], order[41:])] + [(5, 5), (None, 7)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: min(part) for part in (order[:40], order[40:]) for x in part}


@pytest.mark.parametrize("at_a_time", [decontamination.BROADCAST_ROWS, 20])
def test_benchmark_hits_match_plain_python(spark, monkeypatch, at_a_time):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", at_a_time)
    rng = random.Random(5)
    items = [words(rng, n, 60) for n in (1, 5, 13, 14, 40)] + ["", None, "Été à la mer"]
    texts = [None, "", "...", "été à la mer", " ÉTÉ à la mer!"]
    for k in range(40):
        cut = (items[k % 5] or "").upper().split()
        texts.append(rng.choice(["", ". "]) + words(rng, 30, 3000) + " - " + ", ".join(cut[: rng.choice([len(cut), 12, 13])]) + " " + words(rng, rng.randrange(40), 3000))
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    grams = {}
    for k, item in enumerate(items):
        w = find.findall(lower(item))
        for i in range(max(1, len(w) - 12) if w else 0):
            grams.setdefault(tuple(w[i : i + 13]), set()).add(k)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts + texts[-1:], [*range(len(texts)), len(texts) - 1])
    got = {r["doc_id"]: r for r in benchmark_hits(docs, benchmark).withColumn("bad", is_contaminated()).collect()}
    assert len(got) == len(texts)
    bad = set()
    for k, text in enumerate(texts):
        w, hit, found = find.findall(lower(text)), set(), set()
        for gram, of in grams.items():
            for i in range(len(w) - len(gram) + 1):
                if tuple(w[i : i + len(gram)]) == gram:
                    hit |= set(range(i, i + len(gram)))
                    found |= of
        assert (got[k]["n_words"], got[k]["n_hit"], set(got[k]["items"])) == (len(w), len(hit), found), text
        if hit and 20 * len(hit) >= len(w):
            bad.add(k)
    assert bad and {r["doc_id"] for r in got.values() if r["bad"]} == bad
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - bad
    assert benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_cutting_benchmark_text_leaves_the_rest(spark):
    benchmark = spark.createDataFrame([(1, "red blue green")], "item_id long, text string")
    cut = cut_benchmark_text(table(spark, ["- One two, Red, blue green! Three.", "red blue", None]), benchmark)
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {0: "- One two, Three.", 1: "red blue", 2: None}


def test_repeated_lines_match_plain_python(spark):
    rng = random.Random(7)
    lines = ["Subscribe to our newsletter", "short", " \tALL RIGHTS RESERVED, REALLY\r", "all rights reserved, really", "", "Ändern Sie Ihre Einstellungen", "ändern Sie Ihre Einstellungen"]
    texts = [None, "", "\n\n", *["\n".join(rng.choice([*lines, words(rng, 9)]) for _ in range(rng.randrange(1, 9))) for _ in range(40)]]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    held = {}
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(k)
    got = {r["doc_id"]: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    dropped = 0
    for k, text in enumerate(texts):
        all_ = (text or "").split("\n")
        left = [x for x in all_ if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == k]
        assert (got[k]["text"], got[k]["n_lines"], got[k]["n_dropped"]) == ("\n".join(left), len(all_), len(all_) - len(left))
        dropped += len(all_) - len(left)
    assert dropped > 20
    assert drop_repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_runs_of_lines_take_later_batches(spark):
    rng = random.Random(11)
    held, runs = {}, LineRuns(fan_in=2)
    for batch in range(7):
        rows = [(doc, b"%d" % line) for doc in range(batch, 70, 7) for line in rng.sample(range(60), 3)]
        for doc, line in rows:
            held.setdefault(line, set()).add(doc)
        runs.add(spark.createDataFrame(rows, "doc_id long, line binary"))
        assert {(bytes(r["line"]), r["last_doc"]) for r in runs.repeated(3).collect()} == {(k, max(v)) for k, v in held.items() if len(v) > 2}
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert sum(run.count() for level in runs.levels for run in level) == len(held)


def test_lines_of_earlier_documents_count(spark):
    line, runs = "All rights reserved, really", LineRuns()
    first = drop_repeated_lines(spark.createDataFrame([(1, line), (2, line)], "doc_id long, text string"), runs=runs)
    assert {r["n_dropped"] for r in first.collect()} == {0}
    later = drop_repeated_lines(spark.createDataFrame([(3, line), (4, f"{line}\nNews")], "doc_id long, text string"), runs=runs)
    assert {(r["doc_id"], r["text"]) for r in later.collect()} == {(3, ""), (4, f"{line}\nNews")}


def test_shards_are_even_and_positions_gapless(spark):
    rng = random.Random(9)
    texts = [None, "", "é" * 50, *[words(rng, rng.randrange(1, 60)) for _ in range(900)]]
    docs = table(spark, texts)
    placed = shard_positions(docs, 7).toPandas()
    assert sorted(placed["doc_id"]) == list(range(len(texts)))
    assert placed.set_index("doc_id")["size"].to_dict() == {k: len((t or "").encode()) + 16 for k, t in enumerate(texts)}
    loads = placed.groupby("shard")["size"].sum()
    assert len(loads) == 7 and loads.max() - loads.min() <= 0.01 * loads.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["position"]) == list(range(len(shard)))
    sharded = shard_documents(docs, 7)
    assert sharded.columns == ["doc_id", "text", "lang", "source", "slot", "shard"]
    assert {r["doc_id"]: r["shard"] for r in sharded.collect()} == placed.set_index("doc_id")["shard"].to_dict()
    assert shard_positions(docs.limit(0), 7).count() == 0


def test_later_calls_edit_the_stored_map(spark, scratch):
    rng = random.Random(3)
    texts, path = [words(rng, rng.randrange(1, 60)) for _ in range(3000)], f"{scratch}/map"

    def shards(n, count, **how):
        docs = shard_documents(table(spark, texts[:n]), count, path, **how)
        rows = docs.select("doc_id", "shard", F.octet_length("text").alias("size")).toPandas().set_index("doc_id")
        loads = (rows["size"] + 16).groupby(rows["shard"]).sum()
        assert len(loads) == count and loads.max() - loads.min() <= how.get("tolerance", 0.01) * loads.mean() + 100
        return rows["shard"]

    first = shards(2700, 5)
    assert (shards(2700, 5) == first).all()
    more = shards(3000, 5, tolerance=0.05)
    assert (more[:2700] != first).mean() < 0.05
    grown = shards(3000, 6)
    assert 0.1 < (grown != more).mean() < 0.3
    assert set(shards(3000, 4)) == set(range(4))
    assert [newest_map(spark, path, 4)[0], len(set(read_map(spark, path, 1).toPandas()["shard"]))] == [4, 5]
    with pytest.raises(ValueError, match="slots"):
        newest_map(spark, path, 4, slots=10)


def test_rebalancing_moves_few_slots():
    weights = np.random.default_rng(0).integers(90, 110, 1000).astype(float)
    owner = np.arange(1000) % 10
    weights[owner == 3] *= 1.5
    after = rebalance(weights, owner, 10)
    load = np.bincount(after, weights)
    assert load.max() - load.min() <= 0.002 * load.mean() and (after != owner).sum() < 120


def test_rebalancing_goes_on_beside_a_slot_too_large_to_share():
    weights = np.random.default_rng(0).integers(90, 110, 1000).astype(float)
    weights[3], weights[14] = 50_000, 9_000
    load = np.bincount(rebalance(weights, np.arange(1000) % 10, 10), weights)
    rest = np.delete(load, load.argmax())
    assert load.max() == 50_000 and rest.max() - rest.min() <= 0.002 * rest.mean()


def test_targets_stop_at_twice_a_source():
    assert target_sizes([10, 1000, 1000], [3, 1, 2], 3015, 2) == [20, pytest.approx(2995 / 3), pytest.approx(2 * 2995 / 3)]
    assert target_sizes([], [], 0, 2) == []


def test_quota_tree_deals_everything_out():
    quotas = np.array([5, 0, 90, 31])
    leaves = split_quotas(quotas, 7, np.random.default_rng(1))
    assert (sum(leaves) == quotas).all() and max(x.sum() for x in leaves) - min(x.sum() for x in leaves) <= 1


def test_a_very_large_block_leaves_no_gap_in_the_mix():
    blocks = [(0, 1000), *[(k, 10) for k in range(1, 101)]]
    sizes = dict(blocks)
    for seed in range(20):
        for target in (300, 1680, 3680):
            drawn = draw_blocks(blocks, target, np.random.default_rng(seed))
            assert abs(sum(sizes[b] for b in drawn) - target) <= 5
            assert max(drawn.count(b) for b in sizes) <= -(-target // 2000)
        assert draw_blocks([(7, 100)], 60, np.random.default_rng(seed)) == [7]
        assert draw_blocks([(7, 100)], 40, np.random.default_rng(seed)) == []


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(2)
    texts = [None, "", *[words(rng, rng.randrange(1, 30)) for _ in range(1500)]]
    docs = table(spark, texts).withColumn("source", F.when(F.col("doc_id") % 5 != 0, F.col("source")))
    planned = plan_documents(docs).select("doc.*", "target", F.size("shards").alias("copies")).toPandas()
    assert len(planned) == len(texts) and planned["copies"].max() == 2
    planned["taken"] = planned["text"].fillna("").str.split().str.len() * planned["copies"]
    sums = planned.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(sums) == 4 and ((sums["taken"] - sums["target"]).abs() <= 2).all()
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.copies for r in planned.itertuples() if r.copies}
    assert mix_documents(docs.limit(0)).count() == 0


def test_languages_are_learned_from_long_texts_alone(spark):
    rng = random.Random(9)
    said = {"en": ["the", "and", "thing", "with"], "fr": ["les", "avec", "une", "très"]}
    rows = [(k, " ".join(rng.choices(said[lang], k=20_000)), lang) for k, lang in enumerate(["en", "fr"] * 3)]
    assert min(len(t) for _, t, _ in rows) > 1 << 16
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "the thing", None), (2, "avec les", None), (3, "", None)], "doc_id long, text string, lang string")
    found = identify_languages(asked, fit_languages(docs))
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {1: "en", 2: "fr", 3: "und"}


def test_words_taken_are_counted_in_the_stored_mix(spark, scratch, monkeypatch):
    rng = random.Random(4)
    table(spark, [None, *[words(rng, rng.randrange(1, 30)) for _ in range(300)]], [7, *range(300)]).write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.source_mix(spark, scratch).toPandas()
    planned = plan_documents(spark.read.parquet(f"{scratch}/documents.parquet")).select("doc.*", F.size("shards").alias("copies")).toPandas()
    want = [(r.doc_id, len((r.text or "").split()), len((r.text or "").split()) * r.copies) for r in planned.itertuples()]
    assert sorted(zip(rows["doc_id"], rows["size"], rows["taken"])) == sorted(want)
    monkeypatch.setattr("paceline.llm.mixing.Mix.draw", lambda mix, docs: docs.where("doc_id < 100"))
    rows = jobs.source_mix(spark, scratch).toPandas()
    assert (rows["taken"] == rows["size"].where(rows["doc_id"] < 100, 0)).all()


def test_large_output_shards_of_a_mix_are_several_partitions(spark, monkeypatch):
    docs = table(spark, ["one two three"] * 2000)
    whole = mix_documents(docs, shards=2)
    monkeypatch.setattr("paceline.llm.mixing.PART_BYTES", 4000)
    cut = mix_documents(docs, shards=2)
    assert (whole.rdd.getNumPartitions(), cut.rdd.getNumPartitions()) == (2, 10)
    ids = lambda rows, half: sorted(r["doc_id"] for r in rows.withColumn("part", F.spark_partition_id()).where(half).collect())
    assert ids(whole, "part = 0") == ids(cut, "part < 5")
    assert max(r["count"] for r in cut.groupBy(F.spark_partition_id()).count().collect()) < 450


def quality_texts():
    """Clean sentences, and the same with symbols stuck to every word or words said over and over."""
    rng = random.Random(4)
    good = [words(rng, 40) for _ in range(120)]
    return good + [re.sub(r"(?= |$)", "$$$", words(rng, 40)) for _ in range(60)] + [" ".join([w] * 9) for w in words(rng, 60).split()]


def test_quality_on_held_out_texts(spark):
    texts = quality_texts()
    docs = table(spark, [*texts, None, ""])
    labels = [(k, int(k < 120)) for k in range(len(texts)) if k % 3] + [(1, 1), (None, 0), (9999, 1), (7, None)]
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert len(scores) == len(texts) + 2 and all(0 <= s <= 1 for s in scores.values())
    held_out = range(0, len(texts), 3)
    assert np.mean([(scores[k] >= 0.3) == (k < 120) for k in held_out]) > 0.97
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {k for k, s in scores.items() if s >= 0.3}


def test_quality_without_labels_scores_alike(spark):
    docs = table(spark, ["a", None])
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in score_quality(docs, model).collect()] == [pytest.approx(0.5)] * 2


def test_forward_backward_matches_all_paths(monkeypatch):
    from itertools import product

    from paceline.llm import languages

    monkeypatch.setattr(languages, "PART", 2)
    rng = np.random.default_rng(0)
    scores, moves, bounds = rng.normal(size=(9, 2)), rng.normal(size=(2, 2)), np.array([0, 5, 5, 6, 9])
    before, after, _ = forward_backward(scores, bounds, moves)
    got = before * after / (before * after).sum(axis=1, keepdims=True)
    for a, b in zip(bounds[:-1], bounds[1:]):
        want = np.zeros((b - a, 2))
        for path in product(range(2), repeat=int(b - a)):
            first = np.exp(moves[:, path[0]]).sum() if path else 1
            weight = first * np.exp(sum(scores[a + i, x] for i, x in enumerate(path)) + sum(moves[x, y] for x, y in zip(path, path[1:])))
            for i, x in enumerate(path):
                want[i, x] += weight
        if b > a:
            np.testing.assert_allclose(got[a:b], want / want.sum(axis=1, keepdims=True), rtol=1e-6)


def test_languages_on_held_out_and_mixed_texts(spark):
    rng = random.Random(6)
    parts = {"xx": ["the", "ing", "sh", "ou"], "yy": ["eau", "é", "tion", "ch"]}
    say = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(n))
    rows = [(k, say(lang, 30), lang) for k, lang in enumerate(["xx", "yy"] * 60)]
    train = spark.createDataFrame(rows + [(900, None, "xx"), (901, "the", None)], "doc_id long, text string, lang string")
    asked = [(0, say("xx", 20)), (1, say("yy", 20).upper()), (2, say("xx", 300) + " " + say("yy", 30)), (3, None), (4, "12 + 3 — \U0001f600"), (5, "")]
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), fit_languages(train)).collect()}
    assert [got[k]["lang_pred"] for k in range(6)] == ["xx", "yy", "xx", "und", "und", "und"]
    assert got[0]["score"] > 0.95 and 0.8 < got[2]["score"] < 0.97
    assert fit_languages(train.limit(0)) is None


def test_line_hash_ignores_case_of_ascii_letters_only():
    from paceline.llm.lines import line_hash

    assert line_hash(" ABÄ ", 3) == hashlib.blake2b("abÄ".encode(), digest_size=16).digest()
    assert line_hash(" ab ", 3) is None
