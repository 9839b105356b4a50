"""Byte pairs, token alignment and vector codes against the tokenizers' own libraries and plain Python."""

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paceline.llm import byte_pairs, jobs, vector_codes
from paceline.llm.alignment import align_tokens, count_links, score_links, shared_cuts
from paceline.llm.byte_pairs import BytePairs, PerfectHash, decode_texts, digest_ids, encode_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not os.path.isdir(FOLDER), reason="TOKENIZER_DIR names no folder")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = ["'s", "'re", "'", "''", "'ll", "a", "Zé", "  ", " ", "\n", "\t", "　", "\xa0", "1", "²", "!", "?!", "你好", "\U0001f600", "don't", "\x1c", "the ", "ing", "<|endoftext|>", "<s>", "\x00"]


def odd_texts(n):
    rng = random.Random(4)
    return [None, "", " ", "▁", "x▁y", "long " * 3000, "unbroken" * 2000] + ["".join(rng.choices(BITS, k=rng.randrange(40))) for _ in range(n)]


def documents(spark, texts):
    """Documents with a repeated row, a row without an id, and columns named like results."""
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[-1], (None, "no id", 1, "x")], "doc_id long, text string, ids int, a string")


@needs_files
def test_byte_pairs_equal_the_library_and_come_back(spark, monkeypatch):
    import tiktoken

    monkeypatch.setattr(byte_pairs, "WINDOW", 1000)
    vocabulary = BytePairs.load(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = odd_texts(1500)
    ids, starts = vocabulary.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain.encode_ordinary(t or "") for t in texts]
    docs = documents(spark, texts[:300])
    encoded = encode_texts(docs, vocabulary)
    digests = {r["doc_id"]: r for r in digest_ids(encoded, vocabulary, piece=7).collect()}
    decoded = {r["doc_id"]: r for r in decode_texts(encoded, vocabulary).collect()}
    assert encoded.count() == 302 and len(digests) == len(decoded) == 301
    for k, text in enumerate(texts[:300]):
        want, text = plain.encode_ordinary(text or ""), (text or "").encode()
        assert (np.frombuffer(decoded[k]["ids"], "<u4").tolist(), bytes(decoded[k]["text"])) == (want, text)
        sums = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, want)).encode(), text)]
        assert list(digests[k]) == [k, len(want), *sums]
    assert digest_ids(encode_texts(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    for n in (1, 2, 50, 5000):
        keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
        assert sorted(PerfectHash.build(keys).places(keys)) == list(range(n))


def test_shared_cuts_match_a_plain_intersection():
    rng = random.Random(7)
    for _ in range(300):
        texts = [[sorted({*rng.sample(range(1, n), rng.randrange(n)), n}) for _ in "ab"] for n in [rng.randrange(1, 400) for _ in range(3)]]
        a, b = (np.concatenate([np.array(t[k]) + 1000 * i for i, t in enumerate(texts)]) for k in (0, 1))
        ends = np.array([1000 * i + t[0][-1] for i, t in enumerate(texts)])
        # The last end of each text is one of both, and texts follow each other.
        starts = np.concatenate([[0], np.searchsorted(a, ends) + 1])
        assert (shared_cuts(a, b, starts) == np.isin(a, b)).all()


@needs_files
def test_alignment_matches_plain_python(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = [f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"]
    one, two = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    from paceline.llm.alignment import _byte_letters

    letters = _byte_letters()

    def ends(tokens):
        out = [0]
        for token in tokens:
            out.append(out[-1] + len(token))
        return out[1:]

    def groups(text):
        a = one.encode(f" {text}", add_special_tokens=False).ids
        b = two.encode(text)
        bytes_a = [bytes(letters[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(two.id_to_piece(i)[3:-1], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            return []
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        out, at_a, at_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            out.append((a[at_a:to_a], b[at_b:to_b]))
            at_a, at_b = to_a, to_b
        return out

    texts = [t for t in odd_texts(150) if len(t or "") < 10_000]
    docs = documents(spark, texts)
    want = {k: groups(t or "") for k, t in enumerate(texts)} | {None: groups("no id")}
    rows = [*want, len(texts) - 1]
    counts = collections.Counter((g[0][-1], g[1][-1]) for k in rows for g in want[k])
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    aligned = align_tokens(docs, *paths).withColumn("row", F.monotonically_increasing_id())
    found = count_links(aligned)
    assert {divmod(r["link"], 1 << 32): (r["times"], r["best"]) for r in found.collect()} == {p: (n, n == best[p[1]]) for p, n in counts.items()}
    got = score_links(aligned, found).select("doc_id", "n_a", "n_b", "n_best", "count_sum", "groups", "links").collect()
    assert len(got) == len(rows)
    for r in got:
        own = want[r["doc_id"]]
        pairs = [(g[0][-1], g[1][-1]) for g in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        sizes = [sum(len(g[k]) for g in own) for k in (0, 1)]
        assert list(r)[:6] == [r["doc_id"], *sizes, sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), text]
        assert [divmod(x, 1 << 32) for x in r["links"]] == pairs
    assert want[3] == want[4] == [] and len(want[5]) > 0
    assert score_links(aligned.limit(0), found).count() == count_links(align_tokens(docs.limit(0), *paths)).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's method that compares every part with every entry in every round, on Python's whole numbers."""
    cut = {k: [v[i : i + len(v) // parts] for i in range(0, len(v), len(v) // parts)] for k, v in vectors.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = collections.defaultdict(list)
            for x in cut.values():
                members[nearest(p, x[p])[1]].append(x[p])
            for k, own in members.items():
                books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    return {k: [nearest(p, x[p]) for p in range(parts)] for k, x in cut.items()}, books


@pytest.mark.parametrize(("scale", "rounds"), [(4, 4), (256, 2), (10**7, 2)])
def test_vector_codes_match_plain_lloyd(spark, scale, rounds):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(250, 8)).astype("float32")
    vectors[::3] = vectors[0]  # a frequent vector, also among the first entries
    rows = [(k, v.tolist(), k % 3 or None, "x") for k, v in enumerate(vectors)]
    bad = [(300, None), (-1, [1.0] * 7 + [float("nan")]), (302, [1.0] * 7 + [None]), (303, [float("inf")] * 8), (304, [1.0]), (305, [])]
    table = spark.createDataFrame(rows + [(k, v, 1, "x") for k, v in bad], "vec_id long, embedding array<float>, label int, code string").repartition(5)
    coded, books = vector_codes.compress_vectors(table, parts=4, entries=16, rounds=rounds, scale=scale)
    whole = {k: [int(x) for x in np.floor(v.astype(float) * scale)] for k, v in enumerate(vectors)}
    want, want_books = plain_codes(whole, 4, 16, rounds)
    assert books.tolist() == want_books
    got = {r["vec_id"]: (list(r["code"]), r["error"], r["label"]) for r in coded.collect()}
    assert got == {k: ([e for _, e in x], sum(d for d, _ in x), k % 3 or None) for k, x in want.items()}


def test_codes_of_no_and_of_few_vectors(spark):
    table = spark.createDataFrame([(2, [0.5, -0.5], 1), (1, [0.25, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.compress_vectors(table, parts=2)
    assert books.tolist() == [[[64], [128]], [[0], [-128]]]
    assert sorted((r["vec_id"], list(r["code"]), r["error"]) for r in coded.collect()) == [(1, [0, 0], 0), (2, [1, 1], 0)]
    coded, books = vector_codes.compress_vectors(table.limit(0))
    assert (coded.count(), books.size) == (0, 0)
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(table, parts=3)


def test_totals_by_key_join_frequent_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "FREQUENT", 10)
    keys = [None] * 30 + [1] * 40 + [k for k in range(2, 32) for _ in (0, 1)]
    rows = spark.createDataFrame(list(enumerate(keys)), "n long, key int")
    got = vector_codes.with_total(rows, "key", "n", "total")
    sums = collections.Counter()
    for n, key in enumerate(keys):
        sums[key] += n
    assert sorted((r["n"], r["total"]) for r in got.collect()) == [(n, sums[key]) for n, key in enumerate(keys)]


@needs_files
def test_jobs_cover_all_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert jobs.byte_pair_ids(spark, f"{data_dir}/sf0.001").count() == jobs.token_alignment(spark, f"{data_dir}/sf0.001").count() == docs
    codes = jobs.vector_codes(spark, f"{data_dir}/odd")
    row = codes.first()
    assert len(row["code"]) == 32 and len(row["codebooks_sha256"]) == 64
    sums = {r["label_error"] for r in codes.select("label_error").distinct().collect()}
    assert codes.selectExpr("sum(error)").first()[0] <= sum(sums) or len(sums) == 1
