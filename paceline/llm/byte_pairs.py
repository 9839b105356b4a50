"""Byte-level BPE over rank files, in both directions.

A text is split into pre-tokens. Most are whole entries of the vocabulary: a
minimal perfect hash finds these, for all pre-tokens of a batch at once. Every
other one is merged from single bytes, over a linked list of its parts, with a
heap that yields the next pair by rank. Splitting and look-up work on arrays of
bytes, so no string is made for a word.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.llm.files import open_file
from paceline.llm.text_arrays import mix, slices, span_hashes, text_bytes

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Characters that Unicode counts as white space.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: What an apostrophe takes with it, if a pre-token begins with it.
ENDINGS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]
#: Bytes that are split together; longer texts are worked on in parts.
WINDOW = 1 << 20
#: Merged pre-tokens that a process remembers.
KNOWN = 500_000


def _character_kinds() -> np.ndarray:
    """The kind of every character, by the Unicode tables that rank files are used with."""
    import tiktoken

    characters = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        table = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        kinds[[ord(c) for c in table.decode(table.encode_ordinary(characters))]] = kind
    kinds[WHITE] = SPACE
    return kinds


_kinds: np.ndarray | None = None


def byte_kinds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of UTF-8 text the kind of its character, and whether it begins one."""
    global _kinds
    if _kinds is None:
        _kinds = _character_kinds()
    kinds, leads = _kinds[data], (data & 0xC0) != 0x80
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        code = data[at].astype(np.int64) & (0xFF >> (size + 1))
        for k in range(1, 4):
            code = np.where(size > k, (code << 6) | (data[np.minimum(at + k, len(data) - 1)] & 0x3F), code)
        kind = _kinds[np.minimum(code, 0x10FFFF)]
        for k in range(4):
            on = size > k
            kinds[np.minimum(at[on] + k, len(data) - 1)] = kind[on]
    return kinds, leads


def pre_tokens(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each pre-token begins. ``starts`` are the places where texts begin.

    A pre-token is a run of letters, of numbers, or of other characters, each
    with one space before it if there is one; a run of white space, of which
    the last character stands alone before anything else; or an apostrophe
    with one of ``ENDINGS``.
    """
    kinds, leads = byte_kinds(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[starts], edge[-1] = True, True
    before = np.concatenate([[SPACE], kinds[:-1]])
    begins = leads & ((kinds != before) | edge[:-1])
    # The last white character before something else begins a pre-token ...
    solid = np.flatnonzero(begins & (kinds != SPACE) & (before == SPACE) & ~edge[:-1])
    last = solid - 1
    for _ in range(3):
        last = np.where(leads[last], last, last - 1)
    begins[last] = True
    # ... and takes what follows with it if it is a space.
    begins[solid[data[last] == 0x20]] = False
    quote = np.flatnonzero(begins & (data == 0x27))
    for ending in ENDINGS:
        held = np.ones(len(quote), bool)
        for k, letter in enumerate(ending, 1):
            at = np.minimum(quote + k, len(data) - 1)
            held &= (quote + k < len(data)) & ~edge[at] & (data[at] == letter)
        after = quote[held] + len(ending) + 1
        begins[quote[held] + 1] = False
        begins[after[after < len(data)]] = True
    return np.flatnonzero(begins)


def windows(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Cut texts into parts of about ``WINDOW`` bytes: begin, end, and where texts begin within.

    Texts are cut only where a space follows an ASCII letter, which always
    parts two pre-tokens. Without such a place a part is longer.
    """
    at = 0
    while at < len(data):
        to = min(at + WINDOW, len(data))
        while to < len(data):
            more = min(to + 4096, len(data))
            text = data[to - 1 : more]
            cut = np.flatnonzero((text[1:] == 0x20) & ((text[:-1] | 0x20) >= 97) & ((text[:-1] | 0x20) <= 122))
            if len(cut):
                to += int(cut[0])
                break
            to = more
        inside = starts[(starts > at) & (starts < to)] - at
        yield at, to, np.concatenate([[0], inside]).astype(np.int64)
        at = to


@dataclass
class PerfectHash:
    """A minimal perfect hash: each of n keys (64-bit, all different) has its own place from 0 to n - 1.

    Keys fall into buckets. A bucket of several keys has a seed that sends them
    to free places; one with a single key has that key's place itself.
    """

    seeds: np.ndarray
    size: int

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        size = len(keys)
        bucket = keys % np.uint64(size)
        order = np.argsort(bucket, kind="stable")
        first = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(size)))
        groups = sorted(np.split(order, first[1:]), key=len, reverse=True)
        seeds, taken = np.zeros(size, np.int64), np.zeros(size, bool)
        for k, group in enumerate(groups):
            if len(group) == 1:
                left = [g[0] for g in groups[k:]]
                seeds[bucket[left].astype(np.int64)] = -1 - np.flatnonzero(~taken)[: len(left)]
                break
            seed = 1
            while True:
                places = (mix(keys[group] + np.uint64(seed)) % np.uint64(size)).astype(np.int64)
                if not taken[places].any() and len(set(places.tolist())) == len(places):
                    break
                seed += 1
            taken[places] = True
            seeds[int(bucket[group[0]])] = seed
        return cls(seeds, size)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key. One that the hash was not built for gets any place."""
        seeds = self.seeds[(keys % np.uint64(self.size)).astype(np.int64)]
        hashed = (mix(keys + np.maximum(seeds, 0).astype(np.uint64)) % np.uint64(self.size)).astype(np.int64)
        return np.where(seeds < 0, -1 - seeds, hashed)


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``begin``, ``begin`` + 1, ... of each range, ``size`` of them, end to end."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass
class BytePairs:
    """A vocabulary of byte strings, numbered by merge rank."""

    ranks: dict[bytes, int]
    known: dict[bytes, list[int]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """Read a rank file: in each line an entry in base64, a space and its rank."""
        with open_file(path) as file:
            lines = file.read().splitlines()
        return cls({base64.b64decode(entry): int(rank) for entry, _, rank in (line.partition(b" ") for line in lines) if entry})

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    @cached_property
    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all entries end to end, in order of rank, and where each begins (one more at the end)."""
        by_rank = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for entry, rank in self.ranks.items():
            by_rank[rank] = entry
        return np.frombuffer(b"".join(by_rank), np.uint8), np.cumsum([0, *map(len, by_rank)])

    @cached_property
    def table(self) -> tuple[PerfectHash, np.ndarray]:
        """The perfect hash of all entries, and the rank at each of its places."""
        data, starts = self.entries
        used = np.flatnonzero(np.diff(starts))
        keys = span_hashes(data, starts[used], starts[used + 1])
        table = PerfectHash.build(keys)
        ranks = np.empty(len(used), np.int64)
        ranks[table.places(keys)] = used
        return table, ranks

    def whole(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The rank of each span of ``data`` that is an entry, compared byte by byte; -1 for others."""
        table, ranks = self.table
        stored, starts = self.entries
        found = ranks[table.places(span_hashes(data, begin, end))]
        size = end - begin
        like = np.flatnonzero(starts[found + 1] - starts[found] == size)
        differ = data[_ranges(begin[like], size[like])] != stored[_ranges(starts[found[like]], size[like])]
        first = np.cumsum(size[like]) - size[like]
        out = np.full(len(begin), -1)
        if len(like):
            out[like] = np.where(np.add.reduceat(differ, first, dtype=np.int64) == 0, found[like], -1)
        return out

    def merge(self, word: bytes) -> list[int]:
        """Merge the bytes of ``word``, always the pair of lowest rank, the leftmost of equals."""
        size, rank_of = len(word), self.ranks.get
        ends = list(range(1, size + 1))  # of the part that begins here; 0: merged into another
        back = list(range(-1, size))  # where the part before begins
        heap = [(rank, at, at + 1, at + 2) for at in range(size - 1) if (rank := rank_of(word[at : at + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, middle, end = heapq.heappop(heap)
            if ends[at] != middle or ends[middle] != end:
                continue  # one of the two parts has grown since
            ends[at], ends[middle], back[end] = end, 0, at
            if end < size and (rank := rank_of(word[at : ends[end]])) is not None:
                heapq.heappush(heap, (rank, at, end, ends[end]))
            if at and (rank := rank_of(word[back[at] : end])) is not None:
                heapq.heappush(heap, (rank, back[at], at, end))
        return [rank_of(word[at:end]) for at, end in enumerate(ends) if end]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin (one more at the end)."""
        data, starts = text_bytes(column)
        out, places, total = [], [], 0
        for at, to, inside in windows(data, starts[:-1]):
            part = data[at:to]
            begin = pre_tokens(part, inside)
            end = np.append(begin[1:], len(part))
            found = self.whole(part, begin, end)
            rare = np.flatnonzero(found < 0)
            raw = part.tobytes()
            if len(self.known) > KNOWN:
                self.known.clear()
            merged = []
            for a, b in zip(begin[rare].tolist(), end[rare].tolist()):
                word = raw[a:b]
                if (ids := self.known.get(word)) is None:
                    ids = self.known[word] = self.merge(word)
                merged.append(ids)
            size = np.ones(len(begin), np.int64)
            size[rare] = [len(ids) for ids in merged]
            first = np.concatenate([[0], np.cumsum(size)])
            ids = np.empty(first[-1], np.uint32)
            ids[first[:-1]] = np.maximum(found, 0)
            ids[_ranges(first[rare], size[rare])] = [i for ids in merged for i in ids]
            out.append(ids)
            places.append((at, to, total, begin, first))
            total += len(ids)
        offsets = np.full(len(starts), total)
        for at, to, before, begin, first in places:
            on = (starts >= at) & (starts < to)
            offsets[on] = before + first[np.searchsorted(begin, starts[on] - at)]
        return np.concatenate(out) if out else np.empty(0, np.uint32), offsets

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        stored, starts = self.entries
        return stored[_ranges(starts[ids], starts[ids.astype(np.int64) + 1] - starts[ids])].tobytes()


def encode_texts(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Every whole text as ids: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    Strings of special tokens are ordinary text, and no token is added. A null
    or empty text has no ids. Rows that repeat a ``doc_id``, or have none, are
    encoded like any other; other columns are left out. Long texts are worked
    on in parts, without a change to the result.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            ids, starts = vocabulary.encode(batch["text"])
            raw = memoryview(ids.astype("<u4").tobytes())
            column = pa.array([raw[4 * a : 4 * b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), column], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Give ``encoded`` rows (``doc_id``, ``ids``) their ``text`` back, as bytes; null ``ids`` are an empty text."""

    def run(batches):
        for batch in slices(batches, "ids"):
            texts = [vocabulary.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text binary")


def digest_ids(encoded: DataFrame, vocabulary: BytePairs, piece: int = 1 << 18) -> DataFrame:
    """Decode ``encoded`` rows and digest both forms, to compare tokenizers or runs without storing texts again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` of the decimal ids joined
    by commas, and ``decoded_sha256`` of the decoded bytes, in lower-case hex.
    Long texts are digested ``piece`` ids at a time.
    """
    written = [f",{rank}".encode() for rank in range(len(vocabulary.entries[1]))]

    def run(batches):
        for batch in batches:
            counts, digests = [], []
            for raw in batch["ids"]:
                ids = np.frombuffer(raw.as_buffer() or b"", "<u4")
                of_ids, of_text = hashlib.sha256(), hashlib.sha256()
                for at in range(0, len(ids), piece):
                    some = ids[at : at + piece]
                    of_ids.update(b"".join(map(written.__getitem__, some.tolist()))[at == 0 :])
                    of_text.update(vocabulary.decode(some))
                counts.append(len(ids))
                digests.append((of_ids.hexdigest(), of_text.hexdigest()))
            columns = [pa.array(counts, pa.int64()), *(pa.array([d[k] for d in digests], pa.string()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
