"""Aligning the tokens of two tokenizers over the same texts.

Both token sequences of a text cover the same bytes. A place where a token of
each ends is a cut that both share. Cuts are found by divide and conquer: in
an interval between two shared cuts the ends near its middle are looked up in
the other sequence by bisection, and the first shared one splits the interval.
An interval without one is a group: the fewest tokens on both sides that stand
for the same bytes. All intervals of a batch are worked on together.

The last tokens of a group end together and are linked. As one of them then
holds the other's bytes at its end, there are no more kinds of links than the
entries of both vocabularies have bytes. Counts of them fit in every executor.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.files import open_file
from paceline.llm.text_arrays import slices
from paceline.llm.token_files import Encoder

#: Spaces and what follows them up to the next space.
UNIT = re.compile(r" +[^ ]*")
#: Pieces of text that each of the two tokenizers remembers, and bytes of text that are encoded together.
KNOWN_PIECES, SLICE_BYTES = 150_000, 1 << 19
#: Ends in an interval that isn't halved any further.
SHORT = 32


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for each byte: printable Latin-1 as
    itself, the others in order from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class ByteLevelTokens:
    """A byte-level tokenizer from its JSON file, and the bytes that each id stands for."""

    def __init__(self, path: str):
        self.encoder, letters = Encoder(path, special=False, remember=KNOWN_PIECES), _byte_letters()
        vocabulary = json.loads(self.encoder.tokenizer.to_str())["model"]["vocab"]
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, k in vocabulary.items():
            self.bytes[k] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text with a space before it."""
        return [np.frombuffer(ids, "<u4")[:-1] for ids in self.encoder.encode([f" {t}" for t in texts], end=0)]


class PieceTokens:
    """A sentence-piece model, which puts a space before each text, and the bytes that each id stands for.

    If no entry holds a space after anything else, tokens never reach across
    the beginning of a run of spaces. What lies between two of these is then
    encoded once and remembered.
    """

    def __init__(self, path: str):
        import sentencepiece

        with open_file(path) as file:
            self.model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        byte = [self.model.is_byte(k) for k in range(len(pieces))]
        self.bytes = [bytes([int(p[3:-1], 16)]) if b else p.replace("▁", " ").encode() for p, b in zip(pieces, byte)]
        self.by_unit = not any("▁" in p.lstrip("▁") for p in pieces)
        self.space = np.array([self.model.piece_to_id("▁")], "<u4").tobytes()
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text with a space before it."""
        if not self.by_unit:
            return [np.frombuffer(ids, "<u4") for ids in self._whole(texts)]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        self.known[" "] = self.space
        units = [UNIT.findall(f" {t}") for t in texts]
        new = list(set().union(*units).difference(self.known))
        self.known.update(zip(new, self._whole([u[1:] for u in new])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, u)), "<u4") for u in units]


@functools.cache
def tokenizers(byte_level_path: str, piece_path: str) -> tuple[ByteLevelTokens, PieceTokens]:
    """One pair for each Python process, so that tasks share what they remember."""
    return ByteLevelTokens(byte_level_path), PieceTokens(piece_path)


def shared_cuts(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which ends in ``a`` are in ``b`` too. Both ascend.

    ``starts`` says where each text begins in ``a`` (one more at the end); the
    last end of a text is always shared. Intervals of at most ``SHORT`` ends
    are split at all shared ones at once.
    """
    cuts = np.zeros(len(a), bool)
    low, high = starts[:-1], starts[1:] - 1  # ends from low to high - 1 lie within the interval
    low, high = low[high >= starts[:-1]], high[high >= starts[:-1]]
    cuts[high] = True
    while len(low):
        split, found_low, found_high = [], [], []
        middle, step = (low + high) // 2, 0
        while len(low):
            step = -step if step > 0 else 1 - step
            at = middle + step - 1 if step > 0 else middle + step
            inside = (at >= low) & (at < high)
            place = np.clip(at, 0, len(a) - 1)
            shared = inside & (b[np.searchsorted(b, a[place])] == a[place])
            split.append(at[shared])
            found_low.append(low[shared])
            found_high.append(high[shared])
            open_ = ~shared & ((middle - abs(step) >= low) | (middle + abs(step) - 1 < high))
            low, high, middle = low[open_], high[open_], middle[open_]
        split, found_low, found_high = map(np.concatenate, (split, found_low, found_high))
        cuts[split] = True
        low, high = np.concatenate([found_low, split + 1]), np.concatenate([split, found_high])
        low, high = low[low < high], high[low < high]
        short = high - low <= SHORT
        at = spans(np.sort(low[short]), np.sort(high[short]))
        cuts[at] = b[np.searchsorted(b, a[at])] == a[at]
        low, high = low[~short], high[~short]
    return cuts


def spans(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` to below its ``high``, end to end."""
    size = high - low
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


@functools.cache
def _written() -> list[str]:
    """Ids below 2**17 with a comma, a bar and a semicolon after each."""
    return [f"{k}{sign}" for k in range(1 << 17) for sign in ",|;"]


def write_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
    """Groups as text: ``1,2|3;4|5,6`` is two groups, the ids of ``a`` before each bar.

    ``last_a`` and ``last_b`` say which ids end a group.
    """
    sizes = np.stack([np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)], axis=1).ravel()
    of_b = np.repeat(np.arange(len(sizes)) % 2, sizes) == 1
    ids = np.empty(len(of_b), np.int64)
    ids[~of_b], ids[of_b] = a, b
    after, last = np.zeros(len(ids), np.int64), np.cumsum(sizes) - 1
    after[last[::2]], after[last[1::2]] = 1, 2
    return "".join(map(_written().__getitem__, (3 * ids + after).tolist()))[:-1]


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Encode every whole text with both tokenizers and group the tokens that stand for the same bytes.

    Returns ``doc_id``; the numbers of tokens ``n_a`` and ``n_b`` of the
    byte-level and the piece tokenizer; their ids in ``groups``, written as
    ``1,2|3;4|5,6``; and ``links``, the two last ids of each group, that of the
    byte-level tokenizer in the high 32 bits. Both see the text after a space,
    and strings of special tokens as ordinary text. A text has no tokens if it
    is null or empty, or if one of the two gives back other bytes than it got,
    as a piece tokenizer does for U+2581. Repeated rows are aligned like any
    other; other columns are left out. Both files must exist on every executor.
    """

    def run(batches):
        one, two = tokenizers(byte_level_path, piece_path)
        sizes = [np.array(list(map(len, t.bytes))) for t in (one, two)]
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = [t or "" for t in batch["text"].to_pylist()]
            a, b = one.encode(texts), two.encode(texts)
            for k, text in enumerate(texts):
                raw = f" {text}".encode()
                if not text or any(b"".join(map(t.bytes.__getitem__, ids.tolist())) != raw for t, ids in ((one, a[k]), (two, b[k]))):
                    a[k] = b[k] = np.empty(0, np.uint32)
            at_a, at_b = (np.cumsum([0, *map(len, x)]) for x in (a, b))
            all_a, all_b = np.concatenate(a), np.concatenate(b)
            ends_a, ends_b = (np.cumsum(size[x], dtype=np.int64) for size, x in zip(sizes, (all_a, all_b)))
            last_a = np.flatnonzero(shared_cuts(ends_a, ends_b, at_a))
            last_b = np.searchsorted(ends_b, ends_a[last_a])
            at = np.searchsorted(last_a, at_a)
            groups = [write_groups(a[k], b[k], last_a[at[k] : at[k + 1]] - at_a[k], last_b[at[k] : at[k + 1]] - at_b[k]) for k in range(len(texts))]
            links = (all_a[last_a].astype(np.int64) << 32) | all_b[last_b]
            columns = [pa.array(np.diff(at_a)), pa.array(np.diff(at_b)), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(links))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` occurs in all texts: ``times``, and ``best``, whether no other link of its low id does more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))
    most = F.max("times").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("times") == most)


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each row how well its links agree with those of all texts.

    ``row`` must number the rows of ``aligned``. Adds ``n_best``, the links
    that are ``best``, and ``count_sum``, the sum of ``times`` over its links.
    """
    known = F.broadcast(counts)  # not more rows than the entries of both vocabularies have bytes
    sums = aligned.select("row", F.explode("links").alias("link")).join(known, "link").groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("times").alias("count_sum")
    )
    return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
