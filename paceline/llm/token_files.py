"""Token-id files for short documents.

Documents are encoded in order of ``doc_id``, and each is compressed on its
own with zstandard. One dictionary, trained on the id arrays of a sample, is
shared by all files: it makes up for the little that a short text alone
offers a compressor. A file is

    frames | index | footer

The index has, for every document, its id (int64), where its frame begins
(uint64), the frame's bytes (uint32) and its tokens (uint32). The footer has
the first 16 bytes of the dictionary's SHA-256, the number of documents
(uint64) and the magic ``IDZ1``. Ids are little-endian uint32.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.files import new_file, open_file
from paceline.llm.text_arrays import slices
from paceline.session import work_dir

INDEX = np.dtype([("doc_id", "<i8"), ("at", "<u8"), ("size", "<u4"), ("tokens", "<u4")])
FOOTER = "<16sQ4s"
MAGIC = b"IDZ1"
#: A run without white space and one space before it, or white space; and how many of them are remembered.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
KNOWN_PIECES = 1_000_000
#: Documents that the dictionary is trained on, the longest of them in bytes, and its size.
SAMPLE_ROWS, SAMPLE_BYTES, DICTIONARY_BYTES = 2000, 1 << 14, 1 << 16
#: Bytes of text that a file holds, about.
FILE_BYTES = 64 << 20


class Encoder:
    """Encodes whole texts with a tokenizer from its JSON file.

    With ``special``, the string of a special token in a text gives that
    token's id, as the tokenizer does by itself; without, it is ordinary text.
    Byte-level tokenizers never join what stands on both sides of a space, so
    for them each distinct piece of text between spaces is encoded once and
    remembered. Texts that hold a special token are encoded whole.
    """

    def __init__(self, path: str, special: bool = True, remember: int = KNOWN_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        split = json.loads(self.tokenizer.to_str())
        strings = [re.escape(t["content"]) for t in split["added_tokens"] if special or not t["special"]]
        self.added = re.compile("|".join(strings)) if strings else None
        by = split["pre_tokenizer"] or {}
        self.by_piece = split["normalizer"] is None and by.get("type") == "ByteLevel" and by.get("use_regex", True) and not by.get("add_prefix_space")
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """The ids of each text and then ``end``, as little-endian uint32. A null text is empty."""
        texts, last = [t or "" for t in texts], struct.pack("<I", end)
        if not self.by_piece:
            return [ids + last for ids in self._whole(texts)]
        whole = {t for t in texts if self.added.search(t)} if self.added else set()
        pieces = [[t] if t in whole else PIECE.findall(t) for t in texts]
        if len(self.known) > self.remember:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        self.known.update(zip(new, self._whole(new)))
        return [b"".join(map(self.known.__getitem__, p)) + last for p in pieces]


@functools.cache
def encoder(path: str, special: bool = True) -> Encoder:
    """One encoder for each Python process, so that tasks share what it remembers."""
    return Encoder(path, special)


def train_dictionary(docs: DataFrame, tokenizer_path: str, end: int = 0) -> bytes:
    """Train the shared dictionary on at most ``SAMPLE_ROWS`` documents, picked by a hash of ``doc_id``.

    Longer texts than ``SAMPLE_BYTES`` aren't picked. Empty if there is too little text to learn from.
    """
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).distinct()
    texts = docs.where(f"octet_length(text) <= {SAMPLE_BYTES}").select("doc_id", "text").join(F.broadcast(picked), "doc_id").toPandas()
    arrays = encoder(tokenizer_path).encode(sorted(texts["text"]), end)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, dictionary: bytes, end: int = 0) -> DataFrame:
    """Encode every whole text, add the id ``end`` and write files in ascending ``doc_id`` order.

    ``tokenizer_path`` must exist on every executor. Returns a row per file:
    its number, ``file`` path, ``documents`` and ``tokens``. A null text is
    empty; a null ``doc_id`` is stored as -1. Rows that repeat a ``doc_id``
    are stored next to each other.
    """

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        index, at, file = [], 0, f"{folder}/{part:06d}.idz"
        first = next(batches, None)
        if first is None:
            return
        with new_file(file) as out:
            for batch in slices((b for group in ([first], batches) for b in group), "text"):
                ids = batch["doc_id"].fill_null(-1).to_pylist()
                for doc_id, raw in zip(ids, encoder(tokenizer_path).encode(batch["text"].to_pylist(), end)):
                    frame = press.compress(raw)
                    out.write(frame)
                    index.append((doc_id, at, len(frame), len(raw) // 4))
                    at += len(frame)
            index = np.array(index, INDEX)
            out.write(index.tobytes())
            out.write(struct.pack(FOOTER, hashlib.sha256(dictionary).digest()[:16], len(index), MAGIC))
        yield pa.RecordBatch.from_pylist([{"number": part, "file": file, "documents": len(index), "tokens": int(index["tokens"].sum(dtype=np.int64))}])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange(max(8, size // FILE_BYTES), "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "number long, file string, documents long, tokens long")


class TokenFile:
    """Random access to the documents of one token-id file."""

    def __init__(self, path: str, dictionary: bytes):
        self.file = open_file(path)
        size, foot = self.file.size(), struct.calcsize(FOOTER)
        digest, documents, magic = struct.unpack(FOOTER, self.file.read_at(foot, size - foot))
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest()[:16]:
            raise ValueError(f"{path} is no token-id file written with this dictionary")
        length = documents * INDEX.itemsize
        self.index = np.frombuffer(self.file.read_at(length, size - foot - length), INDEX)
        self._open = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def __getitem__(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        _, at, size, tokens = self.index[k]
        return np.frombuffer(self._open.decompress(self.file.read_at(int(size), int(at)), max_output_size=4 * int(tokens)), "<u4")


def read_token_files(files: DataFrame, dictionary: bytes) -> DataFrame:
    """Read files (``file``, and ``start``, the tokens before each) back: ``doc_id``, ``start`` and ``ids`` of every document."""

    def run(batches):
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                stored = TokenFile(path, dictionary)
                starts = start + np.concatenate([[0], np.cumsum(stored.index["tokens"], dtype=np.int64)])
                for k in range(0, len(stored.index), 512):
                    ids = [stored[j] for j in range(k, min(k + 512, len(stored.index)))]
                    doc_ids = stored.index["doc_id"][k : k + 512]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == -1), pa.array(starts[k : k + len(ids)]), pa.array([x.tobytes() for x in ids], pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    return files.select("file", "start").mapInArrow(run, "doc_id long, start long, ids binary")


def store_tokens(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end: int = 0) -> tuple[DataFrame, bytes]:
    """Write all documents as token-id files; returns the files with their ``start``, and the dictionary.

    ``folder`` defaults to a new one in the session's checkpoint folder.
    """
    folder = folder or work_dir(docs.sparkSession, "tokens")
    dictionary = train_dictionary(docs, tokenizer_path, end)
    written = sorted(write_token_files(docs, folder, tokenizer_path, dictionary, end).collect())  # a row for each file
    starts = np.concatenate([[0], np.cumsum([r["tokens"] for r in written], dtype=np.int64)])
    rows = [(r["file"], int(start), r["documents"]) for r, start in zip(written, starts)]
    files = docs.sparkSession.createDataFrame(rows, "file string, start long, documents long")
    return files.repartition(max(1, len(rows))), dictionary
