"""WARC archives of web pages, with one index in global order.

Each task writes an archive and, sorted by URL key and time, a run of index
entries for it. The runs are then merged by a tree of losers: the next entry
is found by one comparison a level. Every merge task takes a range of the key
order out of all runs, so the merged parts, end to end, list the captures of
every URL in order of time.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
import zlib
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.files import new_file, open_file
from paceline.llm.tables import stored
from paceline.llm.text_arrays import slices
from paceline.session import work_dir

ENTRY = "url_key string, captured string, page_id long, file string, at long, size long"
KEY = ("url_key", "captured", "page_id")
RECORD_ID = "urn:x-page:"
#: The time of a page that has none.
NO_TIME = "1970-01-01T00:00:00Z"
#: Runs that one merge reads; more are merged in several rounds.
FAN_IN = 64
#: About as many entries set the borders between merge tasks, and entries per task.
SAMPLE_ROWS, PART_ROWS = 5000, 100_000


def url_key(url: str | None) -> str:
    """A URL in sorting form: host labels from the last to the first, then path and query, in lower case.

    Scheme, ``www.``, port and fragment are left out. A null URL is '-'.
    """
    if not url:
        return "-"
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    tail = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}){tail}".lower()


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(url: str | None, page_id: int, captured: str, payload: bytes, first: int) -> bytes:
    """One compressed WARC record: a response, or a revisit if ``first`` is another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first == page_id else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
        f"WARC-Date: {captured}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s+", "%20", url.strip()))
    if first != page_id:
        head += [f"WARC-Refers-To: <{RECORD_ID}{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    block = http + payload
    press = zlib.compressobj(6, wbits=31)
    return press.compress("\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + press.flush()


def parse(data: bytes) -> dict:
    """What a compressed record says: its page, payload size and digest, type, and the page that it refers to."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_ID)) if name in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def write_archives(pages: DataFrame, folder: str, captured: str | Column, least: int = 0) -> DataFrame:
    """Write every page to an archive in ``folder``; returns the index runs, one file each, as a stored table.

    Of pages whose payloads are equal and have ``least`` bytes or more, the
    one with the largest ``page_id`` is stored whole, and the others refer to it.
    Spark can deal a very common payload to several tasks, each with an archive of its own.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.coalesce(F.lit(captured), F.lit(NO_TIME)).alias("captured"), F.sha1(html.cast("binary")).alias("same"))
    # Stored first, because Spark splits a hot key only between two tables that are shuffled for the join.
    last = stored(rows.groupBy("same").agg(F.max("page_id").alias("first")), "payloads")
    joined = rows.join(last, "same").select("page_id", "url", "html", "captured", F.when(F.octet_length("html") >= least, F.col("first")).otherwise(F.col("page_id")).alias("first"))

    def run(batches):
        from pyspark import TaskContext

        entries, at, first = [], 0, next(batches, None)
        if first is None:
            return
        file = f"{folder}/archive/{TaskContext.get().partitionId():06d}.warc.gz"
        with new_file(file) as out:
            for batch in slices((b for group in ([first], batches) for b in group), "html"):
                for row in batch.to_pylist():
                    data = record(row["url"], row["page_id"], row["captured"], row["html"].encode(), row["first"])
                    out.write(data)
                    entries.append((url_key(row["url"]), row["captured"], row["page_id"], file, at, len(data)))
                    at += len(data)
        entries.sort(key=lambda e: e[:3])
        for k in range(0, len(entries), 5000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries[k : k + 5000])], ["url_key", "captured", "page_id", "file", "at", "size"])

    joined.where("page_id is not null").mapInArrow(run, ENTRY).write.parquet(f"{folder}/runs")
    return pages.sparkSession.read.schema(ENTRY).parquet(f"{folder}/runs")


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted iterators with a tree of losers.

    Each inner node keeps the run that lost there; the winner of all is on
    top. After it gives an entry, only the games on its way up are played again.
    """
    k = len(runs)
    heads = [next(r, None) for r in runs]
    less = lambda a, b: heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if less(a, b) else (b, a)
    top = winners[1] if k > 1 else 0
    while k and heads[top] is not None:
        yield heads[top]
        heads[top] = next(runs[top], None)
        node = (top + k) // 2
        while node:
            if less(losers[node], top):
                top, losers[node] = losers[node], top
            node //= 2


def _entries(path: str, low: tuple | None, high: tuple | None) -> Iterator[tuple]:
    """The entries of a run from the key ``low`` to before ``high``, read in batches."""
    wanted = None
    if low:
        wanted = ds.field("url_key") >= low[0]
    if high:
        below = ds.field("url_key") <= high[0]
        wanted = below if wanted is None else wanted & below
    with open_file(path) as file:
        fragment = ds.ParquetFileFormat().make_fragment(file)
        for batch in fragment.to_batches(filter=wanted, batch_size=4096, batch_readahead=1):
            for entry in zip(*(batch[c].to_pylist() for c in ("url_key", "captured", "page_id", "file", "at", "size"))):
                if (not low or entry[:3] >= low) and (not high or entry[:3] < high):
                    yield entry


def merge_index(runs: DataFrame, folder: str) -> DataFrame:
    """Merge stored index runs into one index in global order of URL key, time and page.

    Its files, in order of name, continue each other; ``part`` numbers them.
    Above ``FAN_IN`` runs, groups of runs are merged first. Every task merges
    one range of keys of one group, about ``PART_ROWS`` entries in each round.
    """
    spark, schema = runs.sparkSession, f"part long, {ENTRY}"

    def run(batches):
        for batch in batches:
            for job in batch.to_pylist():
                low, high = (tuple(job[b].values()) if job[b] else None for b in ("low", "high"))
                merged, rows = merge_runs([chain.from_iterable(_entries(p, low, high) for p in files) for files in job["runs"]]), []
                for entry in merged:
                    rows.append((job["part"], *entry))
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["part", "url_key", "captured", "page_id", "file", "at", "size"]
    key = "struct<url_key:string,captured:string,page_id:long>"

    def merged(jobs: list[tuple], name: str) -> DataFrame:
        path = f"{folder}/{name}"
        todo = spark.createDataFrame(jobs, f"part long, runs array<array<string>>, low {key}, high {key}")
        todo.repartitionById(len(jobs), F.col("part").cast("int")).mapInArrow(run, schema).write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    rows = runs.count()
    thinned = runs.where(F.pmod(F.xxhash64("file", "at"), F.lit(max(1, rows // SAMPLE_ROWS))) == 0)
    sample = sorted(map(tuple, thinned.select(*KEY).collect()))
    parts = max(1, min(len(sample), -(-rows // PART_ROWS)))

    def ranges(n: int) -> list[tuple]:
        borders = [None, *(sample[len(sample) * k // n] for k in range(1, n)), None]
        return list(zip(borders, borders[1:]))

    def meet(a: tuple, b: tuple) -> bool:
        return all(low is None or high is None or low < high for low, high in [(a[0], b[1]), (b[0], a[1])])

    # A run is a list of files that continue each other, each with its range of keys.
    held, level = [[(file, (None, None))] for file in sorted(runs.inputFiles())], 0
    while True:
        groups = [held[k : k + FAN_IN] for k in range(0, len(held), FAN_IN)] or [[]]
        cuts = ranges(-(-parts // len(groups)))
        wanted = [([[file for file, keys in one if meet(keys, cut)] for one in group], *cut) for group in groups for cut in cuts]
        index = merged([(k, *job) for k, job in enumerate(wanted)], "index" if len(groups) == 1 else f"level-{level}")
        if len(groups) == 1:
            return index
        written = defaultdict(list)  # by the task that wrote them; tasks without entries may write none
        for file in sorted(index.inputFiles()):
            written[int(re.search(r"part-(\d+)-[^/]*$", file)[1])].append(file)
        held = [[(file, cut) for k, cut in enumerate(cuts, g * len(cuts)) for file in written[k]] for g in range(len(groups))]
        level += 1


def read_captures(index: DataFrame) -> DataFrame:
    """Read the record of every index entry: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Each archive is opened once and read from front to back; payloads are checked against their digests.
    """

    def run(batches):
        name, file = None, None
        for batch in batches:
            found = []
            for path, at, size in zip(*(batch[c].to_pylist() for c in ("file", "at", "size"))):
                if path != name:
                    name, file = path, open_file(path)
                found.append(parse(file.read_at(size, at)))
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    rows = index.select("file", "at", "size").repartition("file").sortWithinPartitions("file", "at")
    return rows.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, captured: str | Column = NO_TIME, folder: str | None = None, least: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and return the merged index.

    ``captured`` is the time of all pages, or a column with the time of each,
    as text like ``NO_TIME``, which stands for a null. A null ``html`` is an empty payload,
    and a null ``url`` is left out of its record. Rows without ``page_id``
    can't be referred to and aren't archived. If the largest ``page_id`` of
    equal payloads occurs in several rows, each of them is a response.
    ``folder`` defaults to a new one in the session's checkpoint folder.
    """
    folder = folder or work_dir(pages.sparkSession, "archives")
    return merge_index(write_archives(pages, folder, captured, least), folder)
