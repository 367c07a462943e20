"""Web archives: writing pages as WARC records, and an index merged from sorted runs.

Each task writes compressed archives, one gzip member per record, and an index run of its
captures sorted by URL key and time. The runs are then cut into key ranges, and within a
range a loser tree merges them into capture histories that are ordered over the whole
archive. Ranges are cut by URL key, time and page, so one much-captured URL spans many.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import map_batches
from partsflow.llm.scratch import new_folder, read_file, write_file, written

ARCHIVE_BYTES = 32 << 20
STEP = 16 << 10
RANGE_ROWS = 250_000  # captures that one task merges, some 100 MB
CAPTURE = {"url_key": "string", "captured": "string", "page_id": "long", "path": "string", "offset": "long", "length": "long"}
RECORD = {"page_id": "long", "url": "string", "captured": "string", "payload_bytes": "long", "payload_digest": "string",
          "record_type": "string", "refers_to": "long", "payload": "binary"}
ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.large_binary()}


def _schema(fields: dict[str, str]) -> str:
    return ", ".join(f"`{k}` {v}" for k, v in fields.items())


def _batch(rows: list[tuple], fields: dict[str, str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, t in zip(columns, fields.values())], list(fields))


def url_key(url: str | None) -> str:
    """The URL with its host reversed and without scheme, ``www.`` and fragment, so that
    pages of one site and its subdomains sort together. Null gives an empty key."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:  # a host that can't be read, such as an open bracket
        return url or ""
    return f"{host}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}" if url else ""


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload an earlier ``page_id`` has too.

    Payloads under ``least_bytes`` are never revisits.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, captured: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP head, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {captured}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~<>\"{}|\\^`"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http + payload if refers_to is None else http
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    parts, run, held, files = [], [], 0, 0

    def close() -> pa.RecordBatch:
        path = write_file(folder, f"part-{TaskContext.get().partitionId():05d}-{files:04d}.warc.gz", parts)
        return _batch([(k, t, p, path, at, n) for k, t, p, at, n in sorted(run)], CAPTURE)

    for batch in batches:
        for page_id, url, captured, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "captured", "html", "refers_to"))):
            record = record_bytes(page_id, url, captured, (html or "").encode(), refers_to)
            run.append((url_key(url), captured, page_id, held, len(record)))
            parts.append(record)
            held += len(record)
            if held >= ARCHIVE_BYTES:
                yield close()
                parts, run, held, files = [], [], 0, files + 1
    if run:
        yield close()


class LoserTree:
    """Merges sorted runs: inner nodes hold the loser of their match, the winner moves up,
    so each item costs one comparison per level. An exhausted run loses against all."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.size = max(1, len(runs))
        self.heads = [next(r, None) for r in runs] or [None]
        self.losers = [0] * self.size
        self.winner = self._build(1)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        a, b = self._build(2 * node), self._build(2 * node + 1)
        won, self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        return won

    def __iter__(self) -> Iterator[tuple]:
        while (item := self.heads[self.winner]) is not None:
            yield item
            won = self.winner
            self.heads[won] = next(self.runs[won], None)
            node = (won + self.size) // 2
            while node:
                if self._before(self.losers[node], won):
                    won, self.losers[node] = self.losers[node], won
                node //= 2
            self.winner = won


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Captures of one key range in order. Those of an archive arrive sorted; where they
    come in several pieces, each piece is a run of its own."""
    runs: list[list[tuple]] = []
    latest: dict[str, list[tuple]] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            run = latest.get(row[3])
            if run is None or row < run[-1]:
                run = latest[row[3]] = []
                runs.append(run)
            run.append(row)
    merged, out = LoserTree([iter(r) for r in runs]), []
    for row in merged:
        out.append(row)
        if len(out) == 10_000:
            yield _batch(out, CAPTURE)
            out = []
    yield _batch(out, CAPTURE)


def merge_runs(runs: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Capture histories in order over all partitions, from sorted runs. However long the
    table, a task gets about ``range_rows`` captures."""
    keys = ["url_key", "captured", "page_id"]
    least = -(-runs.count() // range_rows)
    enough = least <= int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = runs.repartitionByRange(*keys) if enough else runs.repartitionByRange(least, *keys)
    return map_batches(ranges, _merge, _schema(CAPTURE))


def write_archives(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files and index them.

    A payload that several pages share is stored once, with the smallest ``page_id``; the
    others become revisits of it. ``captured`` is the capture time of pages without one in a
    column of that name, which may be a timestamp or text. Returns the capture histories, ordered by ``url_key``, ``captured`` and
    ``page_id`` over all partitions, with the file, offset and length of each record. Null
    html is an empty payload, a null URL has an empty key; an empty table gives no files.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    if "captured" not in pages.columns:
        pages = pages.withColumn("captured", F.lit(None).cast("string"))
    elif pages.schema["captured"].dataType.typeName() != "string":
        pages = pages.withColumn("captured", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    pages = pages.withColumn("captured", F.coalesce("captured", F.lit(captured)))
    records = pages.select("page_id", "url", "captured", "html").join(revisits(pages, least_bytes), "page_id", "left")
    runs = written(map_batches(records, partial(_write, folder=folder), _schema(CAPTURE)), "capture-runs")
    return written(merge_runs(runs), "captures")


def parse_records(data: bytes) -> Iterator[tuple]:
    """Each record of an archive, in the order of ``RECORD``; a revisit has no payload.

    Size and digest of every stored payload are compared with what its record says.
    """
    view, at = memoryview(data), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:  # in steps, as the rest of the file would be copied for each record
            step = view[at : at + STEP]
            parts.append(member.decompress(step))
            at += len(step) - len(member.unused_data)
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"][5:]
        if fields["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        page = lambda name: int(fields[name][10:-1]) if name in fields else None
        yield (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Date"], size, digest,
               fields["WARC-Type"], page("WARC-Refers-To"), payload if fields["WARC-Type"] == "response" else None)


def _read(batches: Iterator[pa.RecordBatch], fields: list[str]) -> Iterator[pa.RecordBatch]:
    kept = [list(RECORD).index(f) for f in fields]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows, held = [], 0
            for record in parse_records(read_file(path)):
                rows.append(tuple(record[k] for k in kept))
                held += len(record[-1] or b"") if "payload" in fields else 100
                if held >= ARCHIVE_BYTES:
                    yield _batch(rows, {f: RECORD[f] for f in fields})
                    rows, held = [], 0
            yield _batch(rows, {f: RECORD[f] for f in fields})


def read_archives(captures: DataFrame, fields: tuple[str, ...] = tuple(RECORD)) -> DataFrame:
    """Read every archive that ``captures`` names; one row per record with ``fields``."""
    files = captures.select("path").distinct().repartition(captures.sparkSession.sparkContext.defaultParallelism * 4)
    return map_batches(files, partial(_read, fields=list(fields)), _schema({f: RECORD[f] for f in fields}))
