"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own so that it can be
read by its byte range.  A page whose payload another page with a smaller id
already holds becomes a ``revisit`` record, which names that page and keeps
payload size and digest but no payload.

The index lists every capture under its URL with the host reversed
(``com,example)/path``) and the page id.  Lines are sorted over all index files
and packed into compressed blocks; each file ends with a directory of the first
key of every block.  A lookup finds the file by the files' first keys, the
block by binary search in the directory, the line by binary search in the
block, and then reads the record's byte range.

A null payload is empty; a null URL is filed under the empty key.  Rows that
repeat both page id and payload are all written, as responses where the first
of them is one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.files import new_file, open_store

BLOCK_LINES, BYTES_PER_TASK = 2_000, 4 << 20
CAPTURES = "key string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, " \
          "payload binary"


def reversed_host_key(url: str | None) -> str:
    """A URL as a sort key that keeps the pages of a domain and its subdomains together."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return quote(url.strip().lower(), safe="/:?=&,.")
    if not host:
        return quote((url or "").strip(), safe="/:?=&,.")
    port = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return quote(f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}", safe="/:?=&,.)")


def capture_key(url: str | None, page_id) -> str:
    """The index key of one capture; page ids follow the URL in numeric order."""
    return f"{reversed_host_key(url)} {'' if pd.isna(page_id) else format(int(page_id) + (1 << 63), '020d')}"


def format_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One compressed WARC record."""
    named = lambda i: "" if pd.isna(i) else int(i)
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:page:{named(page_id)}>",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{named(refers_to)}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(data: bytes) -> tuple:
    """A record's values in the order of ``RECORDS``.

    Size and digest of a response are those of the payload read; it is an error
    if the digest differs from the one recorded.
    """
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
    if fields["WARC-Type"] == "revisit":
        payload, size = None, int(re.search(rb"Content-Length: (\d+)", http)[1])
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            size, digest, payload)


def write_archive(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
                  id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write the records, then the index, under ``folder`` (a new folder)."""
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    digests = rows.where(F.octet_length("payload") >= least_revisit_bytes).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")) \
        .where("refers_to < last").select("digest", "refers_to")
    # only ids and digests meet here; payloads are never grouped, however many pages share one
    revisits = digests.join(first, "digest").where("page_id > refers_to").distinct()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name = stream = None
        for batch in batches:
            if stream is None:
                name, stream = new_file(store, f"{path}/archive", "pages.warc.gz")
            found = []
            for page_id, url, payload, refers_to in zip(batch["page_id"], batch["url"], batch["payload"],
                                                        batch["refers_to"]):
                record = format_record(page_id, url, payload.encode("utf-8", "surrogatepass"), refers_to, date)
                found.append((capture_key(url, page_id), name, stream.tell(), len(record)))
                stream.write(record)
            yield pd.DataFrame(found, columns=["key", "file", "offset", "length"])
        if stream is not None:
            stream.close()

    # as text, ids keep all their digits beside null ones
    marked = rows.join(revisits, ["page_id", "digest"], "left") \
        .select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    marked.mapInPandas(write, CAPTURES).write.parquet(f"{folder}/captures")
    _write_index(pages.sparkSession.read.parquet(f"{folder}/captures"), folder)


def _write_index(captures: DataFrame, folder: str) -> None:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        directory, lines, name, stream = [], [], None, None

        def close_block() -> None:
            block = zlib.compress("\n".join(lines).encode())
            directory.append((lines[0].split("\t")[0], stream.tell(), len(block)))
            stream.write(block)
            lines.clear()

        for batch in batches:
            if stream is None:
                name, stream = new_file(store, f"{path}/index", "captures.idx")
            for row in zip(batch["key"], batch["file"], batch["offset"], batch["length"]):
                lines.append("\t".join(map(str, row)))
                if len(lines) == BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
        if stream is not None:
            at, data = stream.tell(), zlib.compress(json.dumps(directory).encode())
            stream.write(data)
            stream.close()
            yield pd.DataFrame([(name, directory[0][0], at, len(data))], columns=["file", "first_key", "at", "bytes"])

    captures.repartitionByRange("key").sortWithinPartitions("key") \
        .mapInPandas(pack, "file string, first_key string, at long, bytes long").write.parquet(f"{folder}/directory")


def look_up(spark: SparkSession, folder: str, wanted: DataFrame, id_column: Column | str = "page_id",
            url_column: Column | str = "url") -> DataFrame:
    """The records (``RECORDS``) of the wanted captures, given by page id and URL.

    Wanted captures that the archive lacks give no row; asking twice gives the
    same rows once.  Only the first key of each index file goes to the tasks.
    """
    files = sorted(spark.read.parquet(f"{folder}/directory").collect(), key=lambda r: r.first_key)
    firsts = [r.first_key for r in files]

    @F.pandas_udf("key string, file int")
    def place(ids: pd.Series, urls: pd.Series) -> pd.DataFrame:
        keys = [capture_key(u, i) for u, i in zip(urls, ids)]
        return pd.DataFrame({"key": keys, "file": [bisect_right(firsts, k) - 1 for k in keys]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        archives: dict = {}
        current = block = None
        for batch in batches:
            found = []
            for key, number in zip(batch["key"], batch["file"]):
                if number != current:
                    current, block = number, None
                    index = store.open_input_file(f"{path}/index/{files[number].file}")
                    directory = json.loads(zlib.decompress(index.read_at(files[number].bytes, files[number].at)))
                    heads = [d[0] for d in directory]
                b = max(0, bisect_left(heads, key) - 1)
                while b < len(heads) and heads[b] <= key:  # a repeated key may go on in the next block
                    if b != block:
                        lines = zlib.decompress(index.read_at(directory[b][2], directory[b][1])).decode().split("\n")
                        block = b
                    at = bisect_left(lines, key + "\t")
                    while at < len(lines) and lines[at].startswith(key + "\t"):
                        _, name, offset, length = lines[at].split("\t")
                        if name not in archives:
                            archives[name] = store.open_input_file(f"{path}/archive/{name}")
                        found.append(parse_record(archives[name].read_at(int(length), int(offset))))
                        at += 1
                    b += 1
            out = pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")], dtype=object)
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    stored = spark.read.parquet(f"{folder}/captures").agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = stored // BYTES_PER_TASK + 1  # keys are small, what they stand for is not
    wanted = wanted.select(F.col(id_column).cast("long").cast("string").alias("i"), F.col(url_column).alias("u")) \
        .select(place("i", "u").alias("p")).select("p.key", "p.file").where("file >= 0")
    return wanted.distinct().repartition(tasks, "file", F.pmod(F.xxhash64("key"), F.lit(16))) \
        .sortWithinPartitions("file", "key").mapInPandas(read, RECORDS)
