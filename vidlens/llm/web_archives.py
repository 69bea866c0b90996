"""Web pages as WARC archives: the same pages always give the same files.

Records are sorted by page id and cut into shards of equal size. One task writes a
shard, a gzip member for each record, and starts a new file once the current one has
reached a size. Of pages with equal content only the first is stored; the others are
revisit records that name it. A file gets its final name when it is complete, and
the folder counts as written once its manifest is: readers take files from there only.
A task that runs twice writes the same bytes to the same names.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vidlens.llm.text_batches import SLICE_BYTES, text_slices
from vidlens.session import cut_lineage

LEAST_REVISIT = 100  # bytes of a payload from which equal ones are stored once
FILE_BYTES = 1 << 30  # compressed size at which a file is closed
SHARD_UNIT = 1 << 20  # with S units of payload there are sqrt(S) shards of sqrt(S) units
HEADER_BYTES = 600  # about what a record takes besides its payload
WRITTEN_AT = "1970-01-01T00:00:00Z"  # WARC-Date where the caller gives none
MANIFEST = "manifest.parquet"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")


def page_name(page_id: int | None, digest: str) -> str:
    """The record id of a page: the same page always has the same one."""
    return f"<urn:page:{'none' if page_id is None else page_id}:{digest}>"


def page_of(name: str) -> int | None:
    """The page id in a record id."""
    found = name.strip("<>").split(":")[2]
    return None if found == "none" else int(found)


def record(page: dict, written_at: str) -> bytes:
    """A page as a WARC record; a revisit has the page's HTTP head, but no payload."""
    digest, revisit = page["payload_digest"], page["record_type"] == "revisit"
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = {"WARC-Type": page["record_type"], "WARC-Record-ID": page_name(page["page_id"], digest), "WARC-Date": written_at,
            # Characters that can't stand in a header are written as in a URL.
            "WARC-Target-URI": quote(page["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
            "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    if revisit:
        head |= {"WARC-Refers-To": page_name(page["refers_to"], digest),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def headers(stream: BinaryIO) -> dict[str, str]:
    """The named fields up to the next empty line."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an uncompressed archive, with their digests checked."""
    while stream.readline():
        head = headers(stream)
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"] == "revisit"
        if hashlib.sha256(block).hexdigest() != head["WARC-Block-Digest"].removeprefix("sha256:") or (
                not revisit and hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield {"page_id": page_of(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
               "refers_to": page_of(head["WARC-Refers-To"]) if revisit else None,
               "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
               "payload": None if revisit else payload}


class ShardFiles:
    """The files of one shard, each written under a temporary name and renamed when complete."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.done, self.out = shard, file_bytes, [], None

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.made = f"{self.path}/_writing/{uuid.uuid4().hex}"
            self.out, self.size, self.count = self.store.open_output_stream(self.made), 0, 0
        packed = gzip.compress(data, 6, mtime=0)
        self.out.write(packed)
        self.size, self.count = self.size + len(packed), self.count + 1
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        """Complete the current file, if there is one."""
        if self.out is None:
            return
        self.out.close()
        name = f"pages-{self.shard:06d}-{len(self.done):04d}.warc.gz"
        try:
            self.store.move(self.made, f"{self.path}/{name}")
        except OSError:  # some stores don't replace a file; another run of the task has then written the same one
            if self.store.get_file_info(f"{self.path}/{name}").size != self.size:
                raise
            self.store.delete_file(self.made)
        self.done.append({"file": name, "shard": self.shard, "records": self.count, "bytes": self.size})
        self.out = None


def planned_records(pages: DataFrame, least_revisit: int) -> DataFrame:
    """page_id, url, html and each record's digest, size, type and the page it refers to."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"),
                         F.sha2(payload, 256).alias("payload_digest"))
    # Stored, so that Spark knows how few contents are repeated.
    firsts = cut_lineage(pages.where(F.col("payload_bytes") >= least_revisit).groupBy("payload_digest")
                         .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                         .where("copies > 1").select("payload_digest", "first"))
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return pages.join(firsts, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first")).alias("refers_to"))


def shard_starts(plan: DataFrame) -> list[tuple]:
    """The first sort key of every shard but the first; shards hold about the same number of bytes.

    The running size over all records comes from the sizes of whole ranges of keys and
    from sums within each range, so no task sees all records.
    """
    stored = F.when(F.col("record_type") == "response", F.col("payload_bytes")).otherwise(0) + HEADER_BYTES
    key = F.struct(F.col("page_id").isNotNull().alias("known"), F.coalesce("page_id", F.lit(0)).alias("id"),
                   F.col("payload_digest").alias("digest"))
    ranged = cut_lineage(plan.select(key.alias("key"), stored.alias("size")).repartitionByRange("key")
                         .withColumn("range", F.spark_partition_id()))
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("all"))
    total = ranges.agg(F.sum("all")).first()[0] or 0
    shards = math.ceil(math.sqrt(total / SHARD_UNIT))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = ranges.select("range", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranged.withColumn("up_to", F.sum("size").over(within)).join(F.broadcast(offsets), "range")
              .select("key", F.floor((F.col("before") + F.col("up_to") - F.col("size")) * shards / total).alias("shard")))
    starts = placed.where("shard > 0").groupBy("shard").agg(F.min("key").alias("key")).collect()
    return sorted(tuple(r["key"]) for r in starts)


def write_archives(pages: DataFrame, folder: str, written_at: str = WRITTEN_AT, least_revisit: int = LEAST_REVISIT,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as WARC archives into a new folder; returns the manifest.

    Of equal payloads of at least ``least_revisit`` bytes, the record with the smallest
    page id is a response and the others revisit it; smaller ones are all responses. A page
    id that is stored twice with equal content is a response each time. A page without id
    comes first, and revisits a page that has one. A null html is an empty payload, a null
    url an empty one. An empty table gives an empty manifest.

    The folder may be in any store that tasks can reach. ``written_at`` is the date in all
    records, so that it doesn't depend on the clock.
    """
    spark = pages.sparkSession
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/{MANIFEST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds archives")
    store.create_dir(f"{path}/_writing")
    plan = planned_records(pages, least_revisit)
    starts = shard_starts(plan)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series, digest: pd.Series) -> pd.Series:
        keys = ((not unknown, 0 if unknown else int(page), d) for page, unknown, d in zip(page_id, page_id.isna(), digest))
        return pd.Series([bisect_right(starts, k) for k in keys], dtype="int32")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = None
        for batch in batches:
            for part in text_slices(batch, "html"):
                for page in part.to_pylist():
                    files = files or ShardFiles(folder, page["shard"], file_bytes)
                    files.add(record(page, written_at))
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist(files.done)

    # The page id as text keeps whole numbers whole where some are null.
    manifest = cut_lineage(plan.withColumn("shard", shard_of(F.col("page_id").cast("string"), "payload_digest"))
                           .repartitionById(len(starts) + 1, F.col("shard"))
                           .sortWithinPartitions("page_id", "payload_digest", "url")
                           .mapInArrow(write, "file string, shard long, records long, bytes long"))
    manifest.coalesce(1).write.parquet(f"{folder}/{MANIFEST}")
    store.delete_dir(f"{path}/_writing")
    return manifest


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder's manifest, each with the size and digest of its full payload.

    ``payload`` is null for revisits; without ``payloads`` the column is left out.
    """
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    kinds = to_arrow_schema(StructType.fromDDL(schema))
    names = kinds.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for file in (f for batch in batches for f in batch.column("file").to_pylist()):
            with store.open_input_stream(f"{path}/{file}", compression=None) as packed, gzip.open(packed) as stream:
                held, size = [], 0
                for found in records(stream):
                    held.append({n: found[n] for n in names})
                    size += len(found["payload"] or b"")
                    if size > SLICE_BYTES or len(held) >= 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema=kinds)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=kinds)

    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, schema)
