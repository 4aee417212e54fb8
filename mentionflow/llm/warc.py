"""Web archives: writes pages as WARC records and reads records back from any split of the files."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionflow.llm.storage import stored
from mentionflow.session import new_work_dir
from mentionflow.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
#: Payloads from this size on are stored once; later copies refer to the first.
LEAST_SHARED = 100
#: Bytes of an archive that one task reads. Each such block costs the cluster about 200 broadcast bytes.
BLOCK_BYTES = 32 << 20
#: Bytes that a task hands to Python at once.
BATCH_BYTES = 4 << 20
LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.IGNORECASE | re.MULTILINE)
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: WARC header of each field of RECORD that is taken over as it is.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of pages whose payload another page with a smaller id has, too."""
    payload = F.coalesce("html", F.lit(""))
    sums = pages.where(F.octet_length(payload) >= LEAST_SHARED).select("page_id", F.sha2(payload, 256).alias("digest"))
    first = sums.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    return sums.join(first.where("copies > 1"), "digest").where("page_id <> refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each page into archives in the new folder `path`.

    Takes page_id, url and html; a null html is an empty payload. Of equal payloads of at least 100
    bytes, only the page with the smallest id gets a response record with the payload; the others
    get revisit records that refer to it.
    """
    known = stored(revisits(pages), "revisits").withColumnRenamed("page_id", "copy_id")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).join(known, F.col("page_id") == F.col("copy_id"), "left")
    copy = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(copy, "").otherwise(F.col("html")))
    headers = F.concat_ws(
        "\r\n",
        F.when(copy, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.format_string("WARC-Record-ID: <urn:page:%s>", F.col("page_id").cast("string")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]+", " ")),
        F.when(copy, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(copy, F.format_string("WARC-Refers-To: <urn:page:%s>", F.col("refers_to").cast("string"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2("html", 256)),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    records = rows.withColumn("block", block).select(F.concat(F.lit(MAGIC), headers, F.lit("\r\n\r\n"), F.col("block")).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").text(path)


def parse_record(content: bytes) -> dict:
    """Fields of RECORD from a record without its first line. Payload digests are computed, if there is a payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
    block = rest[: int(fields["content-length"])]
    payload = block
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = LENGTH.search(http)
    out = {k: fields.get(name) for k, name in HEADERS.items()}
    if out["record_type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        return out | {"payload_digest": digest, "payload_bytes": int(size[1]) if size else None, "payload": None}
    return out | {"payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload), "payload": payload}


def _sections(batches: Iterator[pa.RecordBatch], *extra: str) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The file blocks that a task reads, in order, each with what lies between its magic strings."""
    from itertools import groupby

    rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("file", "block", *extra, "value"))))
    for key, parts in groupby(rows, lambda row: tuple(x.as_py() for x in row[:-1])):
        yield key, (part[-1].as_py() for part in parts)


def _successor(at: int, content: bytes) -> int | None:
    """Where the record after the one at `at` begins if `content` starts with a header; positions are those after the magic."""
    end = content.find(b"\r\n\r\n")
    length = LENGTH.search(content, 0, end + 2) if end >= 0 else None
    return at + end + 8 + int(length[1]) + len(MAGIC) if length else None


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block its size and, for each candidate in it, where the chain from there leaves the block."""
    for (file, block), parts in _sections(batches):
        at, starts, following = 0, [], []
        for content in parts:
            if block or at:  # nothing starts before the first magic of a file
                starts.append(at)
                following.append(_successor(at, content))
            at += len(content) + len(MAGIC)
        leaves = dict(zip(starts, following))
        for start in reversed(starts):
            leaves[start] = leaves.get(leaves[start], leaves[start])
        row = [file, block, at, starts, [leaves[s] for s in starts]]
        types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], ["file", "block", "size", "starts", "leaves"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records on the chain that lie in one block as fields; pieces of the others with where the record ends."""
    schema = pa.schema([("file", pa.string()), ("next", pa.int64()), ("at", pa.int64()), ("piece", pa.binary()), ("record", _arrow_record())])
    rows, size = [], 0
    for (file, _, base, entry), parts in _sections(batches, "base", "entry"):
        at, end, pieces, begun = base, entry, [], False
        for content in parts:
            if at == end:
                if begun:
                    rows.append((file, None, None, None, parse_record(b"".join(pieces))))
                elif pieces and base:  # what comes before the first magic of a file belongs to no record
                    rows.append((file, end, base, b"".join(pieces), None))
                start, end, pieces, begun = at, _successor(at, content), [], True
            pieces += [content, MAGIC.encode()]
            at += len(content) + len(MAGIC)
            size += len(content)
            if size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema) if rows else pa.RecordBatch.from_pylist([], schema)
                rows, size = [], 0
        if begun and end == at:
            rows.append((file, None, None, None, parse_record(b"".join(pieces))))
        elif pieces and (begun or base):
            rows.append((file, end, start if begun else base, b"".join(pieces), None))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow_record() -> pa.StructType:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.struct([(name, kinds[kind]) for name, kind in (field.split() for field in RECORD.split(", "))])


def read_archives(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All records of the uncompressed archives in folder `path`, with the fields of RECORD.

    Files are split into blocks that are read independently, at the magic string that starts a
    record. It may also occur inside a payload, so every place where it occurs is a candidate, whose
    header tells where the next record would be. Only candidates that such steps reach from the
    start of the file are records. Steps within a block are joined in the task that reads it; those
    between blocks by pointer jumping, whose rounds grow with the logarithm of blocks in a file.
    """
    reader = spark.newSession()  # holds the block size, so that both scans split the files alike
    for key, value in {"maxPartitionBytes": block_bytes, "openCostInBytes": 1 << 20, "minPartitionNum": 1}.items():
        reader.conf.set(f"spark.sql.files.{key}", str(value))
    reader.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    meta = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    parts = reader.read.option("lineSep", MAGIC).text(path).select(F.col("value").cast("binary").alias("value"), *meta)

    chains = stored(parts.mapInArrow(_chains, "file string, block long, size long, starts array<long>, leaves array<long>"), "chains")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = chains.withColumn("base", F.coalesce(F.sum("size").over(before), F.lit(0)))
    steps = blocks.select("file", "base", F.explode(F.arrays_zip("starts", "leaves")).alias("step")).select(
        "file", (F.col("base") + F.col("step.starts")).alias("at"), (F.col("base") + F.col("step.leaves")).alias("to")
    )
    reached = steps.where(F.col("at") == len(MAGIC)).select("file", "at")
    jumps = steps.join(steps.select("file", F.col("at").alias("to")), ["file", "to"], "left_semi")
    while True:
        jumps = stored(jumps.select("file", "at", "to"), "jumps")
        if jumps.isEmpty():
            break
        reached = stored(reached.union(reached.join(jumps, ["file", "at"]).select("file", "to")), "reached")
        jumps = jumps.alias("a").join(jumps.alias("b"), (F.col("a.file") == F.col("b.file")) & (F.col("a.to") == F.col("b.at"))).select("a.file", "a.at", "b.to")

    after = Window.partitionBy("file").orderBy("base").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    inside = (F.col("r.file") == F.col("b.file")) & (F.col("at") >= F.col("base")) & (F.col("at") < F.col("base") + F.col("size"))
    entries = (
        blocks.select("file", "block", "base", "size").alias("b").join(reached.alias("r"), inside, "left")
        .groupBy("b.file", "block", "base", "size").agg(F.min("at").alias("own"))
        .select("file", "block", "base", F.coalesce(F.min("own").over(after), F.sum("size").over(Window.partitionBy("file"))).alias("entry"), (F.col("own").isNull() | (F.col("own") > F.col("base"))).alias("late"))
    )
    entries = stored(entries, "entries")
    schema = f"file string, next long, at long, piece binary, record struct<{RECORD.replace(' ', ':').replace(',:', ',')}>"
    found = parts.join(F.broadcast(entries.drop("late")), ["file", "block"]).select("file", "block", "base", "entry", "value").mapInArrow(_records, schema)
    whole = found.where("record is not null").select("record.*")
    if entries.where("late and base > 0").isEmpty():
        return whole

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(pa.array([parse_record(b"".join(x["piece"] for x in row)) for row in batch.column("pieces").to_pylist()], _arrow_record()))

    cut = found.where("record is null").groupBy("file", "next").agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"))
    return whole.union(cut.select("pieces").mapInArrow(join_pieces, RECORD))


def archive_roundtrip(pages: DataFrame) -> DataFrame:
    """Write pages to archives and list the records found there.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to for each page.
    """
    path = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    number = lambda column: F.regexp_extract(column, "<urn:page:(.*)>", 1).cast(pages.schema["page_id"].dataType)
    return read_archives(pages.sparkSession, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages as they come back from web archives."""
    return archive_roundtrip(read_table(spark, base, "pages"))
