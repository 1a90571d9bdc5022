"""Write web pages to WARC archives and read archives back in parallel.

Archives are plain text files to Spark: a record ends with two line breaks,
which is the line separator to write with, and the next one begins with a magic
string, by which tasks cut the file to read it. But a payload may hold that
string too. So a task only notes each place where a record may begin and where
its length says that the next one must; from the start of the file, jumps along
these links reach the true records and nothing else. Within a task's split the
links are followed at once, which leaves one jump for each split, and these are
doubled in each round.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.components import stored
from blotter.session import scratch_path

MAGIC = "WARC/1."
BREAK = "\r\n"
#: Equal payloads of at least so many bytes are stored once.
MIN_SHARED = 1000

_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``); a null html is an empty payload.

    Of pages with equal payloads of at least 1000 bytes the one with the largest
    ``page_id`` is stored as a response, and so are rows that repeat its id; the
    others become revisit records that refer to it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    shared = pages.where(F.col("size") >= MIN_SHARED).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    shared = stored(shared.where("n > 1").drop("n"), "payloads")  # its size is known when the join is planned
    pages = pages.join(shared, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))

    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("size").cast("string"), F.lit(BREAK * 2)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(f"{MAGIC}1{BREAK}"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")))),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(BREAK),
        block,
    )
    pages.select(record.alias("record")).write.option("lineSep", BREAK * 2).text(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The text between successive magic strings, in file order within each split."""
    where = [F.col(f"_metadata.{name}") for name in ("file_path", "file_block_start", "file_block_length")]
    return spark.read.option("lineSep", MAGIC).text(path).select(*where, F.col("value").cast("binary").alias("chunk"))


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple, pa.RecordBatch, int, bytes]]:
    """Each chunk with its split, and whether it is the first there."""
    last = None
    for batch in batches:
        keys = list(zip(*(batch[i].to_pylist() for i in range(3)), strict=True))
        for row, key in enumerate(keys):
            yield key != last, key, batch, row, batch["chunk"][row].as_py()
            last = key


def _record_size(chunk: bytes) -> int | None:
    """Bytes of a record, from its magic string to the next record's, or None if this isn't the head of one."""
    end = chunk.find(b"\r\n\r\n")
    length = _LENGTH.search(chunk, 0, end + 2) if end >= 0 else None
    return len(MAGIC) + end + 4 + int(length[1]) + 4 if length else None


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split: its size, each place where a record may begin, and where the chain from there leaves the split."""

    def followed(key: tuple, sizes: dict[int, int | None], end: int) -> pa.RecordBatch:
        leaves: dict[int, int] = {}
        for at in sorted(sizes, reverse=True):
            size = sizes[at]
            target = at + size if size is not None else -1
            target = leaves.get(target, -1) if target < end else target
            if target >= 0:
                leaves[at] = target
        columns = [[key[0]], [key[1]], [key[2]], [end], [list(leaves)], [list(leaves.values())]]
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _SPLIT)

    split: tuple | None = None
    sizes: dict[int, int | None] = {}
    at = 0
    for first, key, _, _, chunk in _by_split(batches):
        if first:
            if split is not None:
                yield followed(split, sizes, at)
            split, sizes, at = key, {}, 0
        sizes[at] = _record_size(chunk)
        at += len(chunk) + len(MAGIC)
    if split is not None:
        yield followed(split, sizes, at)


_SPLIT = ["file_path", "file_block_start", "file_block_length", "size", "begins", "leaves"]
_SPLIT_SCHEMA = "file_path string, file_block_start long, file_block_length long, size long, begins array<long>, leaves array<long>"


def true_starts(splits: DataFrame) -> DataFrame:
    """Where the first true record of each split begins, by jumps from the start of the file.

    Adds to the split's key its ``base`` (the place of its first chunk in the
    file), ``entry`` (null if no record begins there) and ``later``, the first
    entry behind the split. Behind damage that breaks the chain there are none.
    """
    in_file = Window.partitionBy("file_path").orderBy("file_block_start")
    base = F.coalesce(F.sum("size").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.withColumn("base", base)
    link = F.explode(F.arrays_zip("begins", "leaves")).alias("link")
    links = splits.select("file_path", "file_block_start", "base", link).select(
        "file_path", "file_block_start", (F.col("base") + F.col("link.begins")).alias("at"), (F.col("base") + F.col("link.leaves")).alias("to")
    )
    links = stored(links, "links")
    # The first chunk of a file is what stands before its first magic string: nothing.
    reached = links.select("file_path").distinct().withColumn("at", F.lit(len(MAGIC)).cast("long"))
    longest = splits.groupBy("file_path").count().agg(F.max("count")).first()[0] or 1
    jumps = links.select("file_path", "at", "to")
    for _ in range((longest - 1).bit_length()):
        further = reached.join(jumps, ["file_path", "at"]).select("file_path", F.col("to").alias("at"))
        reached = stored(reached.union(further).distinct(), "reached")
        second = jumps.select("file_path", F.col("at").alias("to"), F.col("to").alias("end"))
        jumps = stored(jumps.join(second, ["file_path", "to"]).select("file_path", "at", F.col("end").alias("to")), "jumps")
    entries = reached.join(links, ["file_path", "at"]).groupBy("file_path", "file_block_start").agg(F.min("at").alias("entry"))
    behind = in_file.rowsBetween(1, Window.unboundedFollowing)
    return (
        splits.drop("begins", "leaves", "size")
        .join(entries, ["file_path", "file_block_start"], "left")
        .withColumn("later", F.first("entry", ignorenulls=True).over(behind))
    )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records, with a null ``until``; parts of one that lies in several splits, with the place where it ends."""

    def row(path: str, at: int, until: int | None, parts: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array([path]), pa.array([at], pa.int64()), pa.array([until], pa.int64()), pa.array([b"".join(parts)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["file_path", "at", "until", "record"])

    held: tuple[str, int, int, list[bytes]] | None = None  # the open record: file, place, place behind it, parts
    later, at, entry = 0, 0, None
    for first, key, batch, i, chunk in _by_split(batches):
        if first:
            if held:
                yield row(held[0], held[1], None if held[1] + sum(map(len, held[3])) >= held[2] else later, held[3])
            base, entry, later = (batch[name][i].as_py() for name in ("base", "entry", "later"))
            if base is None:
                raise RuntimeError(f"the splits of {key[0]} changed while it was read; read it again")
            held, at, later = None, base, -1 if later is None else later
        data = MAGIC.encode() + chunk
        if at == entry or held and at == held[2]:
            if held:
                yield row(held[0], held[1], None, held[3])
            size = _record_size(chunk)
            held = None if size is None else (key[0], at, at + size, [data])
        elif held:
            held[3].append(data)
        elif at > 0:  # the rest of a record that began in an earlier split
            yield row(key[0], at, later if entry is None else entry, [data])
        at += len(data)
    if held:
        yield row(held[0], held[1], None if held[1] + sum(map(len, held[3])) >= held[2] else later, held[3])


_RECORD = "struct<type:string, headers:map<string,string>, http_headers:map<string,string>, payload:binary>"


def _parse(record: Column) -> Column:
    """Headers by lower-case name, and the payload behind the HTTP headers."""

    def pairs(lines: bytes) -> dict[str, str]:
        found = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
        return {name.decode("utf-8", "replace").lower(): value.strip().decode("utf-8", "replace") for name, colon, value in found if colon}

    @F.arrow_udf(_RECORD)
    def parse(records: pa.Array) -> pa.Array:
        out = []
        for data in records:
            head, _, block = data.as_py().partition(b"\r\n\r\n")
            headers, http = pairs(head), {}
            block = block[: int(headers.get("content-length", 0))]
            if block.startswith(b"HTTP/"):
                lines, _, block = block.partition(b"\r\n\r\n")
                http = pairs(lines)
            out.append({"type": headers.get("warc-type"), "headers": list(headers.items()), "http_headers": list(http.items()), "payload": block})
        text = pa.map_(pa.string(), pa.string())
        return pa.array(out, pa.struct([("type", pa.string()), ("headers", text), ("http_headers", text), ("payload", pa.binary())]))

    return parse(record)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder: ``type``, ``headers``, ``http_headers`` and ``payload``.

    Reads plain and gzip files; a plain file is read by many tasks. An empty folder has no records.
    """
    chunks = _chunks(spark, path)
    splits = stored(chunks.mapInArrow(_links, _SPLIT_SCHEMA), "splits")
    starts = stored(true_starts(splits), "starts")
    # One short row for each split of many megabytes; it keeps the chunks in their order.
    located = chunks.join(F.broadcast(starts), ["file_path", "file_block_start", "file_block_length"], "left")
    located = located.select("file_path", "file_block_start", "file_block_length", "chunk", "base", "entry", "later")
    records = located.mapInArrow(_records, "file_path string, at long, until long, record binary")
    parts = records.where("until is not null").groupBy("file_path", "until").agg(F.array_sort(F.collect_list(F.struct("at", "record"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda data, part: F.concat(data, part["record"]))
    whole = records.where("until is null").select("record").union(parts.select(joined))
    return whole.select(_parse(F.col("record")).alias("r")).select("r.*")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and report each page's record."""
    path = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    revisit = F.col("type") == "revisit"
    size = F.when(revisit, F.col("http_headers")["content-length"].cast("long")).otherwise(F.octet_length("payload"))
    digest = F.when(revisit, F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).otherwise(F.sha1("payload"))
    return read_archive(spark, path).select(
        page("warc-record-id").alias("page_id"),
        size.cast("long").alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
