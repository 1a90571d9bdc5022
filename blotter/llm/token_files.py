"""Token ids on disk: patched frame-of-reference blocks.

The ids of a document are cut into blocks of 128. A block stores its smallest
id, and every id as the difference to it in as many bits as nine in ten of them
need; the others go to a list of exceptions. The positions of all blocks stand
in front, so a reader can start in the middle of a long document.

The files are Parquet tables with a row for each document, in ascending order
of ``doc_id`` within and across shards. ``start`` counts the ids in front of a
document within its shard.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.pretokens import PieceTable
from blotter.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END = 0
BLOCK = 128
#: Share of a block's ids that its width must hold.
COVERED = 0.9

_HEAD = struct.Struct("<IBB")


def _widths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def pack(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Pack runs of ids: the first ``sizes[0]``, the next ``sizes[1]``, and so on."""
    n_blocks = -(-sizes // BLOCK)
    last = np.cumsum(n_blocks)
    total = int(n_blocks.sum())
    begin = np.repeat(np.cumsum(sizes) - sizes - (last - n_blocks) * BLOCK, n_blocks) + np.arange(total) * BLOCK
    end = np.minimum(begin + BLOCK, np.repeat(np.cumsum(sizes), n_blocks))
    at = np.minimum(begin[:, None] + np.arange(BLOCK), end[:, None] - 1)  # the last id fills the block
    values = ids[at].astype(np.uint32) if total else np.zeros((0, BLOCK), np.uint32)
    low = values.min(axis=1) if total else np.zeros(0, np.uint32)
    values = values - low[:, None]
    bits = _widths(np.partition(values, int(COVERED * BLOCK), axis=1)[:, int(COVERED * BLOCK)]) if total else np.zeros(0, np.int64)
    blocks: list[bytes] = [b""] * total
    for width in np.unique(bits).tolist():
        which = np.flatnonzero(bits == width)
        part = values[which]
        row, place = np.nonzero(part >> np.uint32(width)) if width < 32 else (np.zeros(0, np.int64),) * 2
        places, large = place.astype(np.uint8).tobytes(), part[row, place].astype("<u4").tobytes()
        part[row, place] = 0
        data = np.packbits(_bits(part, width).reshape(len(which), -1), axis=1, bitorder="little").tobytes()
        more = np.bincount(row, minlength=len(which))
        end, step = np.cumsum(more), BLOCK * width // 8
        for i, (b, least, n, z) in enumerate(zip(which.tolist(), low[which].tolist(), more.tolist(), end.tolist(), strict=True)):
            head = _HEAD.pack(least, width, n) + data[i * step : (i + 1) * step]
            blocks[b] = head + places[z - n : z] + large[4 * (z - n) : 4 * z] if n else head
    out = []
    for size, first, end_block in zip(sizes.tolist(), (last - n_blocks).tolist(), last.tolist(), strict=True):
        own = blocks[first:end_block]
        places = np.cumsum([4 + 4 * len(own), *map(len, own)])[:-1].astype("<u4") if own else np.zeros(0, "<u4")
        out.append(struct.pack("<I", size) + places.tobytes() + b"".join(own))
    return out


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, along a new last axis."""
    return np.unpackbits(values.astype("<u4")[..., None].view(np.uint8), axis=-1, count=width, bitorder="little")


def _numbers(held: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The unsigned 32-bit integers that begin at these bytes."""
    return held[at[:, None] + np.arange(4)].view("<u4")[:, 0]


def _runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these sizes, the run of each member and its place there."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run]


def _read_blocks(held: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The blocks that begin at these bytes, one in each row."""
    low, widths, more = _numbers(held, at), held[at + 4].astype(np.int64), held[at + 5].astype(np.int64)
    out = np.zeros((len(at), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        which = np.flatnonzero(widths == width)
        data = held[at[which, None] + _HEAD.size + np.arange(BLOCK * width // 8)]
        bits = np.unpackbits(data, axis=1, bitorder="little").reshape(len(which), BLOCK, width)
        values = np.zeros((len(which), BLOCK, 4), np.uint8)
        values[:, :, : -(-width // 8)] = np.packbits(bits, axis=2, bitorder="little")
        out[which] = values.view("<u4")[:, :, 0]
    block, nth = _runs(more)
    tail = (at + _HEAD.size + BLOCK * widths // 8)[block]
    out[block, held[tail + nth]] = _numbers(held, tail + more[block] + 4 * nth)
    return out + low[:, None]


def unpack(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a packed run, or of some of its blocks."""
    (size,) = struct.unpack_from("<I", data)
    places = np.frombuffer(data, "<u4", -(-size // BLOCK), 4)[first_block:last_block].astype(np.int64)
    return _read_blocks(np.frombuffer(data, np.uint8), places).ravel()[: max(0, size - first_block * BLOCK)]


def unpack_all(packed: list[bytes]) -> list[bytes]:
    """The ids of many packed runs, each as little-endian unsigned 32-bit integers."""
    held = np.frombuffer(b"".join(packed), np.uint8)
    lengths = np.fromiter(map(len, packed), np.int64, len(packed))
    begin = np.cumsum(lengths) - lengths
    sizes = _numbers(held, begin).astype(np.int64)
    run, nth = _runs(-(-sizes // BLOCK))
    blocks = _read_blocks(held, begin[run] + _numbers(held, begin[run] + 4 + 4 * nth))
    ids = blocks[np.arange(BLOCK) < (sizes[run] - nth * BLOCK)[:, None]].astype("<u4").tobytes()
    end = 4 * np.cumsum(sizes)
    return [ids[a:b] for a, b in zip((end - 4 * sizes).tolist(), end.tolist(), strict=True)]


def _letters() -> dict[int, str]:
    """Byte-level BPE writes printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.cache
def _table(path: str) -> PieceTable:
    """One for each worker process and tokenizer."""
    model, letters = tokenizers.Tokenizer.from_file(path).model, _letters()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        return [[token.id for token in model.tokenize(piece.decode("latin-1").translate(letters))] for piece in pieces]

    return PieceTable(encode, entries=600_000)


PACKED = "shard int, doc_id bigint, start bigint, n_tokens bigint, data binary"


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end: int = END) -> None:
    """Write the ids of all texts, each document followed by ``end``, in ascending order of ``doc_id``.

    A null text has the end id alone. Documents with equal ids stand in one
    shard, those without an id at the very beginning.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            row = 0
            for ids, sizes in _table(tokenizer_path).column(batch["text"]):
                ids, sizes = np.insert(ids, np.cumsum(sizes), end), sizes + 1
                rows = batch.slice(row, len(sizes))
                row += len(sizes)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                columns = [rows["shard"], rows["doc_id"], pa.array(starts), pa.array(sizes), pa.array(pack(ids, sizes), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "start", "n_tokens", "data"])

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(packed, PACKED).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every written document: ``doc_id``, ``start`` among all ids, ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("binary")
    def ids(packed: pa.Array) -> pa.Array:
        # A few runs at a time, so that long texts don't add up in memory.
        return pa.array(chain.from_iterable(unpack_all(packed.slice(i, 64).to_pylist()) for i in range(0, len(packed), 64)), pa.binary())

    rows = spark.read.schema(PACKED).parquet(path)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    # One short row for each task that wrote; the packed ids stay where they are.
    return rows.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", ids("data").alias("ids"))


def token_file_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents, read them back, and digest what was read."""
    path = scratch_path(spark, "tokens")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_tokens(documents, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
