"""Token sequences as binary records, with an index of offsets for reads in any order.

A record is the byte length of its ids (64 bits), a checksum of that length, the ids (32 or 16
bits each) and a checksum of the ids, all little-endian: the framing of TFRecord files. Checksums are
CRC-32C, rotated by 15 bits and shifted by a constant, so that a checksum of data that holds
checksums stays sound. Files are written and read by the tasks through pyarrow's file systems.
"""

from __future__ import annotations

import uuid
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyframe.llm.text import prepare

Batches = Iterator[pa.RecordBatch]

POLYNOMIAL = 0x82F63B78
MASK = 0xA282EAD8
FRAME = 16  # Bytes of a record besides its ids.
STRETCH = 1 << 12  # Numbers whose checksum is folded at once.
READ_BYTES = 1 << 22
INDEX = "part int, file string, doc_id long, offset long, bytes long, n_tokens long, before long"


def _advances(levels: int) -> list[np.ndarray]:
    """Tables that carry a checksum over 1, 2, 4, ... 16-bit zeros, one half of it at a time."""
    state = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(16):
        state = (state >> 1) ^ np.where(state & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    found = [state]
    for _ in range(levels):
        found.append(_advance(found[-1], found[-1]))
    return found


def _advance(table: np.ndarray, state: np.ndarray) -> np.ndarray:
    return table[0].take(state & 0xFFFF) ^ table[1].take(state >> 16)


_ZEROS = _advances(STRETCH.bit_length())


def _fold(rows: np.ndarray) -> np.ndarray:
    """The checksum state after each row of numbers; leading zeros change nothing, and rows are as long as a power of two."""
    for table in _ZEROS:
        if rows.shape[1] == 1:
            return _advance(_ZEROS[0], rows[:, 0])
        rows = _advance(table, rows[:, ::2]) ^ rows[:, 1::2]


def checksums(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of each stretch of ``sizes[i]`` 16-bit numbers, one after another.

    All stretches of about one length are folded together, halves onto halves.
    """
    state = np.full(len(sizes), 0xFFFFFFFF, np.uint32)
    left, at = sizes.astype(np.int64), np.cumsum(sizes) - sizes
    while left.any():
        now = np.minimum(left, STRETCH)
        for level in range(STRETCH.bit_length()):
            chosen = np.flatnonzero((now > (1 << level) >> 1) & (now <= 1 << level))
            for some in np.array_split(chosen, -(-len(chosen) << level >> 20) or 1):
                if len(some):
                    place = np.arange(-(1 << level), 0) + now[some][:, None]
                    rows = np.where(place < 0, np.uint32(0), numbers[at[some][:, None] + np.maximum(place, 0)])
                    rows[np.arange(len(some)), (1 << level) - now[some]] ^= state[some]
                    state[some] = _fold(rows)
        left, at = left - now, at + now
    state = ~state
    return ((state >> 15) | (state << 17)) + np.uint32(MASK)


def frame(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The records of sequences that stand one after another; data, sizes and result count in 16 bits."""
    ends = np.cumsum(sizes + FRAME // 2)
    starts = ends - (sizes + FRAME // 2)
    records = np.zeros(len(data) + FRAME // 2 * len(sizes), "<u2")
    length = (sizes * 2).astype("<i8").view("<u2").reshape(-1, 4)
    records[starts[:, None] + np.arange(4)] = length
    records[starts[:, None] + [4, 5]] = checksums(length.ravel(), np.full(len(sizes), 4)).astype("<u4").view("<u2").reshape(-1, 2)
    records[np.repeat(starts + 6 - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(data))] = data
    records[ends[:, None] - [2, 1]] = checksums(data, sizes).astype("<u4").view("<u2").reshape(-1, 2)
    return records


def unframe(records: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The data of records of known sizes; fails if a record is damaged."""
    ends = np.cumsum(sizes + FRAME // 2)
    inside = np.ones(len(records), bool)
    inside[(ends - (sizes + FRAME // 2))[:, None] + np.arange(6)] = inside[ends[:, None] - [2, 1]] = False
    data = records[inside]
    if not np.array_equal(frame(data, sizes), records):
        raise ValueError("A record does not match its checksums")
    return data


def write(sequences: DataFrame, folder: str, bits: int = 32, encode: Callable[[Batches], Batches] | None = None) -> DataFrame:
    """Writes ``doc_id, tokens`` as records in the order of the rows and returns the index.

    Every partition becomes a file under ``folder``, which must be new and reachable by all
    executors. The index (see ``read_index``) is written beside the files and names only those
    of finished tasks, so files of tasks that were lost or repeated do no harm. An id takes
    ``bits`` (32, or 16 for vocabularies of up to 65,536) and is not negative; one that does not
    fit fails. Null and empty sequences are records without ids. With ``encode``, which turns
    Arrow batches into ones with tokens, texts are encoded in the tasks that write.
    """
    prepare(sequences.sparkSession)

    def run(batches: Batches) -> Batches:
        part = TaskContext.get().partitionId()
        system, base = fs.FileSystem.from_uri(f"{folder}/data")
        name, offset, before, out = f"part-{part:05d}-{uuid.uuid4().hex}.tfrecord", 0, 0, None
        for batch in encode(batches) if encode else batches:
            if not batch.num_rows:
                continue
            if out is None:
                system.create_dir(base, recursive=True)
                out = system.open_output_stream(f"{base}/{name}")
            column = batch.column("tokens")
            ids, sizes = column.flatten().to_numpy(), np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
            if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
                raise ValueError(f"Ids from {ids.min()} to {ids.max()} do not fit into {bits} bits")
            out.write(memoryview(frame(ids.astype(f"<u{bits // 8}").view("<u2"), sizes * (bits // 16))))
            ends, bytes_ = np.cumsum(sizes), sizes * (bits // 8)
            stops = offset + np.cumsum(bytes_ + FRAME)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(sizes), pa.int32()), pa.array([name] * len(sizes)), batch.column("doc_id"), *map(pa.array, (stops - bytes_ - FRAME, bytes_, sizes, before + ends - sizes))],
                ["part", "file", "doc_id", "offset", "bytes", "n_tokens", "before"],
            )
            offset, before = int(stops[-1]), before + int(ends[-1])
        if out is not None:
            out.close()

    sequences.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return read_index(sequences.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``doc_id, file, offset, bytes, n_tokens`` and ``start``, the ids of all records before it."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = files.select("part", F.coalesce(earlier, F.lit(0)).alias("first"))
    path = F.concat(F.lit(f"{folder}/data/"), "file")
    return index.join(F.broadcast(firsts), "part").select("doc_id", path.alias("file"), "offset", "bytes", "n_tokens", (F.col("first") + F.col("before")).alias("start"))


def read(index: DataFrame) -> DataFrame:
    """Adds ``ids`` to rows of an index: the record's ids of 32 bits each, as bytes, checked against the checksums.

    Records are read in the order of the rows, so a shuffled index gives a shuffled read and
    part of an index a partial one; neighbours in a file are read together.
    """
    prepare(index.sparkSession)
    kept = index.drop("ids")
    schema = StructType([*kept.schema.fields, StructField("ids", BinaryType())])

    def run(batches: Batches) -> Batches:
        for batch in batches:
            files, offsets, sizes, counts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "offset", "bytes", "n_tokens"))
            ends = offsets + sizes + FRAME
            apart = (files[1:] != files[:-1]) | (offsets[1:] != ends[:-1]) | (offsets[1:] // READ_BYTES != offsets[:-1] // READ_BYTES)
            cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), batch.num_rows] if batch.num_rows else []
            for a, b in zip(cuts, cuts[1:]):
                system, path = fs.FileSystem.from_uri(files[a])
                with system.open_input_file(path) as source:
                    data = source.read_at(int(ends[b - 1] - offsets[a]), int(offsets[a]))
                found = unframe(np.frombuffer(data, "<u2"), sizes[a:b] // 2)
                ids = found.view("<u4") if sizes[a:b].sum() == 4 * counts[a:b].sum() else found.astype("<u4")
                column = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(np.append(0, np.cumsum(4 * counts[a:b]))), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, column.cast(pa.binary())], schema.names)

    return kept.mapInArrow(run, schema)
