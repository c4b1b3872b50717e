"""Words and fingerprints of whole texts as numpy arrays, read straight from Arrow buffers.

A word is a maximal run of ASCII letters and digits and of any characters beyond ASCII;
A-Z count as a-z. Every byte of a character beyond ASCII is 128 or more in UTF-8, so words
can be cut on bytes. A null text has no words.
"""

from __future__ import annotations

from typing import Iterable, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyframe.session import shared_dir

BLOCK_BYTES = 1 << 18
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def prepare(spark: SparkSession) -> None:
    """Readies a session for long texts: a shared checkpoint folder, and small batches for Python.

    Spark fills a batch by rows, which for texts can take much of a worker's memory. A limit
    in bytes that the session was started with stays.
    """
    shared_dir(spark)
    if not spark.sparkContext.getConf().contains(BATCH_SETTING):
        spark.conf.set(BATCH_SETTING, "4m")


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base and of its inverse modulo 2**64, kept between calls."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each ``values[start:end]``; equal spans have equal ones."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, to be hashed by ``span_hashes``."""
    return _CODES[data]


class Block(NamedTuple):
    """Some rows of a batch with their texts' bytes; text i is ``data[ends[i]:ends[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Words in order: bytes ``starts`` to ``ends``, fingerprint, and the row each stands in.

    ``first[i]`` is the number of words before row i, with the total at the end.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    first: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts batches with a ``text`` column into runs of whole rows of about ``size`` bytes.

    Memory stays bounded by ``size`` or the longest single text, whatever a batch holds.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(batch.schema.get_field_index("text")).cast(pa.large_string()), "")
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            yield Block(batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            at = to


def words(block: Block) -> Words:
    """All words of a block's texts; no word spans two texts."""
    data = _LOWER[block.data]
    inside = _IN_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = block.ends[(block.ends > 0) & (block.ends < len(data))]
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, block.ends)
    row = np.repeat(np.arange(len(block.ends) - 1), np.diff(first))
    return Words(starts, ends, span_hashes(byte_codes(data), starts, ends), row, first)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of ``size`` words and the row of each.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    count = np.diff(found.first)
    each = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), each)
    starts = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + found.first[:-1][row]
    return span_hashes(found.hashes, starts, np.minimum(starts + size, found.first[1:][row])), row


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return values.view(np.int64)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """An Arrow list column whose i-th list takes the next ``sizes[i]`` values."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
