"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest entry.

Entries are searched by pivots (LAESA). The distance of every part to a few fixed pivots is
computed once and kept. In each round the distances of pivots and entries are few, and the
difference of both bounds the distance of part and entry from below. Entries are tried in the
order of these bounds until none can be nearer, so most are never compared.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tallyframe.llm.text import lists, prepare

LARGEST = 1 << 30
ROWS = 2048


class Codes(NamedTuple):
    """``rows`` with their codes, and the ``entries`` that these number: part x entry x component."""

    rows: DataFrame
    entries: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of whole numbers along the last axis."""
    return ((a - b) ** 2).sum(axis=-1)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Per part up to ``count`` entries, each as far as possible from those chosen before."""
    chosen = [entries[:, :1]]
    for _ in range(min(count, entries.shape[1]) - 1):
        total = sum(np.sqrt(distances(entries, pivot)) for pivot in chosen)
        chosen.append(np.take_along_axis(entries, total.argmax(axis=1)[:, None, None], axis=1))
    return np.concatenate(chosen, axis=1)


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equals, and its squared distance.

    ``to_pivots`` holds the squared distances of points and pivots.
    """
    bounds = np.zeros((len(points), len(entries)))
    for far, pivot in zip(np.sqrt(to_pivots).T, pivots):
        np.maximum(bounds, np.abs(far[:, None] - np.sqrt(distances(entries, pivot))), out=bounds)
    # Roots are rounded; the bound is lowered by more than that so that it never excludes a tie.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-3, 0) ** 2
    best, error = np.full(len(points), len(entries)), np.full(len(points), np.iinfo(np.int64).max)
    open_ = np.arange(len(points))
    while len(open_):
        entry = bounds.argmin(axis=1)
        at = np.arange(len(open_))
        worth = bounds[at, entry] <= error[open_]
        bounds[at, entry] = np.inf
        open_, entry, bounds = open_[worth], entry[worth], bounds[worth]
        found = distances(points[open_], entries[entry])
        better = (found < error[open_]) | (found == error[open_]) & (entry < best[open_])
        best[open_[better]], error[open_[better]] = entry[better], found[better]
    return best, error


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Equally long lists as row x part x number."""
    return column.flatten().to_numpy().reshape(-1, parts, width)


def _assign(batch: pa.RecordBatch, entries: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows at a time: the first row's number, their parts, entries and errors."""
    whole, far = (_parts(batch.column(name), len(entries), width) for name, width in (("whole", entries.shape[2]), ("far", pivots.shape[1])))
    for at in range(0, len(whole), ROWS):
        points, to_pivots = whole[at : at + ROWS], far[at : at + ROWS]
        found = [nearest(points[:, j], to_pivots[:, j], entries[j], pivots[j]) for j in range(len(entries))]
        yield at, points, np.stack([x for x, _ in found], axis=1), np.stack([x for _, x in found], axis=1)


def _measure(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds ``far``: the squared distances of every part to its pivots."""
    schema = StructType([*vectors.schema.fields, StructField("far", vectors.schema["whole"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(_parts(batch.column("whole"), len(pivots), pivots.shape[2])[:, :, None], pivots)
            column = lists(far.ravel(), np.full(len(far), pivots.shape[0] * pivots.shape[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], schema.names)

    return vectors.mapInArrow(run, schema)


def _move(measured: DataFrame, entries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The entries after one round: each the mean, rounded down, of the parts nearest to it."""
    parts, many, width = entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(parts * many, np.int64), np.zeros((parts * many, width), np.int64)
        for batch in batches:
            for _, points, chosen, _ in _assign(batch, entries, pivots):
                slots = (chosen + np.arange(parts) * many).ravel()
                order = np.argsort(slots, kind="stable")
                used, first = np.unique(slots[order], return_index=True)
                counts += np.bincount(slots, minlength=parts * many)
                totals[used] += np.add.reduceat(points.reshape(-1, width)[order], first, axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), lists(totals[used].ravel(), np.full(len(used), width))], ["slot", "n", "totals"])

    sums = measured.select("whole", "far").mapInArrow(run, "slot long, n long, totals array<long>")
    exact = [F.sum(F.col("totals")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(width)]
    moved = entries.copy().reshape(-1, width)
    for slot, n, *totals in sums.groupBy("slot").agg(F.sum("n"), *exact).collect():
        moved[slot] = [int(total) // n for total in totals]
    return moved.reshape(entries.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, pivots: int = 4) -> Codes:
    """Codes for the vectors of ``vec_id, embedding``: ``code`` and ``error`` in place of ``embedding``.

    Numbers are multiplied by ``scale`` and rounded down, and vectors cut into ``parts`` of equal
    length. The entries of a part (256 at most) start as those of the smallest vec_ids; in each
    round every part goes to its nearest entry, the first of equals, and entries become the mean
    of their parts, rounded down. ``code`` has one byte for each part, ``error`` is the squared
    distance of vector and entries. What the driver holds is of the size of the entries.

    Vectors that are null, empty or hold null or non-finite numbers are left out; so are those
    with numbers so large that no bigint would hold the error (with 64 numbers and the usual
    scale, from 524,288), and those of another length than most (the smaller of equally common
    ones). Zeros
    fill up a length that can't be cut into equal parts. Rows that repeat stay; null ids come
    last. Other columns are kept, but for any named ``code`` or ``error``. An empty table gives none.
    """
    prepare(vectors.sparkSession)
    small = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * F.sqrt(F.size("embedding")) * scale < LARGEST)
    usable = vectors.where(F.coalesce((F.size("embedding") > 0) & F.forall("embedding", small), F.lit(False)))
    others = [name for name in vectors.columns if name not in ("embedding", "code", "error")]
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else parts
    fill = F.array_repeat(F.lit(0).cast("long"), -size % parts)
    whole = F.concat(F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")), fill)
    kept = usable.where(F.size("embedding") == size).select(F.struct(*others).alias("row"), whole.alias("whole"))
    first = kept.orderBy(F.col("row.vec_id").asc_nulls_last(), "whole").select("whole").limit(entries).collect()
    book = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, -(-size // parts)).transpose(1, 0, 2)
    chosen = choose_pivots(book, pivots) if len(first) else book
    measured = _measure(kept, chosen).checkpoint()
    for _ in range(rounds if len(first) else 0):
        book = _move(measured, book, chosen)

    schema = StructType([measured.schema["row"], StructField("code", BinaryType()), StructField("error", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, codes, errors in _assign(batch, book, chosen):
                columns = [batch.column("row").slice(at, len(codes)), pa.array([bytes(c) for c in codes.astype(np.uint8)], pa.binary()), pa.array(errors.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return Codes(measured.mapInArrow(run, schema).select("row.*", "code", "error"), book)
