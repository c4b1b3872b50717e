"""Removing long passages that repeat earlier text, with a family of sparse suffix arrays.

A text's suffixes are sampled by content: of every ``length`` bytes, the place whose
``GRAM`` bytes have the smallest fingerprint is its anchor, so equal strings have equal
anchors wherever they stand. Each batch of texts gets an array of its anchors, sorted by what
follows and surrounds them. Arrays of equal size are merged, so that each anchor is merged
only a logarithmic number of times; in a merge, equal surroundings meet and the later ones
are repeats. Where surroundings agree only in part, the single strings are compared likewise.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import Block, blocks, byte_codes, lists, mix, prepare, signed, span_hashes
from tallyframe.session import checkpointed

GRAM = 32
PART_BYTES = 32 << 20
BATCH = 1 << 18
ARRAYS = "part int, gram array<long>, around array<long>, doc array<long>, place array<long>"


class Suffixes(NamedTuple):
    """Sampled suffixes: fingerprints of the anchor and of all strings around it, and their place.

    The ``n`` strings of the given length that start at ``at`` in row ``row`` and after have this anchor.
    """

    gram: np.ndarray
    around: np.ndarray
    row: np.ndarray
    at: np.ndarray
    n: np.ndarray


def suffixes(block: Block, length: int) -> Suffixes:
    """The sampled suffixes of a block's texts; texts shorter than ``length`` have none."""
    codes, size = byte_codes(block.data), len(block.data)
    reach = length - GRAM + 1
    starts = np.arange(max(0, size - GRAM + 1))
    grams = span_hashes(codes, starts, starts + GRAM)
    bits = np.uint64(max(1, size.bit_length()))
    least, wide = (grams >> bits << bits) | starts.astype(np.uint64), 1
    while wide < reach:
        step = min(wide, reach - wide)
        least, wide = np.minimum(least[: max(0, len(least) - step)], least[step:]), wide + step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(block.ends) - 1), np.diff(block.ends))[: len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + length <= block.ends[row + 1])
    anchor, row = anchor[whole], row[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(row) != 0)
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(whole)))
    at = whole[first]
    return Suffixes(mix(grams[anchor[first]]), span_hashes(codes, at, at + n - 1 + length), row[first], at - block.ends[row[first]], n)


class Level(NamedTuple):
    """A sorted suffix array without copies. ``place`` is 256 times the first string's start plus their number."""

    gram: np.ndarray
    around: np.ndarray
    doc: np.ndarray
    place: np.ndarray

    def take(self, at: np.ndarray) -> "Level":
        return Level(*(x[at] for x in self))


def joined(levels: list[Level]) -> Level:
    return Level(*(np.concatenate(x) for x in zip(*levels)))


def merge(levels: list[Level]) -> tuple[Level, Level]:
    """Merges arrays; of equal entries the earliest stays and the others are returned apart."""
    both = joined(levels)
    both = both.take(np.lexsort((both.around, both.gram)))
    new = np.ones(len(both.gram), bool)
    new[1:] = (both.gram[1:] != both.gram[:-1]) | (both.around[1:] != both.around[:-1])
    if new.all():
        return both, both.take(~new)
    group = np.cumsum(new) - 1
    shared = np.flatnonzero(np.bincount(group)[group] > 1)
    shared = shared[np.lexsort((both.place[shared], both.doc[shared], group[shared]))]
    later = np.zeros(len(new), bool)
    later[shared[1:]] = np.diff(group[shared]) == 0
    return both.take(~later), both.take(later)


def family(batches: Iterator[Level]) -> Iterator[tuple[Level, bool]]:
    """Takes batches' suffix arrays one by one into levels that double in size.

    Gives repeats, with False, soon after they are met, so that they take little memory
    however many there are. The one array that is left comes last, with True.
    """
    levels: list[Level] = []
    repeats: list[Level] = []

    def merged(*some: Level) -> Level:
        new, later = merge(list(some))
        if len(later.doc):
            repeats.append(later)
        return new

    for batch in batches:
        new = merged(batch)
        while levels and len(levels[-1].gram) <= 2 * len(new.gram):
            new = merged(levels.pop(), new)
        levels.append(new)
        if sum(len(x.doc) for x in repeats) >= BATCH:
            yield joined(repeats), False
            repeats.clear()
    while len(levels) > 1:
        levels.append(merged(levels.pop(), levels.pop()))
    if repeats:
        yield joined(repeats), False
    yield levels[0], True


def _deal(found: list[Level], parts: int) -> pa.RecordBatch:
    """One row for each part of the anchors' range, with that part of the sorted array.

    Repeats within the batch are known already. They go to further parts, by document, so that
    a passage that most documents share reaches its own part only once for each batch.
    """
    batch, later = merge(found)
    order = np.argsort(batch.gram.view(np.uint64))
    batch = batch.take(order)
    part = ((batch.gram.view(np.uint64) >> np.uint64(33)) * np.uint64(parts) >> np.uint64(31)).astype(np.int64)
    sizes = np.bincount(part, minlength=2 * parts)
    if len(later.doc):
        sizes[parts + int(later.doc[0]) % parts] = len(later.doc)
    full = sizes > 0
    return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(full).astype(np.int32)), *(lists(x, sizes[full]) for x in joined([batch, later]))], ["part", *Level._fields])


def _dealt(levels: Iterator[Level], parts: int) -> Iterator[pa.RecordBatch]:
    held: list[Level] = []
    for level in levels:
        held.append(level)
        if sum(len(x.gram) for x in held) >= BATCH:
            yield _deal(held, parts)
            held = []
    if held:
        yield _deal(held, parts)


def _index(documents: DataFrame, length: int, parts: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def levels():
            for block in blocks(batches):
                s = suffixes(block, length)
                ids = block.rows.column("doc_id").to_numpy(zero_copy_only=False)
                yield Level(signed(s.gram), signed(s.around), ids[s.row], s.at * 256 + s.n)

        return _dealt(levels(), parts)

    return documents.mapInArrow(run, ARRAYS)


def _rows(found: Level, open_: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.doc), pa.array(found.place), pa.array(found.gram), pa.array(np.full(len(found.doc), open_))], ["doc_id", "place", "gram", "open"])


def _repeats(arrays: DataFrame, parts: int) -> DataFrame:
    """``doc_id, place, gram, open``: repeated strings, and with ``open`` those to be compared one by one."""

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[Level]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield Level(*(batch.column(name)[i].values.to_numpy() for name in Level._fields))

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key[0].as_py() >= parts:
            yield from (_rows(later, False) for later in levels(batches))
            return
        for found, left in family(levels(batches)):
            if left:
                same = found.gram[1:] == found.gram[:-1]
                found = found.take(np.append(same, False) | np.append(False, same))
            yield _rows(found, left)

    return arrays.groupBy("part").applyInArrow(run, "doc_id long, place long, gram long, open boolean")


def _strings(documents: DataFrame, length: int) -> DataFrame:
    """``gram, doc_id, at, text``: for each open place of a document the bytes around its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            column = block.rows.column("places")
            size = np.asarray(column.value_lengths())
            row = np.repeat(np.arange(len(size)), size)
            place, gram = (column.flatten().field(name).to_numpy() for name in ("place", "gram"))
            at, n = place >> 8, place & 255
            start = block.ends[row] + at
            texts = [block.data[a:b].tobytes() for a, b in zip(start, start + n - 1 + length)]
            yield pa.RecordBatch.from_arrays([pa.array(gram), block.rows.column("doc_id").take(pa.array(row)), pa.array(at), pa.array(texts, pa.binary())], ["gram", "doc_id", "at", "text"])

    return documents.mapInArrow(run, "gram long, doc_id long, at long, text binary")


def _single(strings: DataFrame, length: int) -> DataFrame:
    """The repeats among the single strings around equal anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def levels():
            for batch in batches:
                texts = batch.column("text")
                ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
                data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
                ends = ends - ends[0]
                n = np.diff(ends) - length + 1
                row = np.repeat(np.arange(len(n)), n)
                shift = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                prints = signed(span_hashes(byte_codes(data), ends[row] + shift, ends[row] + shift + length))
                yield Level(prints, np.zeros_like(prints), batch.column("doc_id").to_numpy()[row], (batch.column("at").to_numpy()[row] + shift) * 256 + 1)

        yield from (_rows(found, False) for found, left in family(levels()) if not left)

    return strings.groupBy("part").applyInArrow(run, "doc_id long, place long, gram long, open boolean")


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Per document: ``doc_id, n_bytes, spans, kept``.

    A byte of the UTF-8 text is removed if some string of ``length`` bytes that covers it also
    starts earlier: in a document with a smaller id, or before it in the same document. Strings
    are judged on the texts as given and may overlap. ``spans`` are the maximal removed runs as
    ``start, end`` in bytes, and ``kept`` are the other bytes. Null texts count as empty. A
    document without id is kept whole and compared with nothing; other ids must be distinct.

    Work is dealt out by anchor, in so many parts that each holds the anchors of about
    PART_BYTES of text. Both joins take the same ``named`` texts, so that Spark shuffles them only
    once. ``length`` is from GRAM to 200 bytes more than that.
    """
    spark = documents.sparkSession
    prepare(spark)
    texts = documents.select("doc_id", "text")
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    parts = max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    named = texts.where("doc_id is not null")
    found = checkpointed(_repeats(_index(named, length, parts), parts))
    open_ = found.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("place", "gram")).alias("places"))
    strings = _strings(named.join(open_.hint("shuffle_hash"), "doc_id"), length).withColumn("part", F.pmod(F.xxhash64("gram"), F.lit(parts)).cast("int"))
    every = found.where("not open").union(_single(strings, length))
    places = every.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            column = block.rows.column("places")
            size = np.asarray(column.value_lengths().fill_null(0))
            place = column.flatten().to_numpy()
            start = np.repeat(block.ends[:-1], size) + (place >> 8)
            edges = np.bincount(start, minlength=len(block.data) + 1) - np.bincount(start + (place & 255) - 1 + length, minlength=len(block.data) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            opens, closes = gone.copy(), gone.copy()
            inner = block.ends[(block.ends > 0) & (block.ends < len(gone))]
            opens[1:] &= ~gone[:-1]
            closes[:-1] &= ~gone[1:]
            opens[inner] |= gone[inner]
            closes[inner - 1] |= gone[inner - 1]
            starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            row = np.searchsorted(block.ends, starts, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(starts - block.ends[row]), pa.array(stops - block.ends[row])], ["start", "end"])
            offsets = pa.array(np.searchsorted(starts, block.ends).astype(np.int32))
            left = np.concatenate([[0], np.cumsum(~gone)])[block.ends].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(left) - 1, [None, pa.py_buffer(left.tobytes()), pa.py_buffer(block.data[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(np.diff(block.ends)), pa.ListArray.from_arrays(offsets, spans), kept], ["doc_id", "n_bytes", "spans", "kept"])

    others = texts.where("doc_id is null").withColumn("places", F.lit(None).cast("array<long>"))
    return named.join(places.hint("shuffle_hash"), "doc_id", "left").union(others).mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
