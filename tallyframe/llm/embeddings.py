"""Finding near-duplicate vectors by hashing them to cells of the E8 lattice.

In each of several tables a vector is projected at random to two points in eight dimensions,
and each point is decoded to the nearest point of the E8 lattice. Vectors whose cells agree,
or whose neighbouring cells do, are candidates; their cosine is then computed exactly.
"""

from __future__ import annotations

import itertools
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import components
from tallyframe.llm.text import lists, mix, prepare, signed


class Lattice(NamedTuple):
    """``tables`` independent projections, scaled by ``scale`` for unit vectors; ``probes``
    neighbouring cells are looked up for each of a table's two points besides its own."""

    tables: int = 8
    scale: float = 1.5
    probes: int = 4
    seed: int = 11


def _roots() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, which lead to the neighbouring cells."""
    pairs = [[a if k == i else b if k == j else 0 for k in range(8)] for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [signs for signs in itertools.product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array([*pairs, *halves], dtype=float)


ROOTS = _roots()


def nearest(points: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each point: all integers or all halves, with an even sum."""
    best = []
    for shift in (0.0, 0.5):
        moved = points - shift
        whole = np.rint(moved)
        off = moved - whole
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        whole[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        best.append(whole + shift)
    closer = ((points - best[0]) ** 2).sum(axis=1) <= ((points - best[1]) ** 2).sum(axis=1)
    return np.where(closer[:, None], best[0], best[1])


def cells(vectors: np.ndarray, how: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Own cells (n x tables) and neighbouring cells (n x tables * 2 * probes) of unit vectors, as fingerprints."""
    n, size = vectors.shape
    random = np.random.default_rng(how.seed)
    weigh = mix(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)
    code = lambda x, part: (np.rint(2 * x).astype(np.int64).view(np.uint64) * weigh[8 * part : 8 * part + 8]).sum(axis=-1)
    own, near = [], []
    for table in range(how.tables):
        points = vectors @ random.standard_normal((size, 16)) * (how.scale / np.sqrt(8))
        halves = [points[:, :8], points[:, 8:]]
        found = [nearest(x) for x in halves]
        codes = [code(x, part) for part, x in enumerate(found)]
        salt = np.uint64(table + 1)
        own.append(mix(codes[0] + codes[1] + salt))
        for part in (0, 1):
            closest = np.argpartition(-((halves[part] - found[part]) @ ROOTS.T), how.probes, axis=1)[:, : how.probes]
            moved = code(found[part][:, None, :] + ROOTS[closest], part)
            near.append(mix(moved + codes[1 - part][:, None] + salt))
    return np.stack(own, axis=1), np.concatenate(near, axis=1)


def _matrices(*columns: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows whose lists have the same length in all columns, as matrices after their row numbers."""
    sizes = np.stack([np.asarray(c.value_lengths()) for c in columns])
    flat = [c.flatten().to_numpy(zero_copy_only=False).astype(float) for c in columns]
    starts = [np.cumsum(s) - s for s in sizes]
    for size in np.unique(sizes[0]):
        rows = np.flatnonzero((sizes == size).all(axis=0))
        yield rows, *(x[at[rows][:, None] + np.arange(size)] for x, at in zip(flat, starts))


def _hashed(vectors: DataFrame, how: Lattice) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices(batch.column("embedding")):
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                own, near = cells(matrix / np.linalg.norm(matrix, axis=1, keepdims=True), how)
                both = (lists(signed(x.ravel()), np.full(len(rows), x.shape[1])) for x in (own, near))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), *both], ["id", "own", "near"])

    return vectors.select("id", "embedding").mapInArrow(run, "id long, own array<long>, near array<long>")


def _cosines(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x, y in _matrices(batch.column("of_a"), batch.column("of_b")):
                x, y = (m / np.abs(m).max(axis=1, keepdims=True) for m in (x, y))
                cosine = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows)) for c in "ab"), pa.array(cosine)], ["a", "b", "cosine"])

    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long, cosine double")


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, how: Lattice = Lattice()) -> DataFrame:
    """Per vector of ``vec_id, embedding``: ``vec_id, n_links, component_id, kept``.

    Vectors found by the lattice are linked if their cosine, in double precision, reaches the
    threshold. ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest vec_id reachable over links, and ``kept`` marks the vector that bears it. Equal
    vectors are looked up once and counted as often as they occur. Vectors that are null,
    zero or hold null or non-finite numbers link with nothing; nor do vectors of different
    lengths. ids need to be distinct; a null id links with nothing.
    """
    prepare(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    given = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("print"))
    distinct = given.where(usable).groupBy("print", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    hashed = _hashed(distinct, how).checkpoint()
    own = hashed.select("id", F.explode("own").alias("cell"))
    probes = hashed.select(F.col("id").alias("by"), F.explode(F.concat("own", "near")).alias("cell"))
    pairs = probes.join(own, "cell").where("id <> by").select(F.least("id", "by").alias("a"), F.greatest("id", "by").alias("b")).distinct()
    side = lambda name: distinct.select(F.col("id").alias(name), F.col("embedding").alias(f"of_{name}"))
    links = _cosines(pairs.join(side("a"), "a").join(side("b"), "b")).where(F.col("cosine") >= threshold).select("a", "b").checkpoint()
    ways = links.union(links.select("b", "a")).toDF("id", "other")
    others = ways.join(distinct.select(F.col("id").alias("other"), "copies"), "other").groupBy("id").agg(F.sum("copies").alias("others"))
    known = (
        distinct.join(others, "id", "left").join(components(links).withColumnRenamed("node", "id"), "id", "left")
        .select("print", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    found = given.join(known, ["print", "embedding"], "left")
    links_ = F.when(F.col("vec_id").isNotNull(), F.col("n_links"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return found.select("vec_id", F.coalesce(links_, F.lit(0)).alias("n_links"), component.alias("component_id")).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
