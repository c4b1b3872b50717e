"""Joining documents whose sets of word n-grams are similar, by banded MinHash.

Documents with equal sets are one text and compared once. Texts that agree on a whole band
of MinHash values are candidates; every candidate pair is verified on the full sets. Large groups
of candidates are compared inside tasks, block by block, and give sums instead of pairs.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import components
from tallyframe.llm.text import blocks, lists, mix, prepare, shingles, signed, words

FEW = 8


def banding(threshold: float, recall: float = 0.995, noise: float = 0.3) -> tuple[int, int]:
    """Numbers of bands and of rows in a band.

    A pair at the threshold shares a band with at least the chance ``recall``; one at half
    the threshold with at most ``noise``. The fewest rows that allow both are taken.
    """
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= noise:
            break
    return bands, rows


def signatures(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, n, set_a, set_b, bands``: number of n-grams, a fingerprint of the set, and its bands."""
    salts = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            grams, row = shingles(words(block), size)
            order = np.lexsort((grams, row))
            grams, row = grams[order], row[order]
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(row) > 0) | (grams[1:] != grams[:-1])
            grams, row = grams[new], row[new]
            n = np.bincount(row, minlength=block.rows.num_rows)
            full = n > 0
            at = (np.cumsum(n) - n)[full]
            both, keys = np.zeros((2, len(n)), np.uint64), np.zeros((full.sum(), bands), np.uint64)
            if len(at):
                both[0, full], both[1, full] = np.add.reduceat(grams, at), np.add.reduceat(mix(grams), at)
                for i, salt in enumerate(salts):
                    least = np.minimum.reduceat((grams ^ (grams >> np.uint64(32))) * salt, at)
                    keys[:, i // rows] = mix(keys[:, i // rows] + least + np.uint64(i))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(n), pa.array(signed(both[0])), pa.array(signed(both[1])), lists(signed(keys.ravel()), full * bands)],
                ["doc_id", "n", "set_a", "set_b", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, set_a long, set_b long, bands array<long>")


def _sets(documents: DataFrame, size: int) -> DataFrame:
    """``id, grams``: the set of n-grams of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            grams, row = shingles(words(block), size)
            yield pa.RecordBatch.from_arrays([block.rows.column("id"), lists(signed(grams), np.bincount(row, minlength=block.rows.num_rows))], ["id", "grams"])

    return documents.mapInArrow(run, "id long, grams array<long>").withColumn("grams", F.array_distinct("grams"))


def _pairs(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links among groups of at most FEW texts, one row for each end: ``id, others, joined``."""
    side = lambda name: members.where(F.col("m") <= FEW).select("band", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "bands", "copies")])
    first = F.element_at(F.array_intersect("a_bands", "b_bands"), 1) == F.col("band")
    pairs = side("a").join(side("b"), "band").where((F.col("a_id") < F.col("b_id")) & first).select("a_id", "b_id", "a_copies", "b_copies")
    of = lambda name: sets.select(F.col("id").alias(f"{name}_id"), F.col("grams").alias(f"{name}_grams"))
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    found = (
        pairs.join(of("a"), "a_id").join(of("b"), "b_id")
        .withColumn("common", common).withColumn("either", F.size("a_grams") + F.size("b_grams") - F.col("common"))
        .where(F.col("common") / F.col("either") >= threshold)
    )
    ends = F.array(
        F.struct(F.col("a_id").alias("id"), F.col("b_copies").alias("others"), F.array("b_id").alias("joined")),
        F.struct(F.col("b_id").alias("id"), F.col("a_copies").alias("others"), F.array().cast("array<long>").alias("joined")),
    )
    return found.select(F.inline(ends))


def _blocks(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links among larger groups, summed for each text and pair of blocks: ``id, others, joined``.

    A group is cut into blocks whose number grows with the square root of its n-grams, and
    each pair of blocks is compared in a task of its own. ``others`` is the number of documents
    linked with the text there; ``joined`` names just enough of them to keep what is connected.
    """
    count = F.greatest(F.lit(1), F.floor(F.sqrt("group_grams") / 64)).cast("int")
    block = F.pmod(F.xxhash64("id", "band"), F.col("count")).cast("int")
    units = (
        members.where(F.col("m") > FEW).withColumn("count", count).withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .select("id", "copies", "bands", "band", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("block").combine_chunks()
        column = lambda name: rows.column(name).to_numpy()
        lists_of = lambda name: rows.column(name).combine_chunks()
        ids, copies, block = column("id"), column("copies"), column("block")
        bands = lists_of("bands").flatten().to_numpy().reshape(len(ids), -1)
        here = int((bands[0] == column("band")[0]).argmax())
        sizes = np.asarray(lists_of("grams").value_lengths()).astype(np.int64)
        known, grams = np.unique(lists_of("grams").flatten().to_numpy(), return_inverse=True)
        at = np.append(0, np.cumsum(sizes))
        alone = column("low")[0] == column("high")[0]
        half = len(ids) if alone else int(np.searchsorted(block, column("high")[0]))
        mark, label = np.zeros(len(known), bool), np.arange(len(ids))
        others, joined = np.zeros(len(ids), np.int64), [[] for _ in ids]
        for i in range(half):
            to = i + 1 if alone else half
            if to == len(ids):
                break
            own = grams[at[i] : at[i + 1]]
            mark[own] = True
            common = np.add.reduceat(mark[grams[at[to] :]], at[to:-1] - at[to], dtype=np.int64)
            mark[own] = False
            near = to + np.flatnonzero(common / (sizes[i] + sizes[to:] - common) >= threshold)
            # A pair that agrees on several bands is counted in the first of them.
            near = near[(bands[near] == bands[i]).argmax(axis=1) == here]
            others[i] += copies[near].sum()
            others[near] += copies[i]
            apart = near[label[near] != label[i]]
            if len(apart):
                merged, first = np.unique(label[apart], return_index=True)
                joined[i] = ids[apart[first]].tolist()
                label[np.isin(label, merged)] = label[i]
        full = np.flatnonzero(others)
        columns = [pa.array(ids[full]), pa.array(others[full]), pa.array([joined[i] for i in full], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "others", "joined"])

    return units.join(sets, "id").groupBy("band", "low", "high").applyInArrow(run, "id long, others long, joined array<long>")


def links(documents: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """``id, others, joined`` for ``texts`` (``id, n, copies, bands``) that are linked.

    All pairs with a common band are compared. The sum of ``others`` is the number of linked
    documents of other texts. The pairs of ``id`` and ``joined`` connect what the links connect.
    """
    band = texts.select("id", "n", F.explode("bands").alias("band"))
    groups = band.groupBy("band").agg(F.count("*").alias("m"), F.sum("n").alias("group_grams")).where("m > 1").checkpoint()
    members = band.drop("n").join(groups, "band").join(texts.select("id", "copies", "bands"), "id").checkpoint()

    def sets(chosen: DataFrame) -> DataFrame:
        wanted = chosen.select("id").distinct()
        return _sets(documents.select(F.col("doc_id").alias("id"), "text").join(wanted.hint("shuffle_hash"), "id", "left_semi"), size)

    few, many = F.col("m") <= FEW, F.col("m") > FEW
    return _pairs(members, sets(members.where(few)), threshold).union(_blocks(members, sets(members.where(many)), threshold))


def near_duplicates(documents: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Per document: ``doc_id, class_id, n_links``.

    Two documents are linked if the Jaccard similarity of their sets of ``size``-word n-grams
    is at least ``threshold``. ``class_id`` is the smallest doc_id reachable over links.
    ``n_links`` counts the other documents linked directly, copies included. A text of fewer
    words, but not none, is one n-gram. Texts without words, null ones among them, and documents
    without id link with nothing. Documents need distinct ids.

    A pair is found with at least the chance ``recall``; what is found is exact.
    """
    prepare(documents.sparkSession)
    known = signatures(documents, size, *banding(threshold, recall)).checkpoint()
    texts = known.where("n > 0 and doc_id is not null").groupBy("set_a", "set_b", "n").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    texts = texts.checkpoint()
    found = links(documents, texts, size, threshold).checkpoint()
    others = found.groupBy("id").agg(F.sum("others").alias("others"))
    ways = found.select(F.col("id").alias("a"), F.explode("joined").alias("b"))
    classes = (
        texts.join(others, "id", "left").join(components(ways).withColumnRenamed("node", "id"), "id", "left")
        .select("set_a", "set_b", "n", F.coalesce("component", "id").alias("class_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = known.join(classes, ["set_a", "set_b", "n"], "left")
    alone = F.col("n_links").isNull() | F.col("doc_id").isNull()
    return linked.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.when(alone, 0).otherwise(F.col("n_links")).alias("n_links"))
