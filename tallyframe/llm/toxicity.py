"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: every feature has its own learning rate, and the
L1 penalty leaves most weights at exactly zero, so what is broadcast for scoring is small.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyframe.llm.text import Block, blocks, lists, mix, prepare, words


class Ftrl(NamedTuple):
    """Settings of the learner.

    ``bits``: features are hashed into 2**bits weights. ``sample``: at most so many labelled
    texts are learned from, chosen by a hash of their id; one task learns from them in order.
    """

    bits: int = 20
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 4
    sample: int = 20_000
    seed: int = 7


def features(block: Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed feature of each word, each pair of neighbours and each pair with one word between."""
    found = words(block)
    h, row = found.hashes, found.row
    keys, rows = [h], [row]
    for gap, salt in ((1, 3), (2, 5)):
        same = row[gap:] == row[:-gap] if len(row) > gap else np.zeros(0, bool)
        keys.append(mix(h[:-gap][same] * np.uint64(salt) + h[gap:][same]) if len(same) else h[:0])
        rows.append(row[:-gap][same] if len(same) else row[:0])
    return np.concatenate(rows), (np.concatenate(keys) >> np.uint64(64 - bits)).astype(np.int64)


def _distinct_features(rows: np.ndarray, keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows << bits | keys)
    return both >> bits, both & ((1 << bits) - 1)


def _learn(examples: list[tuple[int, np.ndarray]], how: Ftrl) -> np.ndarray:
    """FTRL-proximal over (label, features) examples; returns the weights, the bias last."""
    size = 1 << how.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        part = z[at]
        return np.where(np.abs(part) <= how.l1, 0.0, -(part - np.sign(part) * how.l1) / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2))

    order = np.random.default_rng(how.seed)
    for _ in range(how.epochs):
        for i in order.permutation(len(examples)):
            label, keys = examples[i]
            at = np.append(keys, size)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / how.alpha * w
            n[at] += g * g
    return weights(np.arange(size + 1))


def fit(documents: DataFrame, labels: DataFrame, how: Ftrl = Ftrl()) -> dict[str, np.ndarray]:
    """Learns ``toxic`` (0 or 1) of ``labels`` from ``documents``' texts; both have ``doc_id``.

    Rows without a label, id or document are not used; a document labelled twice counts twice.
    Returns the indices and values of the weights that are not zero, the bias at index 2**bits.
    Without any usable row there are no weights, and every score is one half.
    """
    prepare(documents.sparkSession)
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id", F.lit(how.seed)), "toxic").limit(how.sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows, keys = _distinct_features(*features(block, how.bits), how.bits)
            sizes = np.bincount(rows, minlength=block.rows.num_rows)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), block.rows.column("toxic").cast(pa.int32()), lists(keys.astype(np.int32), sizes)], ["doc_id", "toxic", "keys"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for b in batches:
            column = b.column("keys")
            ends, flat = np.asarray(column.offsets), np.asarray(column.values)
            examples += [(i, y, flat[ends[k] : ends[k + 1]].astype(np.int64)) for k, (i, y) in enumerate(zip(b.column("doc_id").to_pylist(), b.column("toxic").to_pylist()))]
        if examples:
            examples.sort(key=lambda x: (x[0], x[1]))
            w = _learn([(y, keys) for _, y, keys in examples], how)
            at = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["key", "weight"])

    encoded = texts.mapInArrow(encode, "doc_id long, toxic int, keys array<int>")
    learned = encoded.repartition(1).mapInArrow(learn, "key long, weight double").toArrow()
    return {"keys": learned.column("key").to_numpy(), "weights": learned.column("weight").to_numpy()}


def score(documents: DataFrame, model: dict[str, np.ndarray], how: Ftrl = Ftrl()) -> DataFrame:
    """All columns of ``documents`` plus ``toxicity``, the estimated chance that the text is toxic.

    Whole texts are scored, empty and null ones by the bias alone. An existing column of that
    name is replaced. The model has at most 2**bits weights, whatever the corpus.
    """
    prepare(documents.sparkSession)
    kept = documents.drop("toxicity")
    sent = documents.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*kept.schema.fields, StructField("toxicity", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros((1 << how.bits) + 1)
        dense[sent.value["keys"]] = sent.value["weights"]
        for block in blocks(batches):
            rows, keys = features(block, how.bits)
            heavy = dense[keys] != 0
            rows, keys = _distinct_features(rows[heavy], keys[heavy], how.bits)
            total = dense[-1] + np.bincount(rows, dense[keys], block.rows.num_rows)
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], [*block.rows.schema.names, "toxicity"])

    return kept.mapInArrow(run, schema)
