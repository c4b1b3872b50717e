"""Encoding texts with a tokenizer file that leaves out white space and cuts words there.

As no token reaches over white space, every distinct word is encoded once and looked up after.
"""

from __future__ import annotations

import os
from array import array
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tallyframe.llm.text import blocks, lists, prepare

MOST_CHARACTERS = 1 << 24


class Words:
    """A tokenizer with the tokens of words seen so far; what is kept is bounded in characters."""

    def __init__(self, settings: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(settings)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.ends, self.characters = array("i"), array("i", [0]), 0

    def learn(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = len(self.ends) - 1
            self.tokens.extend(found.ids)
            self.ends.append(len(self.tokens))
            self.characters += len(word)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' tokens one after another, and the number of tokens of each text."""
        if self.characters > MOST_CHARACTERS:
            self.forget()
        found = [text.replace("\n", " ").split(" ") for text in texts]
        every = [word for words in found for word in words]
        self.learn(list(set(every).difference(self.known)))
        at = np.fromiter(map(self.known.__getitem__, every), np.int32, len(every))
        taken = pa.ListArray.from_arrays(np.array(self.ends), np.array(self.tokens)).take(pa.array(at))
        ends = np.cumsum([0, *map(len, found)])
        return taken.flatten().to_numpy(), np.diff(np.asarray(taken.offsets)[ends])


_READY: dict[int, Words] = {}


def _words(settings: str) -> Words:
    """The tokenizer as this worker process last used it, so that later tasks know its words."""
    key = hash(settings)
    if key not in _READY:
        _READY.clear()
        _READY[key] = Words(settings)
    return _READY[key]


Batches = Iterator[pa.RecordBatch]


def encoder(spark: SparkSession, tokenizer: str, end: int | None = None) -> Callable[[Batches], Batches]:
    """A function for tasks that puts ``tokens`` in place of ``text`` in Arrow batches; see ``encode``."""
    prepare(spark)
    with open(tokenizer, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())
    last = [] if end is None else [end]

    def run(batches: Batches) -> Batches:
        words = _words(sent.value)
        for block in blocks(batches, 1 << 20):
            others = [name for name in block.rows.schema.names if name not in ("text", "tokens")]
            tokens, sizes = words.encode([x or "" for x in block.rows.column("text").to_pylist()])
            ends = np.cumsum(sizes)
            closed = np.insert(tokens, np.repeat(ends, len(last)), last * len(ends))
            yield pa.RecordBatch.from_arrays([*map(block.rows.column, others), lists(closed.astype(np.int32), sizes + len(last))], [*others, "tokens"])

    return run


def encode(documents: DataFrame, tokenizer: str, end: int | None = None) -> DataFrame:
    """``documents`` with ``tokens`` in place of ``text``, in the same order; ``end`` closes every text.

    ``tokenizer`` is the path, on the driver, of a file of the ``tokenizers`` library whose
    tokens never hold white space or depend on what lies beyond it. No special tokens are added.
    Whole texts are encoded; null and empty ones have no tokens but the end. An existing column
    ``tokens`` is replaced.
    """
    kept = documents.drop("tokens")
    schema = StructType([*(f for f in kept.schema.fields if f.name != "text"), StructField("tokens", ArrayType(IntegerType()))])
    return kept.mapInArrow(encoder(documents.sparkSession, tokenizer, end), schema)
