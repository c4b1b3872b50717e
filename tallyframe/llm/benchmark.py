"""Finding benchmark passages in a corpus with a distributed positional inverted index.

The index holds postings (term, document, position) of the benchmark's own words, stored
where enough of them stand side by side to hold a passage. A query starts from the rarest
word of each window of an item: its postings, moved by the word's place in the item, say
where the item could lie in a document. Only there are the other words' postings intersected.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import Words, blocks, lists, mix, prepare, signed, span_hashes, words

MAX_TERMS = 2_000_000


def text_keys(found: Words) -> np.ndarray:
    """A fingerprint of all words of each text, to tell apart texts of one id."""
    return signed(span_hashes(found.hashes, found.first[:-1], found.first[1:]))


def _terms(items: DataFrame, window: int) -> DataFrame:
    """``name, item, place, term, size``: every word of the items with the length of the windows it is in.

    ``item`` is the key of the text, ``name`` the item's id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = words(block)
            size = np.diff(found.first)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("name").take(pa.array(found.row)), pa.array(text_keys(found)[found.row]), pa.array(np.arange(len(found.row)) - found.first[found.row]), pa.array(signed(found.hashes)), pa.array(np.minimum(size, window)[found.row])],
                ["name", "item", "place", "term", "size"],
            )

    return items.select(F.col("item_id").cast("string").alias("name"), "text").where("name is not null").mapInArrow(run, "name string, item long, place long, term long, size long")


def index(documents: DataFrame, vocabulary: dict[str, np.ndarray]) -> DataFrame:
    """One row per document: ``doc_id, key, n_words`` and the postings ``places`` and ``terms``.

    ``vocabulary`` has sorted ``terms`` and for each the shortest window it is in, ``size``.
    A word is posted if at least so many words of the vocabulary stand together there;
    elsewhere no window with it can occur.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, need = sent.value["terms"], sent.value["size"]
        seen = np.zeros(1 << 20, bool)
        seen[terms.view(np.uint64) >> np.uint64(44)] = True
        for block in blocks(batches):
            found = words(block)
            maybe = np.flatnonzero(seen[found.hashes >> np.uint64(44)])
            keys = signed(found.hashes[maybe])
            at = np.minimum(np.searchsorted(terms, keys), len(terms) - 1)
            known = terms[at] == keys if len(terms) else np.zeros(len(keys), bool)
            maybe, keys, at = maybe[known], keys[known], at[known]
            new = np.ones(len(maybe), bool)
            new[1:] = (np.diff(maybe) > 1) | (np.diff(found.row[maybe]) > 0)
            run_of = np.cumsum(new) - 1
            kept = np.bincount(run_of)[run_of] >= need[at] if len(maybe) else new
            maybe, keys = maybe[kept], keys[kept]
            row = found.row[maybe]
            sizes = np.bincount(row, minlength=block.rows.num_rows)
            # With the id in it, the key spreads copies of one text over the tasks.
            key = text_keys(found) ^ signed(mix(pc.fill_null(block.rows.column("doc_id"), 0).to_numpy().astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(key), pa.array(np.diff(found.first)), lists((maybe - found.first[row]).astype(np.int32), sizes), lists(keys, sizes)],
                ["doc_id", "key", "n_words", "places", "terms"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, key long, n_words long, places array<int>, terms array<long>")


def _matches(postings: DataFrame, terms: DataFrame, window: int, near: float) -> DataFrame:
    """``key, item, from, to, exact``: passages of items, exact ones and those that nearly agree."""
    weight = postings.groupBy("term").agg(F.count("*").alias("n"))
    weighed = terms.join(weight, "term", "left").select("item", "place", "term", "size", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place").alias("rarity"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    by_item = Window.partitionBy("item")
    rarest = (
        weighed.select("item", "place", "size", F.min("rarity").over(ahead).alias("r"), F.max("place").over(by_item).alias("last"))
        .where(F.col("place") + F.col("size") <= F.col("last") + 1)
        .select("item", F.col("r.place").alias("place")).distinct()
    )
    probes = rarest.join(terms, ["item", "place"]).select("item", "place", "term", F.count("*").over(by_item).alias("n_probes"))
    starts = postings.join(probes, "term").select("key", "item", (F.col("at") - F.col("place")).alias("start"), "place", "n_probes")
    placed = starts.select("key", "item", "start").distinct().join(terms.select("item", "place", "term", "size"), "item")
    placed = placed.select("key", (F.col("start") + F.col("place")).alias("at"), "term", "item", "start", "size")
    line = Window.partitionBy("key", "item", "start").orderBy("at")
    exact = (
        postings.join(placed, ["key", "at", "term"])
        .withColumn("run", F.col("at") - F.row_number().over(line))
        .groupBy("key", "item", "start", "run", "size").agg(F.min("at").alias("from"), (F.max("at") + 1).alias("to"))
        .where(F.col("to") - F.col("from") >= F.col("size"))
        .select("key", "item", "from", "to", F.lit(True).alias("exact"))
    )
    shift = F.explode(F.array(F.floor(F.col("start") / window), F.floor(F.col("start") / window + 0.5) + 0.5))
    loose = (
        starts.where("n_probes > 1").select("*", shift.alias("zone")).groupBy("key", "item", "zone", "n_probes")
        .agg(F.count_distinct("place").alias("n"), F.min(F.col("start") + F.col("place")).alias("from"), (F.max(F.col("start") + F.col("place")) + 1).alias("to"))
        .where(F.col("n") >= F.col("n_probes") * near)
        .select("key", "item", "from", "to", F.lit(False).alias("exact"))
    )
    return exact.union(loose)


def contamination(documents: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05, near: float = 0.8) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items, near_items, contaminated``.

    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive words of an
    item; an item of fewer words, but not none, occurs as a whole. ``items`` lists the items
    with such an occurrence, as sorted strings. ``near_items`` lists items of which at least
    ``near`` of the rarest words stand in the document at nearly the right distances, whether
    or not a window occurs. A document is ``contaminated`` if hits make up at least ``share``
    of its words. Null texts have no words, and items without id are left out. Ids may repeat,
    with the same text or another, and those of documents may be null: each row of ``documents``
    is judged by its own text, and an item occurs if any text of its id does.

    The benchmark's vocabulary is broadcast in parts of at most MAX_TERMS words, each with a
    pass of its own over the documents.
    """
    prepare(documents.sparkSession)
    terms = _terms(items, window).checkpoint()
    names, terms = terms.select("item", "name").distinct(), terms.drop("name").distinct().checkpoint()
    distinct = terms.groupBy("term").agg(F.min("size").alias("size"))
    parts = max(1, -(-distinct.count() // MAX_TERMS))
    found = None
    for part in range(parts):
        own = terms if parts == 1 else terms.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part)
        table = own.groupBy("term").agg(F.min("size").alias("size")).orderBy("term").toArrow()
        rows = index(documents, {"terms": table.column("term").to_numpy(), "size": table.column("size").to_numpy()}).checkpoint()
        texts = rows.where(F.size("places") > 0).select("key", "places", "terms").dropDuplicates(["key"])
        postings = texts.select("key", F.explode(F.arrays_zip("places", "terms")).alias("p")).select("key", F.col("p.places").cast("long").alias("at"), F.col("p.terms").alias("term"))
        one = _matches(postings, own, window, near)
        found = one if found is None else found.union(one)
    found = found.checkpoint()
    counts = rows.select("doc_id", "key", "n_words")
    spots = found.where("exact").select("key", F.explode(F.sequence("from", F.col("to") - 1)).alias("at")).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    named = found.join(names, "item").groupBy("key").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("name")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("name")))).alias("near_items"),
    )
    none = F.array().cast("array<string>")
    return (
        counts.join(named.join(spots, "key", "left"), "key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * share))
    )
