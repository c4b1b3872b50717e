"""Jobs over a folder of tables: each reads whole tables and returns one operator's full result.

Tables: ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding), ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import benchmark, codebooks, embeddings, jaccard, licenses, pieces, records, repeats, secrets, tokens, toxicity
from tallyframe.session import new_output_path
from tallyframe.sources.tables import read_table

END_OF_TEXT = 2
BASE_SECRETS = ("assign", "access", "hex")
FEW_LABELS = 1_000_000


def is_held_out() -> Column:
    """A fifth of the documents, by a checksum of the id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def token_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read_table(spark, folder, "labels").where(~is_held_out()))
    scored = toxicity.score(documents, model).select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and whether decoding them gives the text back."""
    encoded = pieces.encode(read_table(spark, folder, "documents").select("doc_id", "text"), token_model())
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "intact")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans as text."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda x: x["kind"].isin(*BASE_SECRETS))
    return found.select("doc_id", *[of(kind).alias(f"n_{kind}") for kind in BASE_SECRETS], F.sha2(shown(base), 256).alias("base_sha256"), shown(F.col("secrets")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document; the score is 1 for a notice, else 0.5 for a phrase."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda x: x["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.concat("phrases", "notices")).alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    found = benchmark.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", F.array_join("near_items", ",").alias("near_items"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links of cosine 0.95 or more and the group they lead to."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, its error and that of all vectors with its label, and a checksum of the codebooks."""
    found = codebooks.compress(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    rows = found.rows.checkpoint()
    errors = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    few = errors.count() <= FEW_LABELS
    book = hashlib.sha256(",".join(map(str, found.entries.ravel().tolist())).encode()).hexdigest()
    return rows.join(F.broadcast(errors) if few else errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(book).alias("codebooks_sha256"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents, written as binary records in the order of ids and read back."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    order = ["doc_id", F.xxhash64("text")]
    encode = tokens.encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_OF_TEXT)
    index = records.write(texts.repartitionByRange(*order).sortWithinPartitions(*order), new_output_path(spark, "token-records"), 16, encode)
    found = records.read(index)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
