"""Prepares a corpus for training: toxic texts, near duplicates and benchmark copies go, secrets
are blanked out, and the rest is turned into tokens.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps; the folder holds
the tables it needs besides. All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import benchmark, jaccard, pieces, queries, secrets, toxicity
from tallyframe.sources.tables import read_table, write_new_table


def _aside(docs: DataFrame) -> dict[str, str]:
    """Names under which further columns pass a stage, so that none clashes with one it adds."""
    return {name: f"_own_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out texts that are more likely toxic than not."""
    labels = read_table(spark, folder, "labels").where(~queries.is_held_out())
    model = toxicity.fit(read_table(spark, folder, "documents"), labels)
    aside = _aside(docs)
    kept = toxicity.score(docs.withColumnsRenamed(aside), model).where("toxicity < 0.5")
    return kept.select([F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates.

    Of rows that repeat both id and text one stays. Documents without id are not compared and
    all stay.
    """
    kept = jaccard.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    once = docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents of which benchmark items make up a twentieth or more.

    Rows are told apart by id and text, so a clean text stays although its id has another one.
    """
    own = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = benchmark.contamination(own.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    found = found.where("contaminated").select(F.col("doc_id").alias("_row"))
    return own.join(found.hint("shuffle_hash"), "_row", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets by a mark and counts the characters anew, where a column ``n_chars`` holds them."""
    aside = _aside(docs)
    clean = secrets.redact(secrets.find_secrets(docs.withColumnsRenamed(aside)))
    columns = {name: F.col(aside.get(name, name)) for name in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("secrets") > 0, F.char_length("text").cast("long")).otherwise(columns["n_chars"])
    return clean.select([column.alias(name) for name, column in columns.items()])


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces each text by its tokens."""
    return pieces.encode(docs, queries.token_model()).drop("intact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
