"""Reading named tables from a folder and writing results as new tables."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import new_output_path
from tallyframe.sources.files import scan_csv


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``, or ``<name>.csv`` where there is no such file.

    With a schema, the file must match it; CSV columns are matched by name, and a CSV
    without a schema gives text columns.
    """
    path = f"{folder.rstrip('/')}/{name}"
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(f"{path}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return scan_csv(spark, f"{path}.csv", schema)


def list_table_files(spark: SparkSession, folder: str, suffix: str) -> dict[str, str]:
    """Maps each table stem in ``folder`` to its path, for files or Spark output folders.

    Only the file listing is read (the ``path`` column of the binary-file source), never
    the content; the first path component below ``folder`` is extracted on the executors
    and deduplicated there, so the driver receives one row per table however many part
    files a table has.
    """
    base = folder.rstrip("/")
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base).select("path")
    relative = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split("://", 1)[-1]) + "/", "")
    stems = (
        listing.select(F.split(relative, "/", 2)[0].alias("top"))
        .where(F.col("top").endswith(suffix))
        .distinct()
        .collect()
    )
    return {r["top"][: -len(suffix)]: f"{base}/{r['top']}" for r in stems}


def scan_catalog(spark: SparkSession, folder: str, names=None, suffix: str = ".parquet", schemas=None) -> dict[str, DataFrame]:
    """Loads the tables of a folder as a catalog keyed by file stem.

    ``names`` restricts the catalog to some stems; ``schemas`` maps a stem to the schema
    it must be read with.
    """
    schemas = schemas or {}
    found = list_table_files(spark, folder, suffix)
    wanted = sorted(found) if names is None else list(names)
    missing = [n for n in wanted if n not in found]
    if missing:
        raise FileNotFoundError(f"tables {missing} not found in {folder}")
    catalog = {}
    for name in wanted:
        if suffix == ".csv":
            catalog[name] = scan_csv(spark, found[name], schemas.get(name))
        else:
            reader = spark.read.schema(schemas[name]) if name in schemas else spark.read
            catalog[name] = reader.format(suffix.lstrip(".")).load(found[name])
    return catalog


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Writes ``df`` as parquet to a path that must not exist yet and reads it back.

    Reading the written copy cuts the lineage, so later actions start from the table
    instead of recomputing the job.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_new_table(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Writes ``df`` to a fresh folder under the session's shared folder and reads it back."""
    return write_table(df, new_output_path(df.sparkSession, name), partition_by)
