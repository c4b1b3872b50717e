"""Deal workbooks ingested as they land in a folder.

Each file in the landing folder holds whole workbooks (every row of its ``source``), so
month sections resolve inside a micro-batch. Each batch is cleaned with the batch rules
of :mod:`tallyframe.plans.sales` and appended to the deal table, tagged with its batch
id; the checkpoint records which files were read, and the sink skips a batch that is
already committed, so a workbook is written once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import sales
from tallyframe.streaming.files import read_landing
from tallyframe.streaming.sinks import append_batch, read_batches


def clean_batch(sheet: DataFrame) -> DataFrame:
    """Clean deals of a batch of whole workbooks, in the deal table's columns."""
    for c in sales.RAW_SCHEMA.fieldNames():
        if c not in sheet.columns:
            sheet = sheet.withColumn(c, F.lit(None).cast(sales.RAW_SCHEMA[c].dataType))
    return sales.clean_deals_from_sections(sales.sections(sheet.select(*sales.RAW_SCHEMA.fieldNames())))


def start_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    batch_bytes: int | None = None,
    available_now: bool = True,
):
    """Starts ingesting the workbook files of ``landing`` into the deal table ``table``, in micro-batches
    of ``batch_bytes`` (see :func:`tallyframe.streaming.files.read_landing`)."""
    sheets = read_landing(spark, sales.RAW_SCHEMA, landing, batch_bytes)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        append_batch(clean_batch(batch), table, batch_id)

    writer = sheets.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_deals(spark: SparkSession, table: str) -> DataFrame:
    """The ingested deal table, in the columns of the batch cleaning job."""
    return read_batches(spark, table).select(*sales.CLEAN_COLUMNS)


def ingest_folder(spark: SparkSession, landing: str, work: str, batch_bytes: int | None = None) -> DataFrame:
    """Ingests every workbook file in ``landing`` and returns the deal table; ``work``
    holds the checkpoint and the table."""
    query = start_ingest(spark, landing, f"{work}/deals", f"{work}/checkpoint", batch_bytes)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_deals(spark, f"{work}/deals")
