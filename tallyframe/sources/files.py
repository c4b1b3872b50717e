"""CSV and spreadsheet-workbook sources, and positions of rows in file order.

Spreadsheet workbooks (``.xlsx``) have no built-in Spark source. They are read with the
binary-file source and decoded on the executors by ``mapInPandas``, one workbook per
task, with the standard library's ``zipfile`` and XML parser; the driver only sees the
file listing.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import shared_dir


# Quotes inside a cell are doubled, and white space and backslashes are text like any other.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(spark: SparkSession, path: str, schema=None, encoding: str = "UTF-8", infer: bool = False, line_breaks: bool = True) -> DataFrame:
    """A CSV file or folder with header rows; quoted cells may hold commas, quotes and line breaks.

    With a schema, columns are found by the names in the header of each file, so their order
    may differ from file to file and further columns are left out; a file that lacks one
    raises ``ValueError``. Empty cells are null. Without a schema every column is text unless
    ``infer`` asks Spark to sample types, and all files must have the columns of the first.

    Each file is read by one task, since a line break may stand in a cell. Where none does,
    ``line_breaks=False`` lets Spark split large files.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=line_breaks, encoding=encoding)
    if schema is None:
        return reader.option("inferSchema", str(infer).lower()).csv(path)

    def header(file: str) -> tuple:
        return tuple(spark.read.options(**CSV_FORMAT, multiLine=line_breaks, encoding=encoding).csv(file).columns)

    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    layouts = {}
    # Spark reads no more than the first row of a file for its header.
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, names in zip(files, pool.map(header, files)):
            missing = [name for name in schema.names if name not in names]
            if names and missing:
                raise ValueError(f"{file} has no column {', '.join(missing)}")
            if names:
                layouts.setdefault(names, []).append(file)
    parts = []
    for names, same in layouts.items():
        fields = [schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in names]
        parts.append(reader.schema(T.StructType(fields)).csv(same).select(*schema.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000, mode: str = "errorifexists") -> None:
    """Writes a table as CSV files that :func:`scan_csv` reads back cell for cell.

    Only empty text changes: it comes back as null. Times keep their microseconds. Files are
    bounded in rows, as each is read by one task.
    """
    times = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    df.write.options(**CSV_FORMAT, **times, quoteAll=True, maxRecordsPerFile=rows_per_file).mode(mode).csv(path)


def with_row_number(df: DataFrame, name: str = "row_no", order_by=None) -> DataFrame:
    """Adds a dense 0-based position: in ``order_by`` order, or in the order rows are read.

    Each row gets the id of its partition and its index inside it; a small table of
    per-partition counts (one row per partition) gives every partition its starting
    offset. The only shuffle is the sort, when ``order_by`` is given. The sorted rows are
    checkpointed to the shared folder once and numbered there: a range sort picks its
    boundaries from a sample, so counts and rows of two separate sorts would not agree.
    """
    if order_by is not None:
        order = list(order_by) if isinstance(order_by, (list, tuple)) else [order_by]
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shared_dir(df.sparkSession)
        df = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    tagged = df.withColumn("_id", F.monotonically_increasing_id()).withColumns(
        {"_part": F.shiftright(F.col("_id"), 33), "_idx": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_off")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_idx")).cast("bigint"))
        .drop("_id", "_part", "_idx", "_off")
    )


# ---------------------------------------------------------------- workbooks

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_NS}sheets/{_NS}sheet")
    rel_id = first.get(f"{_REL_NS}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def decode_workbook(content: bytes) -> list[list[str | None]]:
    """Cell text of the first sheet, one list per row in sheet order; empty cells are None."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [_text_of(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{_NS}si")]
    sheet = ET.fromstring(book.read(_first_sheet_path(book)))
    rows: dict[int, dict[int, str | None]] = {}
    for row in sheet.iter(f"{_NS}row"):
        r = int(row.get("r")) - 1
        cells = rows.setdefault(r, {})
        for position, cell in enumerate(row.iter(f"{_NS}c")):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else position
            kind = cell.get("t")
            value = cell.find(f"{_NS}v")
            if kind == "s" and value is not None:
                cells[col] = shared[int(value.text)]
            elif kind == "inlineStr":
                cells[col] = _text_of(cell)
            elif kind == "b" and value is not None:
                cells[col] = "TRUE" if value.text == "1" else "FALSE"
            elif value is not None:
                cells[col] = value.text
    if not rows:
        return []
    width = 1 + max((max(c) for c in rows.values() if c), default=-1)
    return [[rows.get(r, {}).get(c) for c in range(width)] for r in range(max(rows) + 1)]


def scan_workbooks(spark: SparkSession, path: str, columns: list[str], glob: str = "*.xlsx") -> DataFrame:
    """Reads the first sheet of every workbook under ``path``; its first row is the header.

    Returns ``source`` (file name), ``row_no`` (0-based data row) and the requested
    ``columns`` as text, matched by header name (missing headers give null). Cast the
    text with ``try_cast`` afterwards.
    """
    schema = T.StructType(
        [T.StructField("source", T.StringType()), T.StructField("row_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    wanted = list(columns)

    def decode(batches):
        for batch in batches:
            out = []
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = decode_workbook(content)
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                index = {h: i for i, h in enumerate(header) if h is not None}
                name = file_path.rsplit("/", 1)[-1]
                for n, row in enumerate(rows[1:]):
                    out.append([name, n] + [row[index[c]] if c in index and index[c] < len(row) else None for c in wanted])
            yield pd.DataFrame(out, columns=schema.fieldNames())

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInPandas(decode, schema)
