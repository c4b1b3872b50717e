import datetime as dt
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import loans, sales, tracks
from tallyframe.sources.files import decode_workbook, scan_csv, scan_workbooks, with_row_number, write_csv
from tallyframe.sources.tables import list_table_files, scan_catalog


def _fresh():
    return tempfile.mkdtemp(prefix="run-src-")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _csv_writer(df):
    return (
        df.write.option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )


def test_csv_round_trip_keeps_quoted_commas(spark, sf0001):
    songs = tracks.load_songs(spark, sf0001)
    out = os.path.join(_fresh(), "songs.csv")
    _csv_writer(songs).csv(out)
    back = scan_csv(spark, out, schema=tracks.RAW_SCHEMA)
    assert _rows(back) == _rows(songs)


def test_csv_catalog_names_tables_by_stem(spark, sf0001):
    folder = _fresh()
    sheet = sales.load_sheet(spark, sf0001)
    _csv_writer(sheet).csv(os.path.join(folder, "deal_sheet.csv"))
    catalog = scan_catalog(spark, folder, suffix=".csv", schemas={"deal_sheet": sales.RAW_SCHEMA})
    assert list(catalog) == ["deal_sheet"]
    assert _rows(catalog["deal_sheet"]) == _rows(sheet)


def test_parquet_catalog_lists_stems(spark, sf0001):
    found = list_table_files(spark, sf0001, ".parquet")
    assert {"loan_orders", "loan_plan", "loan_payments", "deal_sheet", "songs"} <= set(found)
    catalog = scan_catalog(spark, sf0001, names=["songs"])
    assert catalog["songs"].count() == spark.read.parquet(os.path.join(sf0001, "songs.parquet")).count()


def _column_letters(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _write_xlsx(path, rows):
    """A minimal workbook: shared strings for text, numbers as values, empty cells left out."""
    strings, index = [], {}
    sheet_rows = []
    for r, row in enumerate(rows):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = f"{_column_letters(c)}{r + 1}"
            if isinstance(v, str):
                if v not in index:
                    index[v] = len(strings)
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        sheet_rows.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_workbooks_round_trip_deal_sheet(spark, sf0001):
    sheet = sales.load_sheet(spark, sf0001)
    columns = [c for c in sales.RAW_SCHEMA.fieldNames() if c not in ("source", "row_no")]
    folder = _fresh()
    by_source = {}
    for r in sheet.orderBy("source", "row_no").collect():
        by_source.setdefault(r["source"], []).append([r[c] for c in columns])
    for source, rows in by_source.items():
        _write_xlsx(os.path.join(folder, source), [columns] + rows)
    read = scan_workbooks(spark, folder, columns)
    typed = read.select(
        "source", "row_no", *[F.col(c).try_cast(sales.RAW_SCHEMA[c].dataType).alias(c) for c in columns]
    )
    assert _rows(typed) == _rows(sheet.select("source", "row_no", *columns))
    assert _rows(sales.clean_deals(typed)) == _rows(sales.clean_deals(sheet))


def test_decode_workbook_keeps_gaps():
    path = os.path.join(_fresh(), "g.xlsx")
    _write_xlsx(path, [["a", "b", "c"], [None, 2.5, None], ["x", None, "z"]])
    rows = decode_workbook(open(path, "rb").read())
    assert rows == [["a", "b", "c"], [None, "2.5", None], ["x", None, "z"]]


def test_row_number_is_dense_in_read_order(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") * 3)
    out = with_row_number(df, "pos").collect()
    assert sorted(r["pos"] for r in out) == list(range(1000))
    assert all(r["pos"] == r["id"] for r in out)
    ordered = with_row_number(df.repartition(5), "pos", order_by=F.desc("v")).collect()
    assert all(r["pos"] == 999 - r["id"] for r in ordered)


def test_row_number_after_a_sort_is_dense_on_many_partitions(spark):
    import random

    values = list(range(100_000))
    random.Random(7).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(13)
    out = with_row_number(df, "pos", order_by=F.col("v")).collect()
    assert all(r["pos"] == r["v"] for r in out)
    assert len(out) == 100_000


def test_decode_workbook_reads_inline_strings_and_booleans():
    path = os.path.join(_fresh(), "inline.xlsx")
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = (
        f'<worksheet {ns}><sheetData>'
        '<row r="1"><c r="A1" t="inlineStr"><is><t>name</t></is></c><c r="C1" t="inlineStr"><is><t>flag</t></is></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>x</t></is></c><c r="C3" t="b"><v>1</v></c></row>'
        '</sheetData></worksheet>'
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="/xl/worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    rows = decode_workbook(open(path, "rb").read())
    assert rows == [["name", None, "flag"], [None, None, None], ["x", None, "TRUE"]]


def test_jobs_read_csv_where_there_is_no_parquet(spark, sf0001):
    folder = _fresh()
    for name, table in {**loans.load_loans(spark, sf0001), "songs": tracks.load_songs(spark, sf0001)}.items():
        _csv_writer(table).csv(os.path.join(folder, f"{name}.csv"))
    for job in (loans.overdue_counts_by_status_job, tracks.top_artists_job):
        rows = _rows(job(spark, sf0001))
        assert rows and _rows(job(spark, folder)) == rows


# Made-up cells that CSV readers are known to trip over.
ODD_CELLS = [
    "a,b", 'say "hi"', '"', '""', "\\", 'a\\"', "\\,", "two\nlines", "two\r\nlines", "\r", "\n", " both ends\t", "n/a", "None", "NULL",
    "#1", "\x00", '\x00"', "\ufeff", "\u2028", "é😀", "", None,
]


def test_csv_keeps_every_cell(spark):
    rows = [(cell, i, dt.datetime(2022, 1, 1, 0, 0, 0, i + 1), i / 7, cell) for i, cell in enumerate(ODD_CELLS)] + [(None,) * 5] * 2
    table = spark.createDataFrame(rows, "a string, i long, at timestamp_ntz, x double, b string").repartition(3)
    for df in (table, table.select("a")):
        path = os.path.join(_fresh(), "with space.csv")
        write_csv(df, path, rows_per_file=4)
        back = scan_csv(spark, path, df.schema)
        assert back.schema == df.schema and back.count() == len(rows)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.replace("", None).collect()))


def test_csv_columns_go_by_name(spark):
    path = os.path.join(_fresh(), "t.csv")
    table = spark.createDataFrame([(1, "x", 0.5), (2, "y", None)], "i long, s string, v double")
    write_csv(table, path)
    write_csv(table.select("v", F.lit("more").alias("extra"), "s", "i"), path, mode="append")
    assert sorted(map(str, scan_csv(spark, path, table.schema).collect())) == sorted(map(str, table.collect() * 2))
    assert scan_csv(spark, path, table.schema).select("s").distinct().count() == 2
    write_csv(table.select("i", "v"), path, mode="append")
    with pytest.raises(ValueError, match="no column s"):
        scan_csv(spark, path, table.schema)


def test_csv_without_rows(spark):
    path = os.path.join(_fresh(), "t.csv")
    table = spark.createDataFrame([], "i long, s string")
    write_csv(table, path)
    back = scan_csv(spark, path, table.schema)
    assert back.schema == table.schema and back.count() == 0
