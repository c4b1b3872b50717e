import datetime as dt
import os
import random
import tempfile

from tallyframe.plans import sales
from tallyframe.streaming import workbooks
from tests.test_sales import _sheet


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_workbook_stream_processes_each_workbook_once(spark):
    sheet = _sheet(spark)
    work = _fresh("wb")
    landing = os.path.join(work, "landing")
    for i, source in enumerate(["a.xlsx", "b.xlsx"]):
        sheet.where(sheet.source == source).coalesce(1).write.parquet(os.path.join(landing, f"wb{i}"))
        q = workbooks.start_ingest(spark, landing + "/*", os.path.join(work, "deals"), os.path.join(work, "ck"))
        q.awaitTermination()
    got = _sorted(workbooks.read_deals(spark, os.path.join(work, "deals")))
    assert got == _sorted(sales.clean_deals(sheet))
    assert len(got) == 12
