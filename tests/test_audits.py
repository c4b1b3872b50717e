"""Audits and monthly reports against rows written out by hand; all loans and deals are made up."""

import datetime as dt
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import loans, sales
from tests.test_loan_accounts import DAY, book
from tests.test_sales import _sheet

MAY, JUNE, JULY = (dt.date(2021, month, 1) for month in (5, 6, 7))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_revenue_by_month(spark):
    got = rows(sales.revenue_by_month(sales.clean_deals(_sheet(spark))))
    assert got == {(MAY, Decimal("35700.00"), 4), (JUNE, Decimal("38000.00"), 2), (JULY, Decimal("1400.00"), 2)}


def test_sum_summary(spark):
    sums = {MAY: [20000, 10000, 5000, 700], JUNE: [8000, 30000, 9000], JULY: [1000, 2000, 400], None: [1, 50]}
    got = {r.report_date: r for r in sales.sum_summary(sales.clean_deals(_sheet(spark))).collect()}
    assert set(got) == set(sums)
    for month, values in sums.items():
        r = got[month]
        assert (r.n_deals, r.n_sum, r.total, r.min_sum, r.max_sum) == (len(values), len(values), sum(values), min(values), max(values))
        assert (r["mean"], r["std"]) == pytest.approx((statistics.mean(values), statistics.stdev(values)))


def test_adjacent_duplicates(spark):
    deal = lambda source, row_no, sale: (source, row_no, 5.0, 10.0, sales.PAID, sale) + (None,) * 5
    sheet = [deal("w", 1, "A"), deal("w", 2, "A"), deal("w", 3, "B"), deal("v", 4, "B"), deal("w", 5, "B"), deal("w", 6, None), deal("w", 7, None)]
    got = rows(sales.adjacent_duplicates(spark.createDataFrame(sheet, sales.RAW_SCHEMA)))
    assert got == {("w", 2, 1, 5.0, 10.0, sales.PAID, "A"), ("w", 7, 6, 5.0, 10.0, sales.PAID, None)}


def test_label_variants(spark):
    deals = [(" ОПЛАЧЕНО", "новая", "Оригинал"), ("просрочено", None, "оригинал"), ("просрочено", "Новая ", "копия")]
    got = rows(sales.label_variants(spark.createDataFrame(deals, "status string, new_current string, document string")))
    assert got == {
        ("status", " ОПЛАЧЕНО", "ОПЛАЧЕНО", 1), ("status", "просрочено", "ПРОСРОЧЕНО", 2),
        ("new_current", "Новая ", "новая", 1), ("document", "Оригинал", "оригинал", 1),
    }


def test_rescaled_plan(spark):
    _, plan, _ = book(spark, [(1, 0, None)], [(1, 5, 12345.0), (3999990117, 5, 12345.0), (3999990117, 9, None)], [(1, 0, 1.0)])
    due = lambda days: DAY + dt.timedelta(days=days)
    assert rows(loans.rescale_plan(plan)) == {(1, due(5), Decimal("12345.00")), (3999990117, due(5), Decimal("123.45")), (3999990117, due(9), None)}


def test_orphan_payments_and_date_anomalies(spark):
    paid = [(1, 3, 7.0), (2, 12, 10.1), (2, 5, 0.05), (2, 5, 0.05), (None, 1, 1.0)]
    orders, plan, payments = book(spark, [(1, 0, None), (3, 2, 9)], [(1, 10, 1.0), (1, 11, 2.0), (3, 20, 3.0)], paid)
    at = lambda days: DAY + dt.timedelta(days=days)
    assert rows(loans.orphan_payments(orders, payments)) == {(2, 3, Decimal("10.20"), at(5), at(12)), (None, 1, Decimal("1.00"), at(1), at(1))}
    late = orders.withColumn("created_at", F.when(F.col("order_id") == 3, F.lit(at(4))).otherwise(F.col("created_at")).cast("timestamp_ntz"))
    assert rows(loans.date_anomalies(late, plan, payments, as_of=at(10))) == {
        ("loan_orders", "created_after_put", 1, 2), ("loan_payments", "paid_after_snapshot", 1, 5), ("loan_plan", "due_after_snapshot", 2, 3),
    }
