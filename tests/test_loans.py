import datetime as dt
import os
from decimal import Decimal

import pytest

from tallyframe.plans import loans
from tallyframe.plans import loans_sql as q
from tests.oracle import assert_same_rows, duckdb_rows

ORACLE_PAIRS = [
    (loans.overdue_instalments_job, q.OVERDUE_INSTALMENTS_SQL),
    (loans.overdue_instalments_as_of_job, q.OVERDUE_INSTALMENTS_AS_OF_SQL),
    (loans.paid_to_date_job, q.PAID_TO_DATE_SQL),
    (loans.overdue_counts_by_status_job, q.OVERDUE_COUNTS_BY_STATUS_SQL),
    (loans.overdue_counts_by_status_as_of_job, q.OVERDUE_COUNTS_BY_STATUS_AS_OF_SQL),
    (loans.shortfall_histogram_job, q.SHORTFALL_HISTOGRAM_SQL),
    (loans.shortfall_statistics_job, q.SHORTFALL_STATISTICS_SQL),
    (loans.first_overdue_distribution_job, q.FIRST_OVERDUE_DISTRIBUTION_SQL),
    (loans.first_overdue_per_loan_job, q.FIRST_OVERDUE_PER_LOAN_SQL),
    (loans.consecutive_overdue_job, q.CONSECUTIVE_OVERDUE_SQL),
    (loans.consecutive_overdue_distribution_job, q.CONSECUTIVE_OVERDUE_DISTRIBUTION_SQL),
    (loans.longest_overdue_run_job, q.LONGEST_OVERDUE_RUN_SQL),
    (loans.overdue_count_trend_job, q.OVERDUE_COUNT_TREND_SQL),
    (loans.overdue_amount_trend_job, q.OVERDUE_AMOUNT_TREND_SQL),
    (loans.overdue_amount_trend_rescaled_job, q.OVERDUE_AMOUNT_TREND_RESCALED_SQL),
    (loans.overdue_count_trend_as_of_job, q.OVERDUE_COUNT_TREND_AS_OF_SQL),
    (loans.overdue_amount_trend_as_of_job, q.OVERDUE_AMOUNT_TREND_AS_OF_SQL),
    (loans.peak_drilldown_job, q.PEAK_DRILLDOWN_SQL),
    (loans.plan_rescaled_job, q.PLAN_RESCALED_SQL),
    (loans.plan_duplicate_due_dates_job, q.PLAN_DUPLICATE_DUE_DATES_SQL),
    (loans.money_in_cents_job, q.MONEY_IN_CENTS_SQL),
    (loans.order_key_check_job, q.ORDER_KEY_CHECK_SQL),
    (loans.duplicate_rows_job, q.DUPLICATE_ROWS_SQL),
    (loans.loan_history_job, q.LOAN_HISTORY_SQL),
    (loans.orphan_payments_job, q.ORPHAN_PAYMENTS_SQL),
    (loans.date_anomalies_job, q.DATE_ANOMALIES_SQL),
    (loans.payment_arrival_order_job, q.PAYMENT_ARRIVAL_ORDER_SQL),
    (loans.misscaled_plan_candidates_job, q.MISSCALED_PLAN_CANDIDATES_SQL),
    (loans.instalment_settlement_job, q.INSTALMENT_SETTLEMENT_SQL),
    (loans.vintage_curves_job, q.VINTAGE_CURVES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))


def test_catalog_load_writes_typed_copies(spark, sf0001):
    out = loans.catalog_load_job(spark, sf0001)
    rows = {r["table"]: (r["n_rows"], r["n_columns"]) for r in out.collect()}
    raw = loans.load_loans(spark, sf0001)
    assert rows == {name: (raw[name].count(), len(raw[name].columns)) for name in loans.LOAN_TABLES}
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "bigint", "int"]


def test_catalog_overview_has_every_column(spark, sf0001):
    out = loans.catalog_overview_job(spark, sf0001).collect()
    assert len(out) == 11
    assert {r["data_type"] for r in out} == {"bigint", "timestamp_ntz", "double"}


def _d(s):
    return dt.datetime.fromisoformat(s)


def _worked_example(spark):
    """A small made-up loan book covering payments later on the due day, nothing paid by
    the first date, a loan never paid, early closing, separate overdue runs, a future
    instalment, one cent short, a repeated payment row and an orphan payment."""
    orders = spark.createDataFrame(
        [
            (1, _d("2022-06-01"), _d("2022-06-01"), _d("2022-08-01"), 1000.0),
            (2, _d("2022-06-01"), _d("2022-06-01"), None, 1000.0),
            (3, _d("2022-06-01"), _d("2022-06-01"), None, 1000.0),
            (4, _d("2022-06-01"), _d("2022-06-01"), _d("2022-07-20"), 1000.0),
            (5, _d("2022-06-01"), _d("2022-06-01"), None, 1000.0),
            (6, _d("2022-06-01"), _d("2022-06-01"), None, 1000.0),
            (7, _d("2022-06-01"), _d("2022-06-01"), None, 1000.0),
        ],
        loans.RAW_SCHEMAS["loan_orders"],
    )
    plan_rows = {
        1: [("2022-07-01", 100), ("2022-08-01", 200)],
        2: [("2022-07-01", 100), ("2022-08-01", 200), ("2022-09-01", 300)],
        3: [("2022-07-01", 100)],
        4: [("2022-07-01", 100), ("2022-08-01", 200)],
        5: [("2022-07-01", 100), ("2022-08-01", 200), ("2022-09-01", 300), ("2022-10-01", 400), ("2022-11-01", 500)],
        6: [("2022-12-01", 100), ("2023-01-01", 200)],
        7: [("2022-07-01", 100)],
    }
    plan = spark.createDataFrame(
        [(k, _d(d), float(v)) for k, items in plan_rows.items() for d, v in items],
        loans.RAW_SCHEMAS["loan_plan"],
    )
    payments = spark.createDataFrame(
        [
            (1, _d("2022-07-01 18:30:00"), 100.0),
            (1, _d("2022-08-01 09:00:00"), 100.0),
            (2, _d("2022-07-15 00:00:00"), 150.0),
            (4, _d("2022-06-30 00:00:00"), 60.0),
            (4, _d("2022-07-20 00:00:00"), 100.0),
            (5, _d("2022-06-30 00:00:00"), 50.0),
            (5, _d("2022-06-30 00:00:00"), 50.0),
            (5, _d("2022-07-30 00:00:00"), 100.0),
            (5, _d("2022-08-30 00:00:00"), 150.0),
            (5, _d("2022-10-30 00:00:00"), 120.0),
            (5, _d("2022-10-30 00:00:00"), None),
            (6, _d("2022-11-30 00:00:00"), 100.0),
            (7, _d("2022-07-01 00:00:00"), 99.99),
            (99, _d("2022-07-01 00:00:00"), 10.0),
        ],
        loans.RAW_SCHEMAS["loan_payments"],
    )
    return orders, plan, payments


def test_worked_example_default(spark):
    orders, plan, payments = _worked_example(spark)
    out = loans.overdue_instalments(orders, plan, payments)
    got = sorted((r["order_id"], r["n_payment"], r["sum_diff"]) for r in out.collect())
    assert got == [
        (2, 1, Decimal("50.00")),
        (2, 2, Decimal("150.00")),
        (4, 1, Decimal("40.00")),
        (5, 1, Decimal("50.00")),
        (5, 2, Decimal("50.00")),
        (5, 4, Decimal("100.00")),
        (5, 5, Decimal("80.00")),
        (6, 2, Decimal("100.00")),
    ]
    counts = {r["is_closed"]: (r["n_loans"], r["n_overdue"]) for r in loans.counts_by_status(out).collect()}
    assert counts == {False: (3, 7), True: (1, 1)}


def test_worked_example_as_of_and_unpaid(spark):
    orders, plan, payments = _worked_example(spark)
    out = loans.overdue_instalments(orders, plan, payments, include_unpaid=True, as_of=loans.SNAPSHOT)
    got = sorted((r["order_id"], r["n_payment"], r["sum_diff"]) for r in out.collect())
    assert got == [
        (2, 1, Decimal("100.00")),
        (2, 2, Decimal("50.00")),
        (2, 3, Decimal("150.00")),
        (3, 1, Decimal("100.00")),
        (4, 1, Decimal("40.00")),
        (5, 1, Decimal("50.00")),
        (5, 2, Decimal("50.00")),
        (5, 4, Decimal("100.00")),
        (5, 5, Decimal("80.00")),
    ]


def test_worked_example_reports(spark):
    orders, plan, payments = _worked_example(spark)
    out = loans.overdue_instalments(orders, plan, payments)
    stats = {r["is_closed"]: r for r in loans.shortfall_statistics(out).collect()}
    assert stats[False]["mean"] == pytest.approx(82.857143, abs=1e-6)
    assert stats[False]["median"] == pytest.approx(80)
    assert [stats[False][k] for k in ("q05", "q25", "q75", "q95")] == pytest.approx([50, 50, 100, 135])
    first = {r["first_n_payment"]: r["n"] for r in loans.first_overdue_distribution(out).collect()}
    assert first == {1: 7, 2: 1}
    per_loan = {r["first_n_payment"]: r["n_loans"] for r in loans.first_overdue_distribution(out, per_loan=True).collect()}
    assert per_loan == {1: 3, 2: 1}
    consecutive = {r["order_id"]: r["n_consecutive"] for r in loans.consecutive_overdue(out).collect()}
    assert consecutive == {2: 2, 5: 3}
    longest = {r["order_id"]: r["longest_run"] for r in loans.longest_overdue_run(out).collect()}
    assert longest == {2: 2, 5: 2}
    trend = loans.overdue_count_trend(out).orderBy("plan_at").collect()
    assert [r["n_overdue"] for r in trend] == [2, 2, 1, 1, 1]
    assert [r["rolling_mean"] for r in trend][:4] == [None] * 4
    assert trend[4]["rolling_mean"] == pytest.approx(1.4)
    amounts = loans.overdue_amount_trend(out).orderBy("plan_at").collect()
    assert [float(r["total_shortfall"]) for r in amounts] == [90, 100, 150, 100, 80]
    assert amounts[4]["rolling_mean"] == pytest.approx(104)
    peak = loans.peak_drilldown(out, orders, plan).orderBy("plan_at").collect()
    assert {r["peak_at"] for r in peak} == {_d("2022-09-01")}
    assert [(r["order_id"], float(r["plan_sum_total"])) for r in peak] == [(2, 100), (2, 200), (2, 300)]


def test_result_is_independent_of_partitioning(spark):
    orders, plan, payments = _worked_example(spark)
    base = sorted(loans.overdue_instalments(orders, plan, payments).collect())
    shuffled = loans.overdue_instalments(orders.repartition(3), plan.repartition(5), payments.repartition(7))
    assert sorted(shuffled.collect()) == base


def test_misscaled_candidates_are_the_six_known_loans(spark, sf001):
    found = {r["order_id"] for r in loans.misscaled_plan_candidates_job(spark, sf001).collect()}
    assert found == set(loans.MISSCALED_LOANS)
