import datetime as dt
import os
from decimal import Decimal

import pytest

from tallyframe.plans import sales
from tallyframe.plans import sales_sql as q
from tests.oracle import assert_same_rows, duckdb_rows

ORACLE_PAIRS = [
    (sales.clean_deals_job, q.DEALS_SQL),
    (sales.sections_job, q.SECTIONS_SQL),
    (sales.empty_columns_job, q.EMPTY_COLUMNS_SQL),
    (sales.null_counts_job, q.NULL_COUNTS_SQL),
    (sales.overview_job, q.OVERVIEW_SQL),
    (sales.status_distinct_job, q.STATUS_DISTINCT_SQL),
    (sales.sum_summary_job, q.SUM_SUMMARY_SQL),
    (sales.month_revenue_job, q.MONTH_REVENUE_SQL),
    (sales.cumulative_revenue_job, q.CUMULATIVE_REVENUE_SQL),
    (sales.cumulative_revenue_all_periods_job, q.CUMULATIVE_REVENUE_ALL_PERIODS_SQL),
    (sales.revenue_by_month_job, q.REVENUE_BY_MONTH_SQL),
    (sales.manager_ranking_job, q.MANAGER_RANKING_SQL),
    (sales.deal_type_mix_job, q.DEAL_TYPE_MIX_SQL),
    (sales.document_counts_job, q.DOCUMENT_COUNTS_SQL),
    (sales.may_originals_received_june_job, q.MAY_ORIGINALS_RECEIVED_JUNE_SQL),
    (sales.new_deal_bonus_candidates_job, q.NEW_DEAL_BONUS_CANDIDATES_SQL),
    (sales.carryover_deals_job, q.CARRYOVER_DEALS_SQL),
    (sales.bonus_carryover_job, q.BONUS_CARRYOVER_SQL),
    (sales.bonus_carryover_full_rules_job, q.BONUS_CARRYOVER_FULL_RULES_SQL),
    (sales.adjacent_duplicates_job, q.ADJACENT_DUPLICATES_SQL),
    (sales.label_variants_job, q.LABEL_VARIANTS_SQL),
    (sales.bonus_ledger_job, q.BONUS_LEDGER_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))


def _sheet(spark):
    """A made-up two-workbook sheet: month headers, an internal deal with '-' cells, a
    null status, a row above the first header, an unreadable month label and an
    impossible receipt date."""
    rows = [
        ("a.xlsx", 0, 99.0, 1.0, "ОПЛАЧЕНО", "A", "текущая", "оригинал", "2021-04-01 00:00:00"),
        ("a.xlsx", 1, None, None, "Май 2021", None, None, None, None),
        ("a.xlsx", 2, 1.0, 20000.0, "ОПЛАЧЕНО", "A", "текущая", "оригинал", "2021-07-05 00:00:00"),
        ("a.xlsx", 3, 2.0, 10000.0, None, "A", "текущая", "оригинал", "2021-07-02 00:00:00"),
        ("a.xlsx", 4, 3.0, 5000.0, "ОПЛАЧЕНО", "B", "новая", "оригинал", "2021-06-10 00:00:00"),
        ("a.xlsx", 5, 4.0, 700.0, "ВНУТРЕННИЙ", "-", "-", "-", "-"),
        ("a.xlsx", 6, None, None, "Июнь 2021", None, None, None, None),
        ("a.xlsx", 7, 5.0, 8000.0, "ОПЛАЧЕНО", "B", "текущая", "оригинал", "2021-07-01 00:00:00"),
        ("a.xlsx", 8, 6.0, 30000.0, "ОПЛАЧЕНО", "B", "новая", "оригинал", "2021-07-10 00:00:00"),
        ("a.xlsx", 9, 7.0, 9000.0, "ПРОСРОЧЕНО", "A", "текущая", None, "2021-07-15 00:00:00"),
        ("b.xlsx", 0, None, None, "Июль 2021", None, None, None, None),
        ("b.xlsx", 1, 8.0, 1000.0, "ОПЛАЧЕНО", "A", "новая", "оригинал", "2021-07-20 00:00:00"),
        ("b.xlsx", 2, 9.0, 2000.0, "ПРОСРОЧЕНО", "B", "текущая", None, None),
        ("b.xlsx", 3, 10.0, 400.0, None, "B", "текущая", None, "2021-02-30 00:00:00"),
        ("b.xlsx", 4, None, None, "Июль", None, None, None, None),
        ("b.xlsx", 5, 11.0, 50.0, "ОПЛАЧЕНО", "B", "текущая", None, None),
    ]
    return spark.createDataFrame(
        [r + (None, None) for r in rows], sales.RAW_SCHEMA
    )


@pytest.mark.parametrize("block_size", [2, 1 << 16])
def test_clean_deals_small_sheet(spark, block_size, monkeypatch):
    import tallyframe.operators.windows as windows

    monkeypatch.setattr(windows, "DEFAULT_BLOCK", block_size)
    monkeypatch.setattr(
        sales, "fill_sections",
        lambda df, is_header, carry: windows.fill_sections(df, is_header, carry, block_size=block_size),
    )
    deals = sales.clean_deals(_sheet(spark))
    assert deals.columns == sales.CLEAN_COLUMNS
    got = {(r["source"], r["row_no"]): r for r in deals.collect()}
    assert len(got) == 12
    assert got[("a.xlsx", 0)]["report_date"] is None
    assert got[("a.xlsx", 2)]["report_date"] == dt.date(2021, 5, 1)
    assert got[("a.xlsx", 9)]["report_date"] == dt.date(2021, 6, 1)
    assert got[("b.xlsx", 3)]["report_date"] == dt.date(2021, 7, 1)
    assert got[("b.xlsx", 3)]["receiving_date"] is None
    assert got[("b.xlsx", 5)]["report_date"] is None
    internal = got[("a.xlsx", 5)]
    assert (internal["sale"], internal["new_current"], internal["document"], internal["receiving_date"]) == (None,) * 4
    assert got[("a.xlsx", 2)]["sum"] == Decimal("20000.00")
    assert got[("a.xlsx", 2)]["client_id"] == 1


def test_revenue_and_bonus_small_sheet(spark):
    deals = sales.clean_deals(_sheet(spark))
    assert sales.month_revenue(deals, 2021, 7).first()["revenue"] == Decimal("1400.00")
    running = [(r["row_no"], r["running_revenue"]) for r in sales.cumulative_revenue(deals, (2021, 7)).orderBy("source", "row_no").collect()]
    assert running == [(1, Decimal("1000.00")), (3, Decimal("1400.00"))]
    ranking = [(r["sale"], r["revenue"], r["rank"]) for r in sales.manager_ranking(deals, 2021, 7).orderBy("rank").collect()]
    assert ranking == [("B", Decimal("2400.00"), 1), ("A", Decimal("1000.00"), 2)]
    docs = {r["document"]: r["n"] for r in sales.document_counts(deals, 2021, 6).collect()}
    assert docs == {"оригинал": 2}
    assert sales.originals_received(deals, (2021, 5), (2021, 6)).first()["n"] == 1
    assert sales.new_deal_bonus_candidates(deals).count() == 0
    assert sorted(r["row_no"] for r in sales.carryover_deals(deals).collect()) == [2, 3]
    assert {r["sale"]: r["bonus"] for r in sales.bonus_carryover(deals).collect()} == {"A": pytest.approx(1300)}
    full = {r["sale"]: r["bonus"] for r in sales.bonus_carryover_full_rules(deals).collect()}
    assert full == {"A": pytest.approx(1300), "B": pytest.approx(8000 * 0.03 + 30000 * 0.07)}


def test_sections_small_sheet(spark):
    out = {(r["source"], r["row_no"]): (r["label"], r["report_date"], r["n_rows"]) for r in sales.section_summary(_sheet(spark)).collect()}
    assert out == {
        ("a.xlsx", 1): ("Май 2021", dt.date(2021, 5, 1), 4),
        ("a.xlsx", 6): ("Июнь 2021", dt.date(2021, 6, 1), 3),
        ("b.xlsx", 0): ("Июль 2021", dt.date(2021, 7, 1), 3),
        ("b.xlsx", 4): ("Июль", None, 1),
    }


@pytest.mark.parametrize("block_size", [1, 3, 1 << 16])
def test_running_total_blocks_agree(spark, block_size):
    from tallyframe.operators.windows import running_total

    rows = [("s1", i, None if i % 4 == 0 else Decimal(i)) for i in range(10)] + [("s0", i, Decimal(1)) for i in range(3)]
    df = spark.createDataFrame(rows, "source string, row_no bigint, v decimal(18,2)")
    out = running_total(df, "v", ["source", "row_no"], "row_no", name="rt", block_size=block_size)
    got = [(r["source"], r["row_no"], r["rt"]) for r in out.orderBy("source", "row_no").collect()]
    expected, acc = [], Decimal(0)
    for s, i, v in sorted(rows):
        acc += v or 0
        expected.append((s, i, None if v is None else acc))
    assert got == expected


def test_clean_deals_ignore_partitioning(spark, sf001):
    sheet = sales.load_sheet(spark, sf001)
    base = sorted(tuple(r) for r in sales.clean_deals(sheet).collect())
    shuffled = sales.clean_deals(sheet.repartition(11).sortWithinPartitions("client_id"))
    assert sorted(tuple(r) for r in shuffled.collect()) == base


def test_bonus_ledger_carries_what_is_not_paid(spark):
    """Made-up deals: a late original, one that came early, one never received and a copy."""
    def deal(sale, amount, kind, status, report, received, document="оригинал"):
        return ("a", 1, 1, Decimal(amount), status, sale, kind, document, received, report)

    may, june, august = dt.date(2021, 5, 1), dt.date(2021, 6, 1), dt.datetime(2021, 8, 9, 12)
    deals = spark.createDataFrame([
        deal("A", 1000, "новая", "ОПЛАЧЕНО", may, august), deal("A", 1000, "новая", "ОПЛАЧЕНО", may, august),
        deal("A", 20000, "текущая", None, june, dt.datetime(2021, 4, 30)), deal("A", 500, "новая", "В РАБОТЕ", may, august),
        deal("A", 9, "новая", "ОПЛАЧЕНО", may, None), deal("a", 10000, "текущая", "ОПЛАЧЕНО", may, dt.datetime(2021, 5, 2)),
        deal("B", 100, "текущая", "ПРОСРОЧЕНО", may, august), deal("B", 100, "новая", "ОПЛАЧЕНО", may, august, "копия"),
    ], sales.CLEAN_SCHEMA)
    got = [(r.sale, r.month.month, *map(int, r[2:])) for r in sales.bonus_ledger(deals).orderBy("sale", "month").collect()]
    assert got == [("A", 5, 0, 140, 0, 140), ("A", 6, 140, 1000, 1000, 140), ("A", 7, 140, 0, 0, 140), ("A", 8, 140, 0, 140, 0), ("a", 5, 0, 300, 300, 0)]
