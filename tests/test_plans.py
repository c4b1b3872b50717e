"""Checks on physical plans: filters reach the scans, columns are pruned, and Python runs
only where a job needs it."""

import pytest

from tallyframe.plans import loans, sales, tracks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

NATIVE_JOBS = [
    loans.overdue_counts_by_status_job,
    loans.overdue_amount_trend_job,
    loans.peak_drilldown_job,
    loans.shortfall_histogram_job,
    loans.longest_overdue_run_job,
    sales.cumulative_revenue_job,
    sales.bonus_carryover_full_rules_job,
    sales.sections_job,
    tracks.column_profile_job,
    tracks.feature_density_job,
    tracks.title_words_job,
    tracks.top_track_per_year_job,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_loan_key_reaches_every_scan(spark, sf0001):
    plan = _plan(loans.loan_history_job(spark, sf0001))
    assert plan.count("PushedFilters: [IsNotNull(order_id), EqualTo(order_id,3999990342)]") == 3


def test_overdue_job_reads_only_needed_columns(spark, sf0001):
    plan = _plan(loans.overdue_counts_by_status_job(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,closed_at:timestamp_ntz>" in plan
    assert "created_at" not in plan and "issued_sum" not in plan


def test_top_k_is_planned_without_a_full_sort(spark, sf0001):
    plan = _plan(tracks.largest_collaborations_job(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_payment_dedup_shuffle_hashes_the_whole_row(spark, sf0001):
    plan = _plan(loans.overdue_counts_by_status_job(spark, sf0001))
    assert "hashpartitioning(order_id#" in plan
    dedup = [line for line in plan.splitlines() if "hashpartitioning(order_id" in line and "paid_at" in line]
    assert dedup, plan


def test_section_fill_windows_raw_rows_per_block(spark, sf0001):
    plan = _plan(sales.clean_deals(sales.load_sheet(spark, sf0001)))
    raw_row_windows = [line for line in plan.splitlines() if "Window [last(_h" in line]
    assert raw_row_windows, plan
    assert all("_blk" in line for line in raw_row_windows), raw_row_windows
