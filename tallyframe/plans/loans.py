"""Loan delinquency analysis.

A loan book has three tables: ``loan_orders`` (one row per loan), ``loan_plan`` (the
repayment schedule; each row holds the *cumulative* amount due by its date) and
``loan_payments`` (one row per payment). An instalment is overdue when the money paid
by its due day falls short of the cumulative plan by more than a cent.

The core job, :func:`overdue_instalments`, compares plan and payments with a cumulative
as-of join (:func:`tallyframe.operators.joins.cumulative_asof_join`); every report below
is an aggregate over its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.scalars import MONEY, MONEY_TOTAL, money, to_minor_units
from tallyframe.operators import quality
from tallyframe.operators.joins import cumulative_asof_join, first_day_reached
from tallyframe.operators.stats import exact_quantiles, fill_integer_range, fixed_bins
from tallyframe.operators.windows import max_before, rolling_mean
from tallyframe.sources.files import with_row_number
from tallyframe.sources.tables import read_table, scan_catalog, write_table, write_new_table
from tallyframe.session import new_output_path, shared_dir

SNAPSHOT = dt.datetime(2022, 12, 8)

# Loans whose schedule was exported with totals 100 times too large.
MISSCALED_LOANS = (3999990117, 3999990342, 3999990568, 3999990731, 3999990905, 3999991226)

LOAN_TABLES = ("loan_orders", "loan_plan", "loan_payments")

RAW_SCHEMAS = {
    "loan_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("put_at", T.TimestampNTZType()),
            T.StructField("closed_at", T.TimestampNTZType()),
            T.StructField("issued_sum", T.DoubleType()),
        ]
    ),
    "loan_plan": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("plan_at", T.TimestampNTZType()),
            T.StructField("plan_sum_total", T.DoubleType()),
        ]
    ),
    "loan_payments": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("paid_at", T.TimestampNTZType()),
            T.StructField("paid_sum", T.DoubleType()),
        ]
    ),
}

MONEY_COLUMNS = {"loan_orders": ["issued_sum"], "loan_plan": ["plan_sum_total"], "loan_payments": ["paid_sum"]}


# ---------------------------------------------------------------- loading and typing


def load_loans(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw loan tables of a folder, read with their declared schemas."""
    return {name: read_table(spark, folder, name, RAW_SCHEMAS[name]) for name in LOAN_TABLES}


def typed(name: str, df: DataFrame) -> DataFrame:
    """A loan table with its money columns as decimal(18,2), rounded half away from zero."""
    return df.withColumns({c: money(c) for c in MONEY_COLUMNS[name]})


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Raises when ``key`` is null or repeated in ``df``."""
    check = quality.key_is_unique(df, key).first()
    if not check["is_unique"]:
        raise ValueError(
            f"{key} is not a unique non-null key of {table}: "
            f"{check['n_rows']} rows, {check['n_distinct']} distinct keys"
        )


def catalog_load(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Loads the loan folder as a catalog keyed by file stem, types it, checks the order
    key and writes typed copies under ``out_path``; one row per table with its row and
    column counts."""
    from concurrent.futures import ThreadPoolExecutor

    catalog = scan_catalog(spark, folder, names=LOAN_TABLES, schemas=RAW_SCHEMAS)
    require_unique_key(catalog["loan_orders"], "order_id", "loan_orders")

    def write_one(name: str):
        written = write_table(typed(name, catalog[name]), f"{out_path}/{name}")
        return name, written.count(), len(written.columns)

    # The three writes are independent jobs; submitting them together lets small tables
    # share the cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=len(LOAN_TABLES)) as pool:
        rows = list(pool.map(write_one, LOAN_TABLES))
    schema = "table string, n_rows bigint, n_columns int"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- audits


def catalog_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type as read, row count and non-null count."""
    parts = [
        quality.table_overview(df).select(F.lit(name).alias("table"), "*")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count and rows repeating another row (all copies but one)."""
    parts = [
        quality.duplicate_count(df).select(F.lit(name).alias("table"), "n_rows", F.col("n_duplicates").alias("n_repeats"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plan_duplicate_due_dates(plan: DataFrame) -> DataFrame:
    """Schedule entries where one loan repeats a due time, with the spread of their totals."""
    return (
        plan.groupBy("order_id", "plan_at")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("plan_sum_total").alias("n_totals"),
            F.min("plan_sum_total").alias("min_total"),
            F.max("plan_sum_total").alias("max_total"),
        )
        .where(F.col("n_rows") >= 2)
    )


def rescale_plan(plan: DataFrame, loans=MISSCALED_LOANS, divisor: int = 100) -> DataFrame:
    """Divides the cumulative totals of the listed loans by ``divisor``, then rounds
    every total to cents."""
    fixed = F.when(
        F.col("order_id").isin(list(loans)), F.col("plan_sum_total") / F.lit(divisor)
    ).otherwise(F.col("plan_sum_total"))
    return plan.select("order_id", "plan_at", money(fixed).alias("plan_sum_total"))


def money_in_cents(payments: DataFrame) -> DataFrame:
    """Payments with the amount as whole cents."""
    return payments.select("order_id", "paid_at", to_minor_units("paid_sum").alias("paid_cents"))


def loan_history(orders: DataFrame, plan: DataFrame, payments: DataFrame, order_id: int) -> DataFrame:
    """Every recorded row of one loan, tagged with its table; the key filter reaches each scan."""
    key = F.col("order_id") == F.lit(order_id)
    parts = [
        orders.where(key).select(F.lit("order").alias("kind"), "*"),
        plan.where(key).select(F.lit("plan").alias("kind"), "*"),
        payments.where(key).select(F.lit("payment").alias("kind"), "*"),
    ]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return out.select(
        "kind", "order_id", "created_at", "put_at", "closed_at", "issued_sum",
        "plan_at", "plan_sum_total", "paid_at", "paid_sum",
    )


def orphan_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Loans that have payments but no order row: payment count, exact total and the
    first and last payment time.

    Payments are aggregated per loan first (map-side, so a loan with a huge share of
    payments collapses early); only one row per loan meets the anti-join.
    """
    per_loan = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.sum(money("paid_sum")), F.lit(0).cast(MONEY)).cast("decimal(28,2)").alias("total_paid"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
    )
    return per_loan.join(orders.select("order_id"), "order_id", "left_anti")


def misscaled_plan_candidates(orders: DataFrame, plan: DataFrame, factor: float = 10.0) -> DataFrame:
    """Loans whose largest cumulative plan total exceeds ``factor`` times the amount lent,
    the signature of a schedule exported in the wrong unit."""
    largest = plan.groupBy("order_id").agg(F.max(money("plan_sum_total")).alias("max_plan_total"))
    lent = orders.select("order_id", money("issued_sum").alias("issued_sum"))
    return (
        largest.join(lent, "order_id")
        .where(F.col("issued_sum") > 0)
        .withColumn("ratio", (F.col("max_plan_total") / F.col("issued_sum")).cast("double"))
        .where(F.col("ratio") > F.lit(factor))
        .select("order_id", "issued_sum", "max_plan_total", "ratio")
    )


def date_anomalies(orders: DataFrame, plan: DataFrame, payments: DataFrame, as_of: dt.datetime = SNAPSHOT) -> DataFrame:
    """Counts of rows whose times contradict the loan story: applications after the
    disbursement, payments and due dates after the snapshot. One row per check, with the
    table's row count, in one aggregate pass per table."""
    parts = [
        orders.agg(F.count_if(F.col("created_at") > F.col("put_at")).alias("n"), F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("loan_orders").alias("table"), F.lit("created_after_put").alias("check"), "n", "n_rows"),
        payments.agg(F.count_if(F.col("paid_at") > F.lit(as_of)).alias("n"), F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("loan_payments").alias("table"), F.lit("paid_after_snapshot").alias("check"), "n", "n_rows"),
        plan.agg(F.count_if(F.col("plan_at") > F.lit(as_of)).alias("n"), F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("loan_plan").alias("table"), F.lit("due_after_snapshot").alias("check"), "n", "n_rows"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table", "check", F.col("n").cast("bigint").alias("n"), "n_rows")


def payment_arrival_order(payments: DataFrame, read_order=None) -> DataFrame:
    """How far payments arrive out of time order in the file: rows whose ``paid_at`` is
    earlier than that of a row read before them, and the largest such delay in hours.

    ``read_order`` names the columns that tell the order of the rows, such as file and row;
    without it the rows must come from one file, in whose order they are scanned. The
    running maximum is blocked (:func:`tallyframe.operators.windows.max_before`), so no
    single task sees the whole table.
    """
    ordered = with_row_number(payments.select("paid_at", *(read_order or [])), "_pos", order_by=read_order)
    marked = max_before(ordered, "paid_at", "_pos", name="_seen")
    late = F.col("paid_at") < F.col("_seen")
    delay = F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("_seen")) / F.lit(3.6e9)
    return marked.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).cast("bigint").alias("n_late"),
        F.max(F.when(late, delay)).cast("double").alias("max_delay_hours"),
    )


# ---------------------------------------------------------------- the core job


def instalments(plan: DataFrame) -> DataFrame:
    """Distinct (order_id, plan_at) of the schedule; a repeated due time takes the
    largest total, rounded to cents."""
    return plan.groupBy("order_id", "plan_at").agg(F.max(money("plan_sum_total")).alias("plan_sum_total"))


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments with an amount, identical rows counted once, amounts in cents."""
    return (
        payments.where(F.col("paid_sum").isNotNull())
        .select("order_id", "paid_at", "paid_sum")
        .distinct()
        .select("order_id", "paid_at", money("paid_sum").alias("paid_sum"))
    )


def paid_to_date(plan: DataFrame, payments: DataFrame, count_col: str | None = None) -> DataFrame:
    """Every instalment with the money its loan had paid by the due day (0 if nothing)
    and the number of those payments.

    Schedule rows enter the as-of join as they are; repeated due times get the same
    paid sum there and are merged afterwards by an aggregate on (order_id, plan_at),
    which runs on the join's partitioning by order_id without another shuffle.
    ``count_col`` says that ``payments`` are already deduplicated partial sums (as in
    the streaming job) carrying their number of payments in that column.
    """
    events = distinct_payments(payments) if count_col is None else payments
    joined = cumulative_asof_join(
        plan.select("order_id", "plan_at", money("plan_sum_total").alias("plan_sum_total")),
        events,
        key="order_id",
        at="plan_at",
        event_at="paid_at",
        value="paid_sum",
        total_name="paid_to_date",
        count_name="n_paid",
        count_col=count_col,
        keep_unmatched=True,
    )
    return joined.groupBy("order_id", "plan_at").agg(
        F.max("plan_sum_total").alias("plan_sum_total"),
        F.max("paid_to_date").cast(MONEY_TOTAL).alias("paid_to_date"),
        F.max("n_paid").alias("n_paid"),
    )


def overdue_instalments(
    orders: DataFrame,
    plan: DataFrame,
    payments: DataFrame,
    tolerance: float = 0.01,
    include_unpaid: bool = False,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """One row per overdue instalment: ``order_id, plan_at, sum_diff, n_payment,
    closed_at, is_closed``.

    By default an instalment with no payment on or before its due day is dropped and
    the numbering counts only the instalments that remain. ``include_unpaid=True`` keeps and numbers every instalment, with nothing paid
    counting as 0; ``as_of`` keeps only due dates on or before the snapshot. A shortfall
    must exceed ``tolerance`` exactly (decimal arithmetic), and the instalment must fall
    due no later than the loan's closing time, or the loan must still be open.
    """
    return overdue_from_paid(paid_to_date(plan, payments), orders, tolerance, include_unpaid, as_of)


def overdue_from_paid(
    paid: DataFrame,
    orders: DataFrame,
    tolerance: float = 0.01,
    include_unpaid: bool = False,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Overdue instalments from instalments that already carry ``paid_to_date`` and
    ``n_paid`` (see :func:`overdue_instalments` for the rules)."""
    if not include_unpaid:
        paid = paid.where(F.col("n_paid") > 0)
    numbered = paid.withColumn(
        "n_payment", F.row_number().over(Window.partitionBy("order_id").orderBy("plan_at"))
    )
    if as_of is not None:
        numbered = numbered.where(F.col("plan_at") <= F.lit(as_of))
    short = numbered.withColumn(
        "sum_diff", (F.col("plan_sum_total") - F.col("paid_to_date")).cast(MONEY)
    ).where(F.col("sum_diff") > F.lit(tolerance).cast(MONEY))
    closing = orders.select("order_id", "closed_at")
    return (
        short.join(closing, "order_id", "left")
        .where(F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("plan_at")))
        .select(
            "order_id",
            "plan_at",
            "sum_diff",
            F.col("n_payment").cast("int").alias("n_payment"),
            "closed_at",
            F.col("closed_at").isNotNull().alias("is_closed"),
        )
    )


# ---------------------------------------------------------------- reports on overdue rows


def counts_by_status(overdue: DataFrame) -> DataFrame:
    """Distinct loans, overdue instalments and total shortfall, open against closed."""
    return overdue.groupBy("is_closed").agg(
        F.count_distinct("order_id").alias("n_loans"),
        F.count(F.lit(1)).alias("n_overdue"),
        F.sum("sum_diff").alias("total_shortfall"),
    )


def shortfall_histogram(overdue: DataFrame, start: int = 250, step: int = 250, count: int = 40) -> DataFrame:
    """Counts of the shortfall in fixed bins per status, zeros included.

    Edges run from ``start`` in steps of ``step`` up to ``start + step * (count - 2)``,
    so ``count`` edges give ``count - 2`` bins, the last closed; other values are left out.
    """
    return fixed_bins(overdue, "sum_diff", start, step, count - 2, by="is_closed", edge_type=MONEY)


def shortfall_statistics(overdue: DataFrame) -> DataFrame:
    """Mean, median and 5/25/75/95% quantiles (linear interpolation) per status.

    The quantiles are exact and computed by a distributed sort
    (:func:`tallyframe.operators.stats.exact_quantiles`), so a status that holds most
    overdue rows is never gathered into one task.
    """
    names = ["median", "q05", "q25", "q75", "q95"]
    mean = {"mean": F.avg("sum_diff").cast("double")}
    out = exact_quantiles(overdue, "sum_diff", [0.5, 0.05, 0.25, 0.75, 0.95], "is_closed", names, extra=mean)
    return out.select("is_closed", "mean", *names)


def shortfall_quantiles_approx(overdue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per status from a mergeable sketch, rank error about 1/accuracy."""
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = F.percentile_approx("sum_diff", probs, accuracy)
    return (
        overdue.groupBy("is_closed")
        .agg(q.alias("_q"))
        .select("is_closed", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q05", "q25", "median", "q75", "q95"])])
    )


def _first_overdue(overdue: DataFrame) -> DataFrame:
    return overdue.groupBy("order_id").agg(
        F.min("n_payment").alias("first_n_payment"), F.count(F.lit(1)).alias("n_rows")
    )


def first_overdue_distribution(overdue: DataFrame, per_loan: bool = False) -> DataFrame:
    """Counts by the number of the first overdue instalment of each loan.

    By default each overdue row counts, so a loan weighs by its overdue rows;
    ``per_loan=True`` counts every loan once.
    """
    first = _first_overdue(overdue)
    if per_loan:
        counts = first.groupBy("first_n_payment").agg(F.count(F.lit(1)).alias("n_loans"))
        return fill_integer_range(counts, "first_n_payment", {"n_loans": 0})
    counts = first.groupBy("first_n_payment").agg(F.sum("n_rows").alias("n"))
    return fill_integer_range(counts, "first_n_payment", {"n": 0})


def consecutive_overdue(overdue: DataFrame, longest: bool = False) -> DataFrame:
    """Per loan, adjacent overdue instalment numbers plus one; separate runs add up and
    loans with no adjacent pair are left out. ``longest=True`` gives the longest unbroken
    run instead (:func:`longest_overdue_run`)."""
    if longest:
        return longest_overdue_run(overdue)
    w = Window.partitionBy("order_id").orderBy("n_payment")
    step = F.col("n_payment") - F.lag("n_payment").over(w)
    return (
        overdue.select("order_id", "n_payment")
        .withColumn("_adjacent", (step == 1).cast("int"))
        .groupBy("order_id")
        .agg(F.sum("_adjacent").alias("_pairs"))
        .where(F.col("_pairs") > 0)
        .select("order_id", (F.col("_pairs") + 1).cast("bigint").alias("n_consecutive"))
    )


def consecutive_overdue_distribution(consecutive: DataFrame) -> DataFrame:
    counts = consecutive.groupBy("n_consecutive").agg(F.count(F.lit(1)).alias("n_loans"))
    return fill_integer_range(counts, "n_consecutive", {"n_loans": 0})


def longest_overdue_run(overdue: DataFrame) -> DataFrame:
    """Per loan, the longest unbroken run of overdue instalment numbers, when above 1."""
    w = Window.partitionBy("order_id").orderBy("n_payment")
    return (
        overdue.select("order_id", "n_payment")
        .withColumn("_island", F.col("n_payment") - F.row_number().over(w))
        .groupBy("order_id", "_island")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("order_id")
        .agg(F.max("_len").alias("longest_run"))
        .where(F.col("longest_run") > 1)
    )


def overdue_count_trend(overdue: DataFrame, as_of: dt.datetime = SNAPSHOT, window: int = 5) -> DataFrame:
    """Overdue instalments per due date up to ``as_of``, with a trailing mean over dates."""
    daily = (
        overdue.where(F.col("plan_at") <= F.lit(as_of))
        .groupBy("plan_at")
        .agg(F.count(F.lit(1)).alias("n_overdue"))
    )
    return rolling_mean(daily, "n_overdue", "plan_at", window)


def overdue_amount_trend(overdue: DataFrame, as_of: dt.datetime = SNAPSHOT, window: int = 5) -> DataFrame:
    """Total shortfall per due date up to ``as_of``, with a trailing mean over dates."""
    daily = (
        overdue.where(F.col("plan_at") <= F.lit(as_of))
        .groupBy("plan_at")
        .agg(F.sum("sum_diff").alias("total_shortfall"))
    )
    return rolling_mean(daily, "total_shortfall", "plan_at", window)


def peak_drilldown(overdue: DataFrame, orders: DataFrame, plan: DataFrame, as_of: dt.datetime = SNAPSHOT) -> DataFrame:
    """The loans overdue on the worst due date, each against its whole schedule.

    The worst date is the earliest with the largest total shortfall; the one-row peak is
    joined on its date, and the loans then pick up their schedules and amounts lent.
    """
    trend = (
        overdue.where(F.col("plan_at") <= F.lit(as_of))
        .groupBy("plan_at")
        .agg(F.sum("sum_diff").alias("total_shortfall"))
    )
    peak = trend.orderBy(F.desc("total_shortfall"), F.asc("plan_at")).limit(1).select(F.col("plan_at").alias("peak_at"))
    loans = overdue.join(F.broadcast(peak), overdue["plan_at"] == peak["peak_at"]).select("order_id", "peak_at", "sum_diff")
    own_plan = plan.join(loans.select("order_id"), "order_id", "left_semi")
    lent = orders.select("order_id", money("issued_sum").alias("issued_sum"))
    return (
        loans.join(instalments(own_plan), "order_id")
        .join(lent, "order_id", "left")
        .select("order_id", "peak_at", "sum_diff", "issued_sum", "plan_at", "plan_sum_total")
    )


def instalment_settlement(
    orders: DataFrame, plan: DataFrame, payments: DataFrame, tolerance: float = 0.01, as_of: dt.datetime = SNAPSHOT
) -> DataFrame:
    """When each instalment was settled: ``order_id, plan_at, plan_sum_total, settled_on, days_late``.

    Money settles an instalment on the first day at whose end the loan's payments are at most
    ``tolerance`` short of the cumulative plan. Closing the loan settles what is still open.
    Payments and closings after the day of ``as_of`` don't count; an instalment that neither
    has settled by then has nulls. ``days_late`` is negative for money that came early.
    """
    last_day = F.lit(as_of.date())
    due = instalments(plan).withColumn("_enough", F.col("plan_sum_total") - F.lit(tolerance).cast(MONEY))
    paid = distinct_payments(payments).where(F.to_date("paid_at") <= last_day)
    reached = first_day_reached(due, paid, "order_id", "_enough", "paid_at", "paid_sum", "_paid_on")
    closed = orders.select("order_id", F.to_date("closed_at").alias("_closed_on")).where(F.col("_closed_on") <= last_day)
    settled = reached.join(closed, "order_id", "left").withColumn("settled_on", F.least("_paid_on", "_closed_on"))
    late = F.date_diff("settled_on", F.to_date("plan_at")).alias("days_late")
    return settled.select("order_id", "plan_at", "plan_sum_total", "settled_on", late)


def vintage_curves(overdue: DataFrame, orders: DataFrame, as_of: dt.datetime = SNAPSHOT) -> DataFrame:
    """Share of loans ever overdue by age, per month of disbursement:
    ``vintage, age, n_loans, n_overdue, share_overdue``.

    Age counts calendar months from the month of disbursement. Each vintage has a row for
    every age up to the month of ``as_of``, also where no further loan fell behind. Each loan
    is reduced to the age at which it was first overdue and counted with the others of that
    age, so what is gathered per vintage is one count for each month, never its loans.
    """

    def months(at):
        return F.year(at) * 12 + F.month(at)

    last = as_of.year * 12 + as_of.month
    first = overdue.groupBy("order_id").agg(F.min("plan_at").alias("_first_at"))
    loans = orders.select("order_id", F.trunc("put_at", "month").alias("vintage")).where(months("vintage") <= last)
    # An instalment due before the disbursement counts from the start.
    age = F.when(F.col("_first_at").isNotNull(), F.greatest(months("_first_at") - months("vintage"), F.lit(0)))
    aged = loans.join(first, "order_id", "left").withColumn("age", age)
    counts = aged.groupBy("vintage", "age").agg(F.count("*").alias("_n"))
    curves = counts.groupBy("vintage").agg(F.sum("_n").alias("n_loans"), F.collect_list(F.struct("age", "_n")).alias("_steps"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(last) - months("vintage"))).alias("age")
    n_overdue = F.expr("aggregate(filter(_steps, s -> s.age <= age), 0L, (n, s) -> n + s._n)").alias("n_overdue")
    return (
        curves.select("vintage", ages, "n_loans", "_steps")
        .select("vintage", "age", "n_loans", n_overdue)
        .withColumn("share_overdue", F.col("n_overdue") / F.col("n_loans"))
    )


# ---------------------------------------------------------------- jobs over a folder


def _overdue_from(spark: SparkSession, folder: str, reused: bool = False, **options) -> DataFrame:
    """Overdue instalments of the folder's tables. With ``reused`` the rows are
    checkpointed to the shared checkpoint folder first, so a report that reads them
    several times (a sort with its sampling pass, a self-join) computes them once."""
    t = load_loans(spark, folder)
    overdue = overdue_instalments(t["loan_orders"], t["loan_plan"], t["loan_payments"], **options)
    if reused:
        shared_dir(spark)
        overdue = overdue.checkpoint(eager=True)
    return overdue


def catalog_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_load(spark, folder, new_output_path(spark, "loan_catalog"))


def catalog_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_overview(load_loans(spark, folder))


def order_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether order_id is a unique, non-null key of loan_orders."""
    return quality.key_is_unique(load_loans(spark, folder)["loan_orders"], "order_id")


def duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rows(load_loans(spark, folder))


def plan_duplicate_due_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return plan_duplicate_due_dates(load_loans(spark, folder)["loan_plan"])


def plan_rescaled_job(spark: SparkSession, folder: str) -> DataFrame:
    """The schedule with the mis-scaled loans' totals divided by 100, rounded to cents."""
    return rescale_plan(load_loans(spark, folder)["loan_plan"])


def money_in_cents_job(spark: SparkSession, folder: str) -> DataFrame:
    return money_in_cents(load_loans(spark, folder)["loan_payments"])


def loan_history_job(spark: SparkSession, folder: str, order_id: int = 3999990342) -> DataFrame:
    t = load_loans(spark, folder)
    return loan_history(t["loan_orders"], t["loan_plan"], t["loan_payments"], order_id)


def date_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_loans(spark, folder)
    return date_anomalies(t["loan_orders"], t["loan_plan"], t["loan_payments"])


def payment_arrival_order_job(spark: SparkSession, folder: str) -> DataFrame:
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    payments = load_loans(spark, folder)["loan_payments"].select("paid_at", *place)
    return payment_arrival_order(payments, read_order=["file", "row"])


def orphan_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_loans(spark, folder)
    return orphan_payments(t["loan_orders"], t["loan_payments"])


def misscaled_plan_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_loans(spark, folder)
    return misscaled_plan_candidates(t["loan_orders"], t["loan_plan"])


def paid_to_date_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_loans(spark, folder)
    return paid_to_date(t["loan_plan"], t["loan_payments"]).select(
        "order_id", "plan_at", "plan_sum_total", "paid_to_date"
    )


def overdue_instalments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Checks the order key, computes the overdue instalments and writes them as a table."""
    t = load_loans(spark, folder)
    require_unique_key(t["loan_orders"], "order_id", "loan_orders")
    overdue = overdue_instalments(t["loan_orders"], t["loan_plan"], t["loan_payments"])
    return write_new_table(overdue, "loan_overdue_instalments")


def overdue_instalments_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue instalments with unpaid ones counted and due dates up to the snapshot."""
    return _overdue_from(spark, folder, include_unpaid=True, as_of=SNAPSHOT)


def overdue_counts_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, overdue instalments and total shortfall, open against closed."""
    return counts_by_status(_overdue_from(spark, folder))


def overdue_counts_by_status_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Open-against-closed counts with unpaid instalments counted, up to the snapshot."""
    return counts_by_status(_overdue_from(spark, folder, include_unpaid=True, as_of=SNAPSHOT))


def shortfall_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return shortfall_histogram(_overdue_from(spark, folder))


def shortfall_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    return shortfall_statistics(_overdue_from(spark, folder, reused=True))


def shortfall_quantiles_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return shortfall_quantiles_approx(_overdue_from(spark, folder))


def first_overdue_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_overdue_distribution(_overdue_from(spark, folder))


def first_overdue_per_loan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loans by the number of their first overdue instalment, each loan counted once."""
    return first_overdue_distribution(_overdue_from(spark, folder), per_loan=True)


def consecutive_overdue_job(spark: SparkSession, folder: str) -> DataFrame:
    return consecutive_overdue(_overdue_from(spark, folder))


def consecutive_overdue_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many loans have each number of consecutive overdue instalments, gaps filled with zero."""
    return consecutive_overdue_distribution(consecutive_overdue(_overdue_from(spark, folder)))


def longest_overdue_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return longest_overdue_run(_overdue_from(spark, folder))


def overdue_count_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_count_trend(_overdue_from(spark, folder))


def overdue_amount_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_amount_trend(_overdue_from(spark, folder))


def overdue_count_trend_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue instalments per due date under the stricter definition (unpaid ones count)."""
    return overdue_count_trend(_overdue_from(spark, folder, include_unpaid=True, as_of=SNAPSHOT))


def overdue_amount_trend_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total shortfall per due date under the stricter definition (unpaid ones count)."""
    return overdue_amount_trend(_overdue_from(spark, folder, include_unpaid=True, as_of=SNAPSHOT))


def overdue_amount_trend_rescaled_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shortfall trend after repairing the mis-scaled schedules."""
    t = load_loans(spark, folder)
    overdue = overdue_instalments(t["loan_orders"], rescale_plan(t["loan_plan"]), t["loan_payments"])
    return overdue_amount_trend(overdue)


def peak_drilldown_job(spark: SparkSession, folder: str) -> DataFrame:
    t = load_loans(spark, folder)
    overdue = _overdue_from(spark, folder, reused=True)
    return peak_drilldown(overdue, t["loan_orders"], t["loan_plan"])


def instalment_settlement_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each instalment was settled, by money or by closing the loan, and how many days late."""
    t = load_loans(spark, folder)
    return instalment_settlement(t["loan_orders"], t["loan_plan"], t["loan_payments"])


def vintage_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans ever overdue by age, per month of disbursement (unpaid instalments count)."""
    overdue = _overdue_from(spark, folder, include_unpaid=True, as_of=SNAPSHOT)
    return vintage_curves(overdue, load_loans(spark, folder)["loan_orders"])
