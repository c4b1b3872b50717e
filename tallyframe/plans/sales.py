"""Sales analysis of a sectioned monthly deal sheet.

Each workbook (``source``) lists its deals under month sections: a header row whose only
filled cell is ``status`` holds a label such as ``Май 2021``, and the deal rows below it
belong to that month. :func:`clean_deals` turns the raw sheet into one typed deal table
stamped with ``report_date``; the revenue questions and the manager bonus are then plain
filters and aggregates over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.scalars import (
    MONEY,
    MONEY_TOTAL,
    in_month,
    money,
    not_equal_keep_null,
    parse_month_label,
    parse_timestamp,
    same_month,
)
from tallyframe.operators import quality
from tallyframe.operators.stats import value_counts
from tallyframe.operators.windows import fill_sections, running_total
from tallyframe.sources.files import with_row_number
from tallyframe.sources.tables import read_table, write_new_table

# Status, deal-type and document words of the sheet, as stored.
PAID = "ОПЛАЧЕНО"
OVERDUE = "ПРОСРОЧЕНО"
INTERNAL = "ВНУТРЕННИЙ"
NEW = "новая"
EXISTING = "текущая"
ORIGINAL = "оригинал"

# The bonus is settled on the first day of this month.
BONUS_CUTOFF = dt.datetime(2021, 7, 1)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("client_id", T.DoubleType()),
        T.StructField("sum", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("sale", T.StringType()),
        T.StructField("new_current", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("receiving_date", T.StringType()),
        T.StructField("unnamed_9", T.DoubleType()),
        T.StructField("unnamed_10", T.StringType()),
    ]
)

CLEAN_COLUMNS = [
    "source", "row_no", "client_id", "sum", "status", "sale",
    "new_current", "document", "receiving_date", "report_date",
]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("sum", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("sale", T.StringType()),
        T.StructField("new_current", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("receiving_date", T.TimestampNTZType()),
        T.StructField("report_date", T.DateType()),
    ]
)

_POSITION = ("source", "row_no")


def load_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deal_sheet", RAW_SCHEMA)


def is_header(sheet: DataFrame, marker: str = "status") -> Column:
    """A header row fills ``marker`` and leaves every other cell but its position empty."""
    cond = F.col(marker).isNotNull()
    for c in sheet.columns:
        if c not in (*_POSITION, marker):
            cond = cond & F.col(c).isNull()
    return cond


def not_overdue(status: str = "status") -> Column:
    """Status other than exactly the overdue word; a missing status counts."""
    return not_equal_keep_null(status, OVERDUE)


def sections(sheet: DataFrame) -> DataFrame:
    """Every row with its section: ``header_row_no``, ``label``, ``report_date`` and ``is_header``."""
    return fill_sections(
        sheet,
        is_header(sheet),
        {"label": F.col("status"), "report_date": parse_month_label(F.col("status"))},
    )


def clean_deals_from_sections(sectioned: DataFrame) -> DataFrame:
    """Deal rows of a sectioned sheet, typed, with internal deals' free fields blanked."""
    internal = F.col("status") == F.lit(INTERNAL)

    def blank(c: str) -> Column:
        return F.when(internal, F.lit(None)).otherwise(F.col(c))

    return sectioned.where(~F.col("is_header")).select(
        "source",
        "row_no",
        F.col("client_id").cast("bigint").alias("client_id"),
        money("sum").alias("sum"),
        "status",
        blank("sale").cast("string").alias("sale"),
        blank("new_current").cast("string").alias("new_current"),
        blank("document").cast("string").alias("document"),
        parse_timestamp(blank("receiving_date").cast("string")).alias("receiving_date"),
        "report_date",
    )


def clean_deals(sheet: DataFrame) -> DataFrame:
    """The typed deal table of a raw sheet.

    Columns empty in every row are dropped (one aggregate pass decides which), header
    rows are found and their month handed down within each workbook, header rows are
    removed, and on internal deals the manager, type, document and receipt are blanked
    before the text columns are typed.
    """
    pruned = quality.drop_empty_columns(sheet, keep=CLEAN_COLUMNS)
    for c in ("client_id", "sum", "status", "sale", "new_current", "document", "receiving_date"):
        if c not in pruned.columns:
            pruned = pruned.withColumn(c, F.lit(None).cast(RAW_SCHEMA[c].dataType))
    return clean_deals_from_sections(sections(pruned))


def section_summary(sheet: DataFrame) -> DataFrame:
    """One row per header: its label, month and the number of rows in its section."""
    sectioned = sections(sheet)
    sizes = (
        sectioned.where(~F.col("is_header") & F.col("header_row_no").isNotNull())
        .groupBy("source", F.col("header_row_no").alias("row_no"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    headers = sectioned.where(F.col("is_header")).select("source", "row_no", "label", "report_date")
    return headers.join(sizes, ["source", "row_no"], "left").select(
        "source", "row_no", "label", "report_date", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def adjacent_duplicates(sheet: DataFrame) -> DataFrame:
    """Deal rows equal in every cell to the row just above them in the same workbook.

    Each row is joined to its predecessor on (source, row_no - 1), an equi-join that
    spreads over both keys, rather than a window over a whole workbook.
    """
    cells = [c for c in sheet.columns if c not in _POSITION]
    deals = sheet.where(~is_header(sheet))
    previous = deals.select(
        "source", (F.col("row_no") + 1).alias("row_no"), F.col("row_no").alias("previous_row_no"),
        *[F.col(c).alias(f"_p_{c}") for c in cells],
    )
    same = F.lit(True)
    for c in cells:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    return deals.join(previous, ["source", "row_no"]).where(same).select(
        "source", "row_no", "previous_row_no", "client_id", "sum", "status", "sale"
    )


def label_variants(deals: DataFrame) -> DataFrame:
    """Spellings of the status, deal-type and document words that differ from the
    canonical word only in case or surrounding white space, with their row counts.

    The (column, value) cells are counted in one pass; the canonical words are a fixed
    list of six, compared after trimming and lower-casing.
    """
    canonical = {"status": (PAID, OVERDUE, INTERNAL), "new_current": (NEW, EXISTING), "document": (ORIGINAL,)}
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in canonical])
    )
    counts = (
        deals.select(cells.alias("_c"))
        .select("_c.column_name", "_c.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    words = deals.sparkSession.createDataFrame(
        [(c, w, w.lower()) for c, ws in canonical.items() for w in ws], "column_name string, canonical string, _key string"
    )
    folded = counts.withColumn("_key", F.lower(F.trim(F.col("value"))))
    return (
        folded.join(F.broadcast(words), ["column_name", "_key"])
        .where(F.col("value") != F.col("canonical"))
        .select("column_name", "value", "canonical", "n")
    )


def status_distinct(deals: DataFrame) -> DataFrame:
    """Each distinct status with its first (source, row_no) and its number of rows."""
    return quality.distinct_values(deals, "status", list(_POSITION))


def sum_summary(deals: DataFrame) -> DataFrame:
    """Count, exact total, mean, extremes and sample std of deal amounts per report month."""
    return deals.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.count("sum").alias("n_sum"),
        F.coalesce(F.sum("sum"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("total"),
        F.avg("sum").cast("double").alias("mean"),
        F.min("sum").alias("min_sum"),
        F.max("sum").alias("max_sum"),
        F.stddev_samp(F.col("sum").cast("double")).alias("std"),
    )


def _in_report_month(year: int, month: int) -> Column:
    return F.col("report_date") == F.lit(dt.date(year, month, 1))


def month_revenue(deals: DataFrame, year: int, month: int) -> DataFrame:
    """Revenue of one report month from deals not overdue; 0 when there is none."""
    return deals.where(_in_report_month(year, month) & not_overdue()).agg(
        F.coalesce(F.sum("sum"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("revenue")
    )


def cumulative_revenue(deals: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """Running revenue of deals not overdue, in sheet order.

    With ``period=(year, month)`` one report month in (source, row_no) order; with
    ``None`` every dated deal in (report_date, source, row_no) order.
    """
    if period is not None:
        rows = deals.where(_in_report_month(*period) & not_overdue()).select("source", "row_no", "sum")
        order = ["source", "row_no"]
    else:
        rows = deals.where(F.col("report_date").isNotNull() & not_overdue()).select(
            "report_date", "source", "row_no", "sum"
        )
        order = ["report_date", "source", "row_no"]
    out = running_total(rows, "sum", order, "row_no", name="running_revenue")
    return out.withColumn("running_revenue", F.col("running_revenue").cast(MONEY_TOTAL))


def revenue_by_month(deals: DataFrame) -> DataFrame:
    """Revenue and number of deals not overdue, per report month present."""
    counted = not_overdue()
    return (
        deals.where(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            F.coalesce(F.sum(F.when(counted, F.col("sum"))), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("revenue"),
            F.count_if(counted).cast("bigint").alias("n_deals"),
        )
    )


def manager_ranking(deals: DataFrame, year: int, month: int) -> DataFrame:
    """Revenue per manager in one report month, any status, ranked largest first."""
    per_manager = (
        deals.where(_in_report_month(year, month) & F.col("sale").isNotNull())
        .groupBy("sale")
        .agg(F.coalesce(F.sum("sum"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("revenue"))
    )
    ranked = with_row_number(per_manager, "_pos", order_by=[F.desc("revenue"), F.asc("sale")])
    return ranked.select("sale", "revenue", (F.col("_pos") + 1).cast("int").alias("rank"))


def deal_type_mix(deals: DataFrame, year: int, month: int) -> DataFrame:
    """New against existing deals of one report month."""
    return value_counts(deals.where(_in_report_month(year, month)), "new_current")


def document_counts(deals: DataFrame, year: int, month: int, received_in: tuple[int, int] | None = None) -> DataFrame:
    """Deals per document type of one report month; with ``received_in=(year, month)``
    only the deals whose contract arrived in that month."""
    rows = deals.where(_in_report_month(year, month))
    if received_in is not None:
        rows = rows.where(in_month("receiving_date", *received_in))
    return value_counts(rows, "document")


def originals_received(deals: DataFrame, report: tuple[int, int], received: tuple[int, int]) -> DataFrame:
    """Original contracts of one report month's deals that arrived in another month."""
    return deals.where(
        _in_report_month(*report) & (F.col("document") == F.lit(ORIGINAL)) & in_month("receiving_date", *received)
    ).agg(F.count(F.lit(1)).alias("n"))


def new_deal_bonus_candidates(deals: DataFrame, cutoff: dt.datetime = BONUS_CUTOFF) -> DataFrame:
    """New paid deals before the cutoff month whose contract arrived in their own report month."""
    return deals.where(
        (F.col("new_current") == F.lit(NEW))
        & (F.col("status") == F.lit(PAID))
        & (F.col("report_date") < F.lit(cutoff.date()))
        & same_month("receiving_date", "report_date")
    ).select("source", "row_no", "sale", "sum", "report_date", "receiving_date")


def carryover_deals(deals: DataFrame, cutoff: dt.datetime = BONUS_CUTOFF) -> DataFrame:
    """Existing, not overdue deals before the cutoff month whose contract arrived after the cutoff."""
    return deals.where(
        (F.col("new_current") == F.lit(EXISTING))
        & not_overdue()
        & (F.col("report_date") < F.lit(cutoff.date()))
        & (F.col("receiving_date") > F.lit(cutoff))
    ).select("source", "row_no", "sale", "status", "sum", "report_date", "receiving_date")


def _tier(amount: Column, threshold=10000, above="0.05", otherwise="0.03") -> Column:
    return F.when(amount > F.lit(threshold), F.lit(above).cast("decimal(3,2)")).otherwise(
        F.lit(otherwise).cast("decimal(3,2)")
    )


def _bonus_rate() -> Column:
    """7% on new paid deals, 5% or 3% on existing deals not overdue, null on all others."""
    new_paid = (F.col("new_current") == F.lit(NEW)) & (F.col("status") == F.lit(PAID))
    existing = (F.col("new_current") == F.lit(EXISTING)) & not_overdue()
    return F.when(new_paid, F.lit("0.07").cast("decimal(3,2)")).when(existing, _tier(F.col("sum")))


def _bonus_per_manager(rated: DataFrame) -> DataFrame:
    return (
        rated.where(F.col("sale").isNotNull())
        .groupBy("sale")
        .agg(F.coalesce(F.sum(F.col("sum") * F.col("_rate")), F.lit(0)).cast("double").alias("bonus"))
    )


def bonus_carryover(deals: DataFrame, cutoff: dt.datetime = BONUS_CUTOFF, full_rules: bool = False) -> DataFrame:
    """Bonus still owed per manager at the cutoff: carry-over deals at 5% above 10,000,
    else 3% (exactly 10,000 takes 3%). ``full_rules=True`` applies the full written rules
    (:func:`bonus_carryover_full_rules`)."""
    if full_rules:
        return bonus_carryover_full_rules(deals, cutoff)
    rated = carryover_deals(deals, cutoff).withColumn("_rate", _tier(F.col("sum")))
    return _bonus_per_manager(rated)


def bonus_carryover_full_rules(deals: DataFrame, cutoff: dt.datetime = BONUS_CUTOFF) -> DataFrame:
    """Bonus owed per manager under the full written rules: an original contract that
    arrived on or after the cutoff, for a deal before the cutoff month; 7% on new paid
    deals, 5% or 3% on existing deals not overdue."""
    eligible = deals.where(
        (F.col("report_date") < F.lit(cutoff.date()))
        & (F.col("document") == F.lit(ORIGINAL))
        & (F.col("receiving_date") >= F.lit(cutoff))
    )
    rated = eligible.withColumn("_rate", _bonus_rate()).where(F.col("_rate").isNotNull())
    return _bonus_per_manager(rated)


def bonus_ledger(deals: DataFrame) -> DataFrame:
    """Monthly bonus account of each manager: ``sale, month, opening, earned, paid, closing``.

    A deal with an original contract earns its bonus in its report month, at the rates of
    :func:`bonus_carryover_full_rules`. The bonus is paid in the month in which the original
    arrived, but not before it was earned. Months run without gaps from the first with
    earnings to the last with a payment; what is not paid yet is carried to the next month.
    Deals are summed per manager and month first, so only that small table is accumulated.
    """
    amount = "decimal(28,4)"
    earned_in, received_in = F.trunc("report_date", "month"), F.trunc("receiving_date", "month")
    rated = deals.where(F.col("document") == F.lit(ORIGINAL)).select(
        "sale", earned_in.alias("earned_in"), received_in.alias("received_in"), (F.col("sum") * _bonus_rate()).alias("bonus")
    )
    sums = rated.dropna().groupBy("sale", "earned_in", "received_in").agg(F.sum("bonus").cast(amount).alias("bonus"))
    nothing = F.lit(0).cast(amount)
    earned = sums.select("sale", F.col("earned_in").alias("month"), F.col("bonus").alias("earned"), nothing.alias("paid"))
    paid = sums.select("sale", F.greatest("earned_in", "received_in").alias("month"), nothing.alias("earned"), F.col("bonus").alias("paid"))
    moved = earned.unionByName(paid).groupBy("sale", "month").agg(F.sum("earned").alias("earned"), F.sum("paid").alias("paid"))
    span = moved.groupBy("sale").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select("sale", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = calendar.join(moved, ["sale", "month"], "left").fillna(0, ["earned", "paid"])
    so_far = Window.partitionBy("sale").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("earned") - F.col("paid")).over(so_far)
    return filled.withColumn("closing", closing).select(
        "sale", "month", *[c.cast(amount).alias(n) for n, c in {
            "opening": F.col("closing") - F.col("earned") + F.col("paid"),
            "earned": F.col("earned"), "paid": F.col("paid"), "closing": F.col("closing"),
        }.items()]
    )


# ---------------------------------------------------------------- jobs over a folder


def _deals(spark: SparkSession, folder: str) -> DataFrame:
    return clean_deals(load_sheet(spark, folder))


def clean_deals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans the deal sheet and writes the deal table."""
    return write_new_table(_deals(spark, folder), "deals")


def sections_job(spark: SparkSession, folder: str) -> DataFrame:
    return section_summary(load_sheet(spark, folder))


def empty_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the raw sheet that are null in every row."""
    return quality.empty_columns(load_sheet(spark, folder))


def null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw sheet."""
    return quality.null_counts(load_sheet(spark, folder))


def overview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count and non-null count per column of the raw sheet."""
    return quality.table_overview(load_sheet(spark, folder))


def adjacent_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return adjacent_duplicates(load_sheet(spark, folder))


def label_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return label_variants(_deals(spark, folder))


def status_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_distinct(_deals(spark, folder))


def sum_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return sum_summary(_deals(spark, folder))


def month_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return month_revenue(_deals(spark, folder), 2021, 7)


def cumulative_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_revenue(_deals(spark, folder), (2021, 7))


def cumulative_revenue_all_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue of deals not overdue over every report month, in sheet order."""
    return cumulative_revenue(_deals(spark, folder), None)


def revenue_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_month(_deals(spark, folder))


def manager_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return manager_ranking(_deals(spark, folder), 2021, 9)


def deal_type_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return deal_type_mix(_deals(spark, folder), 2021, 10)


def document_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return document_counts(_deals(spark, folder), 2021, 6)


def may_originals_received_june_job(spark: SparkSession, folder: str) -> DataFrame:
    """Original contracts of May 2021 deals that arrived in June 2021."""
    return originals_received(_deals(spark, folder), (2021, 5), (2021, 6))


def new_deal_bonus_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_deal_bonus_candidates(_deals(spark, folder))


def carryover_deals_job(spark: SparkSession, folder: str) -> DataFrame:
    return carryover_deals(_deals(spark, folder))


def bonus_carryover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans the sheet, computes the carried-over bonus and writes the balance per manager."""
    return write_new_table(bonus_carryover(_deals(spark, folder)), "bonus_carryover")


def bonus_carryover_full_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return bonus_carryover_full_rules(_deals(spark, folder))


def bonus_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bonus account of each manager, written as a table."""
    return write_new_table(bonus_ledger(_deals(spark, folder)), "bonus_ledger")
