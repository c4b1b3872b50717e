"""General table operators: filters, repairs, quantiles and ordering.

Thin compositions of DataFrame calls that keep the analyses readable; each one stays a
single Catalyst expression so filters and projections still reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.scalars import in_month, not_equal_keep_null


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Rows where ``col`` differs from ``value``; nulls are kept."""
    return df.where(not_equal_keep_null(col, value))


def filter_period(df: DataFrame, col: str, year: int, month: int) -> DataFrame:
    """Rows whose ``col`` falls in one calendar month, as a range the scan can use."""
    return df.where(in_month(col, year, month))


def null_out_where(df: DataFrame, predicate: Column, cols) -> DataFrame:
    """Blanks ``cols`` on the rows matching ``predicate``."""
    return df.withColumns({c: F.when(predicate, F.lit(None)).otherwise(F.col(c)) for c in cols})


def group_last(df: DataFrame, keys, col: str, order_by: str) -> DataFrame:
    """Last non-null ``col`` per group in ``order_by`` order, as a partial aggregate."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order_by))).alias(col))


def quantiles(df: DataFrame, col: str, probs, by: str | None = None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Quantiles of ``col`` (per ``by`` group), one column ``qNN`` per prob: exact with
    linear interpolation by a distributed sort, or from a mergeable sketch with rank
    error about 1/accuracy."""
    from tallyframe.operators.stats import exact_quantiles

    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    group = by or "_all"
    source = df if by else df.withColumn("_all", F.lit(0))
    if exact:
        out = exact_quantiles(source, col, list(probs), group, names)
    else:
        q = F.percentile_approx(col, list(probs), accuracy)
        out = source.groupBy(group).agg(q.alias("_q")).select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    return out if by else out.drop("_all")


def histogram_discrete(df: DataFrame, col: str) -> DataFrame:
    """One row per integer between the smallest and largest value, with its count."""
    from tallyframe.operators.stats import fill_integer_range

    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return fill_integer_range(counts, col, {"n": 0})


def sort_rows(df: DataFrame, col: str, ascending: bool = True, tie_key: str | None = None) -> DataFrame:
    """Sorts by ``col`` with nulls last, then by ``tie_key``."""
    order = [F.asc_nulls_last(col) if ascending else F.desc_nulls_last(col)]
    if tie_key:
        order.append(F.asc(tie_key))
    return df.orderBy(*order)


def slice_rows(df: DataFrame, order_by, start: int, stop: int | None = None) -> DataFrame:
    """Rows ``start`` (inclusive) to ``stop`` (exclusive) in ``order_by`` order; a negative
    ``start`` counts from the end."""
    order = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    if start < 0:
        tail = df.orderBy(*[F.desc(c) if isinstance(c, str) else c.desc() for c in order]).limit(-start)
        return tail.orderBy(*order)
    out = df.orderBy(*order).offset(start)
    return out.limit(stop - start) if stop is not None else out


def peak_row(df: DataFrame, col: str, order_by: str) -> DataFrame:
    """The earliest row (by ``order_by``) holding the largest ``col``."""
    return df.orderBy(F.desc_nulls_last(col), F.asc(order_by)).limit(1)


def day_in_period(year: Column, month: Column, day: Column) -> Column:
    """The date of ``day`` in a report month; an impossible date gives null."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))


def time_since(col: Column, cutoff: dt.datetime, whole_days: bool = False) -> Column:
    """Signed distance from a cutoff: whole days, or seconds including the time of day."""
    if whole_days:
        return F.datediff(F.to_date(col), F.lit(cutoff.date()))
    return F.timestamp_diff("SECOND", F.lit(cutoff), col)
