"""Profiling and data-quality audits.

Every audit is one pass over the table: a single wide aggregate computes all per-column
counts at once, and the one-row result is turned into one row per column with
``inline`` (no join, no second scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.scalars import is_number


def _columns(df: DataFrame, exclude=()) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in set(exclude)]


def _per_column(agg_row: DataFrame, structs: list) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: type as read, row count and non-null count."""
    fields = _columns(df)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_n").alias("n_rows"),
            F.col(f"_c{i}").alias("n_non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return _per_column(row, structs)


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where it is null (empty text is not null)."""
    fields = _columns(df)
    row = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"_c{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_c{i}").cast("bigint").alias("n_null"))
        for i, f in enumerate(fields)
    ]
    return _per_column(row, structs)


def empty_columns(df: DataFrame) -> DataFrame:
    """Names of the columns that are null in every row."""
    fields = _columns(df)
    row = df.agg(*[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_c{i}").alias("_n"))
        for i, f in enumerate(fields)
    ]
    return _per_column(row, structs).where(F.col("_n") == 0).select("column_name")


def drop_empty_columns(df: DataFrame, keep=()) -> DataFrame:
    """Drops the columns that are null in every row; reads one aggregate row to decide.

    Only the columns outside ``keep`` are counted, so the scan reads just those columns.
    """
    candidates = [c for c in df.columns if c not in set(keep)]
    if not candidates:
        return df
    empty = [r["column_name"] for r in empty_columns(df.select(*candidates)).collect()]
    return df.drop(*empty)


def duplicate_count(df: DataFrame, exclude=()) -> DataFrame:
    """Row count and the number of rows equal to another row in every column (except
    ``exclude``), counting all copies but one; nulls compare equal.

    Grouping by every column lets the map-side partial count collapse a large set of
    copies before the shuffle.
    """
    cols = [f.name for f in _columns(df, exclude)]
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"),
        )
    )


def key_is_unique(df: DataFrame, key: str) -> DataFrame:
    """One row: row count, distinct non-null keys, and whether the two are equal."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(key)).alias("n_distinct")
    ).withColumn("is_unique", F.col("n_rows") == F.col("n_distinct"))


def non_numeric_values(df: DataFrame, cols, id_col: str) -> DataFrame:
    """Cells of the given text columns that are not null and do not read as a number."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ]
    return (
        df.select(id_col, F.explode(F.array(*structs)).alias("_cell"))
        .select(id_col, "_cell.column_name", "_cell.value")
        .where(F.col("value").isNotNull() & ~is_number(F.col("value")))
    )


def distinct_counts(df: DataFrame, cols) -> DataFrame:
    """Per column: distinct values, null counted as one value.

    The columns are exploded into (column, value) cells and deduplicated by one
    aggregate, so a map-side partial aggregate removes repeats before the shuffle and
    no row is copied once per distinct count.
    """
    cols = list(cols)
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, n_unique bigint")
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    return (
        df.select(cells.alias("_c"))
        .select("_c.column_name", "_c.value")
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_unique"))
    )


def column_profile(df: DataFrame, qualitative_hint: str = "released", exclude=()) -> DataFrame:
    """Per column: type, qualitative or quantitative class, distinct values (text columns,
    null counted as one value), min, max, mean, sample std (numeric columns) and nulls.

    Range, mean, spread and null counts come from one wide aggregate; distinct counts of
    the text columns from :func:`distinct_counts`; the two small results are joined on
    the column name.
    """
    fields = _columns(df, exclude)
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, T.NumericType):
            d = c.cast("double")
            aggs += [
                F.min(d).alias(f"_min{i}"),
                F.max(d).alias(f"_max{i}"),
                F.avg(d).alias(f"_mean{i}"),
                F.stddev_samp(d).alias(f"_std{i}"),
            ]
    row = df.agg(*aggs)
    null_double = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(fields):
        text = isinstance(f.dataType, T.StringType)
        numeric = isinstance(f.dataType, T.NumericType)
        kind = "qualitative" if text or qualitative_hint in f.name else "quantitative"
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(kind).alias("kind"),
                (F.col(f"_min{i}") if numeric else null_double).alias("min_value"),
                (F.col(f"_max{i}") if numeric else null_double).alias("max_value"),
                (F.col(f"_mean{i}") if numeric else null_double).alias("mean"),
                (F.col(f"_std{i}") if numeric else null_double).alias("std"),
                F.col(f"_null{i}").cast("bigint").alias("n_missing"),
            )
        )
    stats = _per_column(row, structs)
    uniques = distinct_counts(df, [f.name for f in fields if isinstance(f.dataType, T.StringType)])
    return stats.join(uniques, "column_name", "left").select(
        "column_name", "data_type", "kind", "n_unique", "min_value", "max_value", "mean", "std", "n_missing"
    )


def distinct_values(df: DataFrame, col: str, order_by) -> DataFrame:
    """Distinct values of ``col`` (null is one value), with the first row where each
    appears in ``order_by`` order and the number of its rows."""
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    first = F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first")
    return df.groupBy(col).agg(first, F.count(F.lit(1)).alias("n")).select(
        col, *[F.col("_first")[c].alias(f"first_{c}") for c in order_by], "n"
    )
