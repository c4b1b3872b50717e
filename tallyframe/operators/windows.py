"""Window operators.

Order-dependent work over a whole table (a running total in sheet order, handing a
section label down to the rows below it) must not become a single-partition window.
Those operators cut the order into blocks of at most ``block_size`` positions, run the
window inside each block, and carry each block's result into the next through a small
table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _cols(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def first_within(df: DataFrame, keys, col: str, order_by, name: str) -> DataFrame:
    """Copies the group's first non-null value, in ``order_by`` order, to every row."""
    w = (
        Window.partitionBy(*_cols(keys))
        .orderBy(*_cols(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumn(name, F.first(col, ignorenulls=True).over(w))


def rolling_mean(df: DataFrame, col: str, order_by, window: int = 5, name: str = "rolling_mean") -> DataFrame:
    """Trailing mean over the last ``window`` rows, null until the window is full.

    The window spans the whole input in one partition, so it is meant for a table that
    is already aggregated to one row per date.
    """
    w = Window.orderBy(*_cols(order_by)).rowsBetween(1 - window, 0)
    return df.withColumn(
        name, F.when(F.count(F.lit(1)).over(w) == window, F.avg(col).over(w).cast("double"))
    )


def argmax_per_group(df: DataFrame, keys, value: str, tie_key: str, cols) -> DataFrame:
    """The row with each group's largest ``value``; ties go to the smallest ``tie_key``.

    Written as a ``max`` over a struct, so partial aggregation runs before the shuffle and
    a group that holds a large share of the rows is reduced map-side.
    """
    keys = _cols(keys)
    cols = [c for c in _cols(cols) if c not in keys]
    best = F.max(
        F.struct(
            F.col(value).alias("_v"),
            (-F.col(tie_key)).alias("_t"),
            *[F.col(c).alias(c) for c in cols],
        )
    ).alias("_best")
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(best)
        .select(*keys, *[F.col("_best")[c].alias(c) for c in cols])
    )


def _block_offsets(totals: DataFrame, order_cols: list, block_size: int) -> DataFrame:
    """Exclusive prefix sums of ``_bt`` over ``totals`` in ``order_cols`` order, as ``_off``.

    The block table can itself be large (one row per block of every group), so it is
    numbered densely with a distributed sort, cut again into blocks of ``block_size``,
    summed locally, and only the second-level table (one row per ``block_size`` blocks)
    goes through a single window.
    """
    from tallyframe.sources.files import with_row_number

    numbered = with_row_number(totals, "_pos", order_by=[F.col(c) for c in order_cols]).withColumn(
        "_b2", F.floor(F.col("_pos") / F.lit(block_size))
    )
    local = numbered.withColumn(
        "_loc",
        F.sum("_bt").over(Window.partitionBy("_b2").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)),
    )
    upper = (
        numbered.groupBy("_b2")
        .agg(F.sum("_bt").alias("_t2"))
        .withColumn("_off2", F.sum("_t2").over(Window.orderBy("_b2").rowsBetween(Window.unboundedPreceding, -1)))
        .drop("_t2")
    )
    zero = F.lit(0).cast(totals.schema["_bt"].dataType)
    return local.join(upper, "_b2", "left").select(
        *order_cols, (F.coalesce("_off2", zero) + F.coalesce("_loc", zero)).alias("_off")
    )


def running_total(
    df: DataFrame,
    value: str,
    order_by,
    position: str,
    name: str = "running_total",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Cumulative sum of ``value`` in the order ``order_by`` (whose last column is the
    integer ``position``); a row with a null value gets null and adds nothing.

    ``order_by[:-1]`` plus ``position // block_size`` form a block. Each block is summed
    locally; the block totals get their starting offsets from :func:`_block_offsets`,
    and the offset is added back with an equi-join on the block.
    """
    order_by = _cols(order_by)
    prefix = order_by[:-1]
    blk = [*prefix, "_blk"]
    keyed = df.withColumn("_blk", F.floor(F.col(position) / F.lit(block_size)))
    local_w = (
        Window.partitionBy(*blk)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = keyed.withColumn("_local", F.sum(F.col(value)).over(local_w))
    totals = keyed.groupBy(*blk).agg(F.coalesce(F.sum(F.col(value)), F.lit(0).cast(local.schema["_local"].dataType)).alias("_bt"))
    offsets = _block_offsets(totals, blk, block_size)
    zero = F.lit(0).cast(local.schema["_local"].dataType)
    return (
        local.join(offsets, blk, "left")
        .withColumn(
            name,
            F.when(
                F.col(value).isNotNull(),
                F.coalesce(F.col("_off"), zero) + F.coalesce(F.col("_local"), zero),
            ).cast(local.schema["_local"].dataType),
        )
        .drop("_blk", "_local", "_off")
    )


def max_before(df: DataFrame, value: str, position: str, name: str = "max_before", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The largest ``value`` over all rows at a smaller ``position`` (null for the first).

    Positions are cut into blocks; a window gives the running maximum inside each block,
    and the block maxima are treated the same way once more, so that the one window over a
    whole table sees a row for every ``block_size`` blocks.
    """
    keyed = df.withColumn("_blk", F.floor(F.col(position) / F.lit(block_size)))
    local = keyed.withColumn(
        "_local",
        F.max(value).over(Window.partitionBy("_blk").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)),
    )
    blocks = (
        keyed.groupBy("_blk")
        .agg(F.max(value).alias("_bmax"))
        .withColumn("_b2", F.floor(F.col("_blk") / F.lit(block_size)))
    )
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    upper = blocks.groupBy("_b2").agg(F.max("_bmax").alias("_m2")).withColumn("_far", F.max("_m2").over(earlier(Window.orderBy("_b2")))).drop("_m2")
    blocks = (
        blocks.withColumn("_near", F.max("_bmax").over(earlier(Window.partitionBy("_b2").orderBy("_blk"))))
        .join(upper, "_b2")
        .select("_blk", F.greatest("_near", "_far").alias("_carry"))
    )
    return (
        local.join(blocks, "_blk", "left")
        .withColumn(name, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_blk", "_local", "_carry")
    )


def fill_sections(
    df: DataFrame,
    is_header: Column,
    carry: dict,
    by: str = "source",
    position: str = "row_no",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Hands values of header rows down to the rows below them.

    Every row gets ``header_row_no``, the position of the nearest header at or above it
    in its ``by`` group (null above the first header), the ``carry`` columns computed on
    that header row, and the flag ``is_header``.

    Blocks of ``block_size`` positions are filled locally with ``last(ignorenulls)``;
    the last header of each block is carried into later blocks of the same group by a
    window over the small block table, so one large sheet is spread over many tasks.
    A header whose carried values are null still starts a new section.
    """
    header = F.when(is_header, F.struct(F.col(position).alias("_p"), *[c.alias(n) for n, c in carry.items()]))
    keyed = df.withColumns(
        {
            "is_header": is_header,
            "_blk": F.floor(F.col(position) / F.lit(block_size)),
            "_h": header,
        }
    )
    local_w = (
        Window.partitionBy(by, "_blk")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = keyed.withColumn("_local", F.last("_h", ignorenulls=True).over(local_w))
    blocks = (
        keyed.groupBy(by, "_blk")
        .agg(F.max("_h").alias("_last"))
        .withColumn(
            "_carry",
            F.last("_last", ignorenulls=True).over(
                Window.partitionBy(by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_last")
    )
    filled = local.join(blocks, [by, "_blk"], "left").withColumn("_f", F.coalesce("_local", "_carry"))
    return filled.withColumns(
        {"header_row_no": F.col("_f._p"), **{n: F.col(f"_f.{n}") for n in carry}}
    ).drop("_blk", "_h", "_local", "_carry", "_f")
