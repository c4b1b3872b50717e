"""Join operators, including the cumulative as-of join that Spark has no single operator for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_group_aggregate(df: DataFrame, keys, agg, name: str) -> DataFrame:
    """Adds a group aggregate to every row of its group, as a window over the keys."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.withColumn(name, agg.over(Window.partitionBy(*keys)))


def cumulative_asof_join(
    checkpoints: DataFrame,
    events: DataFrame,
    key: str,
    at: str,
    event_at: str,
    value: str,
    total_name: str = "total_to_date",
    count_name: str = "n_to_date",
    count_col: str | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """For every checkpoint row, the sum and count of its key's events dated on or before
    the checkpoint's calendar day.

    Instead of pairing every event with every checkpoint (a range join whose output grows
    with events x checkpoints per key), events are first summed per key and calendar day;
    a map-side partial aggregate shrinks a hot key to one row per day before the shuffle.
    The daily sums and the checkpoints are then unioned and a running sum over each key,
    ordered by day with events before checkpoints of the same day, gives the total at
    every checkpoint. One shuffle on the key feeds that window, and a key holds at most
    one row per day plus its checkpoints there. The result stays hash-partitioned on
    ``key``, so later aggregates and windows on the key need no further shuffle.
    Checkpoints with no event on or before them are dropped, or with ``keep_unmatched``
    kept with 0 and a count of 0. When the events are already
    partial sums, ``count_col`` names the column holding how many events each row stands for.
    """
    daily = (
        events.where(F.col(value).isNotNull())
        .groupBy(F.col(key), F.to_date(F.col(event_at)).alias("_day"))
        .agg(
            F.sum(value).alias("_v"),
            (F.sum(count_col).cast("bigint") if count_col else F.count(F.lit(1))).alias("_n"),
        )
        .withColumn("_kind", F.lit(0))
    )
    value_type = daily.schema["_v"].dataType
    ck = checkpoints.withColumns({"_day": F.to_date(F.col(at)), "_kind": F.lit(1)})
    stacked = ck.unionByName(daily, allowMissingColumns=True)
    running = (
        Window.partitionBy(key)
        .orderBy("_day", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = (
        stacked.withColumns(
            {
                total_name: F.coalesce(F.sum("_v").over(running), F.lit(0).cast(value_type)),
                count_name: F.coalesce(F.sum("_n").over(running), F.lit(0).cast("bigint")),
            }
        )
        .where(F.col("_kind") == 1)
        .drop("_day", "_kind", "_v", "_n")
    )
    return out if keep_unmatched else out.where(F.col(count_name) > 0)


def first_day_reached(
    targets: DataFrame, events: DataFrame, key: str, target: str, event_at: str, value: str, name: str = "reached_on"
) -> DataFrame:
    """For every target row, the first day at whose end its key's running sum of ``value``
    is at least ``target``; null where no day gets there, or for a null target.

    This is an as-of join searched by amount instead of date. Events are summed per key and
    day, which shrinks a hot key before the shuffle, and the running sums are stacked with
    the targets. Sorted by amount, largest first, the days seen up to a target are just the
    days that reach it, so their minimum is the answer, also where refunds let the sum fall
    again. Only daily sums and targets are shuffled by the key, and never paired.
    """
    daily = events.groupBy(key, F.to_date(event_at).alias("_day")).agg(F.sum(value).alias("_amount"))
    so_far = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = daily.select(key, "_day", F.sum("_amount").over(so_far).alias("_amount"))
    stacked = targets.withColumns({"_amount": F.col(target), "_is_target": F.lit(True)}).unionByName(sums, allowMissingColumns=True)
    at_least = Window.partitionBy(key).orderBy(F.desc("_amount")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.when(F.col(target).isNotNull(), F.min("_day").over(at_least))
    return stacked.withColumn(name, reached).where("_is_target").drop("_day", "_amount", "_is_target")
