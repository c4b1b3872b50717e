"""Graphs given as tables of links: connected components and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import shared_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (a, b): neighbours of a node move to its smallest neighbour."""
    if large:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a").where(F.col("b") > F.col("a") if large else F.lit(True)).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached. Large and small star steps
    (Kiveris et al.) alternate until nothing changes; the number of rounds grows with the
    logarithm of the longest chain. Each round is checkpointed, so a lost executor costs
    no earlier round. Links of a node to itself or with a null end are ignored.
    """
    shared_dir(links.sparkSession)
    state = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = _star(_star(state, large=True), large=False).checkpoint()
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(state.select("b", "b").distinct())


def pagerank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``node, influence`` of every node in an undirected graph with weighted links.

    ``links`` has ``a, b, weight`` with positive weights and every link in both directions. A
    node passes its influence on in proportion to the weights of its links; all influences add
    up to 1, and each is within the fraction ``tolerance`` of the exact solution.

    Passing on in an undirected graph is symmetric once each influence is divided by the
    node's total weight. That allows Chebyshev's iteration, which needs about a third of the
    rounds that plain repetition does. It also bounds every single error: no value per weight is
    off by more than the largest change that one plain round would still make, divided by
    (1 - damping).

    The links are dealt out once and then stay where they are; a round moves influences only.
    """
    spark = links.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = links.select("a", "b", "weight").repartition(parts, "b").sortWithinPartitions("b").persist()
    nodes = links.groupBy("a").agg(F.sum("weight").cast("double").alias("total")).withColumnRenamed("a", "node").checkpoint()
    count = nodes.count()
    if not count:
        links.unpersist()
        return nodes.select("node", F.col("total").alias("influence"))
    start = (1 - damping) / count
    even = F.lit(1 / count)
    state, factor, first = nodes.select("node", "total", even.alias("now"), even.alias("before")), 1.0, True
    while True:
        passed = links.join(state.select(F.col("node").alias("b"), (F.col("now") / F.col("total")).alias("share")), "b")
        given = passed.groupBy(F.col("a").alias("node")).agg(F.sum(F.col("share") * F.col("weight")).alias("given"))
        plain = state.join(given, "node").withColumn("plain", F.lit(start) + damping * F.col("given")).checkpoint()
        change, least = plain.agg(F.max(F.abs(F.col("plain") - F.col("now")) / F.col("total")), F.min(F.col("plain") / F.col("total"))).first()
        if change / (1 - damping) <= tolerance / 2 * least:
            break
        next_ = F.lit(factor) * (F.col("plain") - F.col("before")) + F.col("before")
        state = plain.select("node", "total", next_.alias("now"), F.col("now").alias("before"))
        factor = 1 / (1 - damping**2 / 2) if first else 1 / (1 - damping**2 * factor / 4)
        first = False
    links.unpersist()
    whole = plain.agg(F.sum("plain")).first()[0]
    return plain.select("node", (F.col("plain") / F.lit(whole)).alias("influence"))
