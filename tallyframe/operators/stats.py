"""Aggregations, distributions and rankings.

Aggregates are written so that Spark can combine them map-side (partial aggregation)
before any shuffle. Small helper tables (histogram grids, per-column statistics) have a
size fixed by their parameters, not by the data, which is what makes broadcasting them
safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.scalars import clean_words, split_list


def value_counts(df: DataFrame, col: str, name: str = "n", top: int | None = None) -> DataFrame:
    """Rows per non-null value; with ``top``, the most frequent values only (ties to the
    smaller value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return counts if top is None else counts.orderBy(F.desc(name), F.asc(col)).limit(top)


def top_k(df: DataFrame, col: str, k: int, tie_key: str) -> DataFrame:
    """The ``k`` rows with the largest ``col``, ties to the smaller ``tie_key``.

    Planned as a per-partition top-k followed by one small merge (TakeOrderedAndProject).
    """
    return df.orderBy(F.desc_nulls_last(col), F.asc(tie_key)).limit(k)


def top_k_label_mean(df: DataFrame, label: str, metric: str, k: int, tie_key: str) -> DataFrame:
    """Takes the top ``k`` rows by ``metric`` and averages rows sharing a label."""
    return (
        top_k(df.select(label, metric, tie_key), metric, k, tie_key)
        .groupBy(label)
        .agg(F.avg(F.col(metric).cast("double")).alias("mean_value"), F.count(F.lit(1)).alias("n_rows"))
    )


def ranked_counts(counts: DataFrame, value: str, count: str, top: int, by=None, rank: str = "rank") -> DataFrame:
    """Keeps the ``top`` largest counts (per ``by`` group), ties to the smaller value.

    Without groups a distributed top-k keeps ``top`` rows before they are numbered; per
    group the window runs over distinct values (one row per value), not raw rows.
    """
    order = [F.desc(count), F.asc(value)]
    if by:
        w = Window.partitionBy(by).orderBy(*order)
        return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= top)
    kept = counts.orderBy(*order).limit(top)
    return kept.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_n_with_other(df: DataFrame, col: str, n: int = 3, other: str = "other") -> DataFrame:
    """The ``n`` most frequent values under their own decimal label, every other row
    under ``other`` (present only when it has rows), and each label's share of rows.

    A distributed top-k picks the ``n`` values; that ``n``-row table is broadcast to
    relabel the counts, which are then regrouped into at most ``n + 1`` labels.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = (
        counts.orderBy(F.desc("n"), F.asc_nulls_last(col))
        .limit(n)
        .select(F.col(col).alias("_top"), F.lit(True).alias("_is_top"))
    )
    labelled = counts.join(F.broadcast(top), counts[col].eqNullSafe(top["_top"]), "left").withColumn(
        "label", F.when(F.col("_is_top"), F.col(col).cast("string")).otherwise(F.lit(other))
    )
    grouped = labelled.groupBy("label").agg(F.sum("n").alias("n"))
    return grouped.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy())).select(
        "label", F.col("n").cast("bigint").alias("n"), F.col("share").cast("double").alias("share")
    )


def multi_value_counts(df: DataFrame, col: str, sep: str = ",", top: int = 25, name: str = "item") -> DataFrame:
    """Counts the items of a delimited list column and ranks the ``top`` most frequent."""
    items = df.select(F.explode(split_list(col, sep)).alias(name))
    counts = items.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    return ranked_counts(counts, name, "n", top)


def word_frequencies(df: DataFrame, col: str, block_list=(), top: int = 200) -> DataFrame:
    """Word counts of a text column for a word cloud.

    Words come from :func:`clean_words`. A word ending in ``s`` (not ``ss``) whose form
    without the ``s`` also occurs is counted under that form. The text is read once: the
    word counts (one row per distinct word) are grouped again by the singular key (the
    word without its final ``s`` for plural candidates, else the word itself); a group
    holding the key word itself folds its plural into it, otherwise the plural keeps its
    own spelling.
    """
    words = df.select(F.explode(clean_words(col, block_list)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    plural = F.col("word").endswith("s") & ~F.col("word").endswith("ss")
    key = F.when(plural, F.expr("substring(word, 1, length(word) - 1)")).otherwise(F.col("word"))
    grouped = (
        counts.withColumn("_key", key)
        .groupBy("_key")
        .agg(
            F.sum(F.when(F.col("word") == F.col("_key"), F.col("n"))).alias("_own"),
            F.sum(F.when(F.col("word") != F.col("_key"), F.col("n"))).alias("_plural"),
        )
    )
    has_own = F.col("_own").isNotNull()
    folded = grouped.select(
        F.when(has_own, F.col("_key")).otherwise(F.concat(F.col("_key"), F.lit("s"))).alias("word"),
        F.when(has_own, F.col("_own") + F.coalesce("_plural", F.lit(0))).otherwise(F.col("_plural")).cast("bigint").alias("n"),
    )
    return folded.orderBy(F.desc("n"), F.asc("word")).limit(top)


def _log_likelihood(k: Column, n: Column, x: Column) -> Column:
    """Binomial log-likelihood k*log(x) + (n-k)*log(1-x), with 0*log(0) taken as 0."""
    return F.when(k > 0, k * F.log(x)).otherwise(F.lit(0.0)) + F.when(n - k > 0, (n - k) * F.log(1 - x)).otherwise(
        F.lit(0.0)
    )


def word_collocations(df: DataFrame, col: str, block_list=(), threshold: float = 30.0) -> DataFrame:
    """Adjacent word pairs of a text column scored by Dunning's log-likelihood ratio
    (G^2 = 2 * (log L(H1) - log L(H0)) for "the second word depends on the first").

    Words come from :func:`clean_words`; pairs never span two texts. Pair counts, word
    counts and the total word count are aggregates, joined on the words of each pair;
    pairs scoring above ``threshold`` are returned with their count and score.
    """
    words = df.select(clean_words(col, block_list).alias("_w"))
    pairs = words.select(
        F.explode(
            F.arrays_zip(
                F.slice("_w", 1, F.greatest(F.size("_w") - 1, F.lit(0))).alias("first"),
                F.slice("_w", 2, F.greatest(F.size("_w") - 1, F.lit(0))).alias("second"),
            )
        ).alias("_p")
    ).select("_p.first", "_p.second")
    pair_counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    unigrams = words.select(F.explode("_w").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    total_words = unigrams.agg(F.sum("c").cast("double")).scalar()
    c1 = unigrams.select(F.col("word").alias("first"), F.col("c").cast("double").alias("c1"))
    c2 = unigrams.select(F.col("word").alias("second"), F.col("c").cast("double").alias("c2"))
    scored = (
        pair_counts.join(c1, "first")
        .join(c2, "second")
        .withColumns({"c12": F.col("n").cast("double"), "_total": total_words})
    )
    total = F.col("_total")
    p = F.col("c2") / total
    p1 = F.col("c12") / F.col("c1")
    p2 = F.try_divide(F.col("c2") - F.col("c12"), total - F.col("c1"))
    k2, n2 = F.col("c2") - F.col("c12"), total - F.col("c1")
    g2 = 2 * (
        _log_likelihood(F.col("c12"), F.col("c1"), p1)
        + _log_likelihood(k2, n2, p2)
        - _log_likelihood(F.col("c12"), F.col("c1"), p)
        - _log_likelihood(k2, n2, p)
    )
    return (
        scored.withColumn("score", F.coalesce(g2, F.lit(0.0)))
        .where(F.col("score") > F.lit(threshold))
        .select(F.concat_ws(" ", "first", "second").alias("phrase"), "first", "second", F.col("n").cast("bigint").alias("n"), "score")
    )


def exact_quantiles(df: DataFrame, col: str, probs, by: str, names=None, extra=None) -> DataFrame:
    """Exact quantiles of ``col`` per ``by`` group, interpolating linearly between order
    statistics (position ``p * (n - 1)`` of the sorted values), one column per prob.

    No task holds a whole group: the values are range-sorted by (group, value), every row
    gets its dense position from per-partition counts, and an equi-join on position picks
    only the two order statistics around each target (a table of at most two rows per
    group and prob; AQE broadcasts it when its measured size allows).
    ``extra`` maps output names to aggregates over ``col`` (as ``F.col(col)``) computed in
    the same per-group pass, such as the mean.
    """
    from tallyframe.sources.files import with_row_number

    probs = list(probs)
    names = list(names) if names is not None else [f"q{int(round(p * 100)):02d}" for p in probs]
    extra = dict(extra or {})
    values = df.where(F.col(col).isNotNull()).select(F.col(by), F.col(col), F.col(col).cast("double").alias("_v"))
    ranked = with_row_number(values, "_pos", order_by=[F.col(by).asc_nulls_first(), F.col("_v")])
    groups = ranked.groupBy(by).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"), *[a.alias(n) for n, a in extra.items()]
    )
    targets = groups.select(
        by,
        "_start",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("_i"), (F.lit(p) * (F.col("_n") - 1)).alias("_at")) for i, p in enumerate(probs)])
        ).alias("_t"),
        "_n",
    ).select(by, "_start", "_n", "_t._i", "_t._at")
    ends = targets.select(
        by, "_i", "_at",
        F.explode(
            F.array(
                (F.col("_start") + F.floor("_at")).cast("long"),
                (F.col("_start") + F.least(F.ceil("_at"), F.col("_n") - 1)).cast("long"),
            )
        ).alias("_pos"),
        (F.col("_start") + F.floor("_at")).cast("long").alias("_lo_pos"),
    ).distinct()
    picked = (
        ranked.select("_pos", "_v")
        .join(ends, "_pos")
        .groupBy(by, "_i", "_at")
        .agg(
            F.max(F.when(F.col("_pos") == F.col("_lo_pos"), F.col("_v"))).alias("_lo"),
            F.max(F.when(F.col("_pos") != F.col("_lo_pos"), F.col("_v"))).alias("_hi"),
        )
        .withColumn("_hi", F.coalesce("_hi", "_lo"))
        .withColumn("_q", F.col("_lo") + (F.col("_at") - F.floor("_at")) * (F.col("_hi") - F.col("_lo")))
    )
    wide = picked.groupBy(by).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)]
    )
    if not extra:
        return wide
    return groups.select(by, *extra).join(wide, by).select(by, *extra, *names)


def fill_integer_range(counts: DataFrame, col: str, fill: dict) -> DataFrame:
    """One row per integer from the smallest to the largest ``col``, missing ones filled.

    The range comes from one global aggregate (partial per task), is expanded into a grid
    of integers and joined back to ``counts`` on the value; nothing is gathered into a
    single task beyond the one-row range.
    """
    col_type = counts.schema[col].dataType
    span = counts.agg(F.min(col).cast("long").alias("_lo"), F.max(col).cast("long").alias("_hi"))
    grid = (
        span.where(F.col("_lo").isNotNull())
        .select(F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("_v"))
        .select(F.col("_v").cast(col_type).alias(col))
    )
    others = [c for c in counts.columns if c != col]
    return grid.join(counts, col, "left").select(
        col, *[F.coalesce(F.col(c), F.lit(fill[c]).cast(counts.schema[c].dataType)).alias(c) for c in others]
    )


def fixed_bins(df: DataFrame, col: str, start, step, n_bins: int, by: str, edge_type=T.DoubleType()) -> DataFrame:
    """Counts of ``col`` in ``n_bins`` bins ``[start + i*step, start + (i+1)*step)``, the
    last closed at its end; values outside are left out. One row per ``by`` value and
    bin, zeros included.

    One aggregate per ``by`` value computes every bin's count at once, so the bins with
    no value appear without a second pass or a join.
    """
    end = start + step * n_bins
    v = F.col(col)
    inside = v.isNotNull() & (v >= F.lit(start)) & (v <= F.lit(end))
    idx = F.when(inside, F.least(F.floor((v - F.lit(start)) / F.lit(step)), F.lit(n_bins - 1)).cast("int"))
    per_by = df.select(by, idx.alias("_bin")).groupBy(by).agg(
        F.array(*[F.count_if(F.col("_bin") == i) for i in range(n_bins)]).alias("_counts")
    )
    return per_by.select(by, F.posexplode("_counts").alias("_bin", "n")).select(
        by,
        (F.lit(start) + F.col("_bin") * F.lit(step)).cast(edge_type).alias("bin_start"),
        (F.lit(start) + (F.col("_bin") + 1) * F.lit(step)).cast(edge_type).alias("bin_end"),
        F.col("n").cast("bigint").alias("n"),
    )


def histogram_edges(df: DataFrame, col: str, start, stop, step, by: str | None = None, edge_type=T.DoubleType()) -> DataFrame:
    """Counts in the fixed bins ``start, start + step, ..., stop`` (the last closed), per
    ``by`` group when given; values outside are left out, empty bins are kept."""
    n_bins = int(round((stop - start) / step))
    if by:
        return fixed_bins(df, col, start, step, n_bins, by, edge_type)
    out = fixed_bins(df.withColumn("_all", F.lit(0)), col, start, step, n_bins, "_all", edge_type)
    return out.drop("_all")


def histogram(df: DataFrame, cols, bins: int) -> DataFrame:
    """Equal-width histograms of several columns with the same number of bins."""
    return equal_width_histogram(df, {c: bins for c in cols})


def _long_form(df: DataFrame, cols) -> DataFrame:
    """(feature, value) rows for the given columns, nulls left out."""
    structs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]
    return (
        df.select(F.explode(F.array(*structs)).alias("_fv"))
        .select("_fv.feature", "_fv.value")
        .where(F.col("value").isNotNull())
    )


def _feature_stats(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.stddev_samp("value").alias("_s"),
    )


def equal_width_histogram(df: DataFrame, bins: dict) -> DataFrame:
    """Per column, ``bins[column]`` equal-width bins from its minimum to its maximum
    (from min-0.5 to max+0.5 when they are equal); bin i is ``[start, end)``, the last
    closed. One row per column and bin, zeros included.

    Edges are ``lo + i * width``, and a value is put in the bin whose edges enclose it,
    so rounding in the division cannot move a value across an edge.
    """
    long = _long_form(df, list(bins))
    spec = df.sparkSession.createDataFrame([(k, int(b)) for k, b in bins.items()], "feature string, _bins int")
    stats = (
        _feature_stats(long)
        .join(F.broadcast(spec), "feature")
        .withColumns(
            {
                "_lo2": F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")),
                "_hi2": F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")),
            }
        )
        .withColumn("_w", (F.col("_hi2") - F.col("_lo2")) / F.col("_bins"))
        .select("feature", "_bins", F.col("_lo2").alias("_lo"), F.col("_hi2").alias("_hi"), "_w")
    )

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("_bins"), F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_w"))

    guess = F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int"), F.col("_bins") - 1)
    placed = (
        long.join(F.broadcast(stats), "feature")
        .withColumn("_g", guess)
        .withColumn(
            "_bin",
            F.when(F.col("value") < edge(F.col("_g")), F.col("_g") - 1)
            .when((F.col("value") >= edge(F.col("_g") + 1)) & (F.col("_g") < F.col("_bins") - 1), F.col("_g") + 1)
            .otherwise(F.col("_g")),
        )
        .groupBy("feature", "_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = stats.select("feature", "_lo", "_hi", "_w", "_bins", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("_bin"))
    return grid.join(placed, ["feature", "_bin"], "left").select(
        "feature",
        F.col("_bin").alias("bin"),
        edge(F.col("_bin")).alias("bin_start"),
        edge(F.col("_bin") + 1).alias("bin_end"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def kde(df: DataFrame, cols, grid: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of each column on ``grid`` points from min to max, with
    Scott's bandwidth ``std * n^(-1/5)``, scaled to the counts of a ``bins``-bin histogram.

    Values are first counted per distinct value, so the kernel sum costs distinct values
    x grid points, not rows x grid points; the grid (``grid`` rows per column) is
    broadcast, so the value counts are not shuffled on the column name.
    """
    long = _long_form(df, list(cols))
    stats = _feature_stats(long).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
    points = stats.select(
        "feature", "_lo", "_hi", "_h", F.posexplode(F.array_repeat(F.lit(0), grid)).alias("grid_index", "_z")
    ).withColumn(
        "x",
        F.when(F.col("grid_index") == grid - 1, F.col("_hi")).otherwise(
            F.col("_lo") + F.col("grid_index") * (F.col("_hi") - F.col("_lo")) / F.lit(grid - 1)
        ),
    )
    distinct_values = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    h = F.when(F.col("_h") > 0, F.col("_h"))
    kernel = F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2 * h * h)) / (h * F.lit(math.sqrt(2 * math.pi)))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return (
        distinct_values.join(F.broadcast(points), "feature")
        .groupBy("feature", "grid_index", "x", "_h", "_lo", "_hi")
        .agg(F.sum(F.col("_c") * kernel).alias("_k"))
        .select(
            "feature",
            F.col("grid_index").cast("int"),
            "x",
            F.when((F.col("_h") > 0), F.col("_k") * width).alias("density"),
        )
    )


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson r for every ordered pair of columns, on the rows where both are non-null;
    null for fewer than two such rows or a column constant over them.

    One pass over the data: every task turns its Arrow batches into centred co-moments
    for all pairs at once (matrix products on values shifted by the batch's means,
    batches merged with the parallel update of Chan et al.) and emits one row per pair.
    Spark then merges the tasks' partial moments exactly, adding each task's moments plus
    its offset from the pooled mean. The partial table is read once: the
    pooled means come from a window on the pair and the sums from an aggregate on the
    same partitioning.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    k = len(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
    ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")

    def partial_moments(batches):
        shape = (k, k)
        n, ma, mb = np.zeros(shape), np.zeros(shape), np.zeros(shape)
        m2a, m2b, cab = np.zeros(shape), np.zeros(shape), np.zeros(shape)
        lo, hi = np.full(shape, np.inf), np.full(shape, -np.inf)
        for batch in batches:
            if batch.empty:
                continue
            x = batch.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            m = present.astype(float)
            counts = present.sum(axis=0)
            shift = np.where(counts > 0, np.nansum(np.where(present, x, 0.0), axis=0) / np.maximum(counts, 1), 0.0)
            y = np.where(present, x - shift, 0.0)
            bn = m.T @ m
            s = y.T @ m
            q = (y * y).T @ m
            p = y.T @ y
            with np.errstate(divide="ignore", invalid="ignore"):
                safe = np.where(bn > 0, bn, 1.0)
                bma = s / safe
                bmb = s.T / safe
                bm2a = q - s * s / safe
                bm2b = q.T - s.T * s.T / safe
                bcab = p - s * s.T / safe
            bma = bma + shift[:, None]
            bmb = bmb + shift[None, :]
            total = n + bn
            w = np.where(total > 0, bn / np.where(total > 0, total, 1.0), 0.0)
            da, db = bma - ma, bmb - mb
            cross = n * w
            ma = np.where(bn > 0, ma + da * w, ma)
            mb = np.where(bn > 0, mb + db * w, mb)
            m2a = np.where(bn > 0, m2a + bm2a + da * da * cross, m2a)
            m2b = np.where(bn > 0, m2b + bm2b + db * db * cross, m2b)
            cab = np.where(bn > 0, cab + bcab + da * db * cross, cab)
            n = total
            for b in range(k):
                rows = present[:, b]
                if rows.any():
                    sub = x[rows]
                    lo[:, b] = np.fmin(lo[:, b], np.min(np.where(np.isnan(sub), np.inf, sub), axis=0))
                    hi[:, b] = np.fmax(hi[:, b], np.max(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        if n.any():
            yield pd.DataFrame(
                {
                    "i": ii.ravel(), "j": jj.ravel(), "n": n.ravel(), "ma": ma.ravel(), "mb": mb.ravel(),
                    "m2a": m2a.ravel(), "m2b": m2b.ravel(), "cab": cab.ravel(),
                    "lo_a": lo.ravel(), "hi_a": hi.ravel(), "lo_b": lo.T.ravel(), "hi_b": hi.T.ravel(),
                }
            ).query("n > 0")

    schema = (
        "i long, j long, n double, ma double, mb double, m2a double, m2b double, cab double, "
        "lo_a double, hi_a double, lo_b double, hi_b double"
    )
    partials = values.mapInPandas(partial_moments, schema)
    pair = Window.partitionBy("i", "j")
    pooled = partials.withColumns(
        {
            "_ma": F.sum(F.col("n") * F.col("ma")).over(pair) / F.sum("n").over(pair),
            "_mb": F.sum(F.col("n") * F.col("mb")).over(pair) / F.sum("n").over(pair),
        }
    )
    da = F.col("ma") - F.col("_ma")
    db = F.col("mb") - F.col("_mb")
    merged = pooled.groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("m2a") + F.col("n") * da * da).alias("sxx"),
        F.sum(F.col("m2b") + F.col("n") * db * db).alias("syy"),
        F.sum(F.col("cab") + F.col("n") * da * db).alias("sxy"),
        (F.max("hi_a") > F.min("lo_a")).alias("_a_varies"),
        (F.max("hi_b") > F.min("lo_b")).alias("_b_varies"),
    )
    full = df.sparkSession.range(k * k).select(
        (F.col("id") / k).cast("long").alias("i"), (F.col("id") % k).alias("j")
    )
    paired = full.join(merged, ["i", "j"], "left")
    valid = (F.col("n") >= 2) & F.col("_a_varies") & F.col("_b_varies") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.least(F.greatest(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")), F.lit(-1.0)), F.lit(1.0))
    )
    names = F.array(*[F.lit(c) for c in cols])
    return paired.select(
        F.element_at(names, F.col("i").cast("int") + 1).alias("col_a"),
        F.element_at(names, F.col("j").cast("int") + 1).alias("col_b"),
        F.when(valid, r).alias("r"),
    )
