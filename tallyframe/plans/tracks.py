"""Exploration of a chart-song listing.

The raw listing arrives as exported text: ``streams`` and two comma-grouped counters are
strings. :func:`clean_tracks` repairs them; every report below (profiles, correlations,
distributions, rankings, title words) is one aggregate or top-k over the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.scalars import parse_digits, parse_grouped_int
from tallyframe.operators import quality
from tallyframe.operators.stats import (
    correlation_matrix,
    equal_width_histogram,
    kde,
    multi_value_counts,
    ranked_counts,
    top_k,
    top_k_label_mean,
    top_n_with_other,
    word_collocations,
    word_frequencies,
)
from tallyframe.operators.windows import argmax_per_group
from tallyframe.sources.tables import read_table, write_new_table

# Columns exported as text that hold counts.
TEXT_COUNTS = ("streams", "in_deezer_playlists", "in_shazam_charts")

AUDIO_FEATURES = (
    "danceability_pct", "valence_pct", "energy_pct", "acousticness_pct",
    "instrumentalness_pct", "liveness_pct", "speechiness_pct",
)

RANKING_METRICS = ("in_spotify_playlists", "in_spotify_charts", "streams")

# Title words left out of the word cloud, matched case-sensitively before title-casing.
TITLE_BLOCK_LIST = (
    "Remix", "Feat.", "Taylors", "Version", "Feat", "feat", "Remastered",
    "Bts", "Vol", "Spiderverse", "Soundtrack", "Music", "Edit",
)

_BIGINT = T.LongType()
_TEXT = T.StringType()

RAW_SCHEMA = T.StructType(
    [
        T.StructField("row_no", _BIGINT),
        T.StructField("track_name", _TEXT),
        T.StructField("artists_name", _TEXT),
        T.StructField("artist_count", _BIGINT),
        T.StructField("released_year", _BIGINT),
        T.StructField("released_month", _BIGINT),
        T.StructField("released_day", _BIGINT),
        T.StructField("in_spotify_playlists", _BIGINT),
        T.StructField("in_spotify_charts", _BIGINT),
        T.StructField("streams", _TEXT),
        T.StructField("in_apple_playlists", _BIGINT),
        T.StructField("in_apple_charts", _BIGINT),
        T.StructField("in_deezer_playlists", _TEXT),
        T.StructField("in_deezer_charts", _BIGINT),
        T.StructField("in_shazam_charts", _TEXT),
        T.StructField("bpm", _BIGINT),
        T.StructField("key", _TEXT),
        T.StructField("mode", _TEXT),
        *[T.StructField(f, _BIGINT) for f in AUDIO_FEATURES],
    ]
)


def load_songs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "songs", RAW_SCHEMA)


def non_numeric_audit(raw: DataFrame) -> DataFrame:
    """Cells of the text-typed count columns that do not read as a number."""
    return quality.non_numeric_values(raw, TEXT_COUNTS, "row_no")


def clean_tracks(raw: DataFrame) -> DataFrame:
    """Typed songs: ``streams`` digits parsed, anything else replaced by the mean of the
    parsed values (truncated); the comma-grouped counters parsed, junk becoming null.

    The mean is an uncorrelated scalar subquery: Spark computes it in one aggregate job
    and inlines the value, so no join or single-partition window touches the rows.
    """
    parsed = parse_digits(F.col("streams"))
    mean = (
        raw.select(parsed.alias("_parsed"))
        .agg(F.expr("sum(CAST(_parsed AS DECIMAL(38,0))) div count(_parsed)").alias("_mean"))
        .scalar()
    )
    return raw.withColumns(
        {
            "streams": F.coalesce(parsed, mean),
            "in_deezer_playlists": parse_grouped_int(F.col("in_deezer_playlists")),
            "in_shazam_charts": parse_grouped_int(F.col("in_shazam_charts")),
        }
    )


def numeric_columns(tracks: DataFrame, exclude=("row_no",)) -> list[str]:
    return [f.name for f in tracks.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def correlations(tracks: DataFrame) -> DataFrame:
    return correlation_matrix(tracks, numeric_columns(tracks))


def feature_histograms(tracks: DataFrame, bins: int = 30, tempo_bins: int = 14) -> DataFrame:
    spec = {f: bins for f in AUDIO_FEATURES}
    spec["bpm"] = tempo_bins
    return equal_width_histogram(tracks, spec)


def feature_density(tracks: DataFrame, grid: int = 200, bins: int = 30) -> DataFrame:
    return kde(tracks, AUDIO_FEATURES, grid, bins)


def _attribute_counts(df: DataFrame, attributes=("key", "mode")) -> DataFrame:
    """Rows per non-null value of each attribute, in one pass over (attribute, value) cells."""
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
    return (
        df.select(cells.alias("_c"))
        .select("_c.attribute", "_c.value")
        .where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def key_mode_distribution(tracks: DataFrame, top: int | None = None) -> DataFrame:
    """Songs per key and per mode; with ``top``, among the most streamed songs only."""
    rows = tracks.select("row_no", "streams", "key", "mode")
    if top is not None:
        rows = top_k(rows, "streams", top, "row_no")
    return _attribute_counts(rows)


def artist_track_counts(tracks: DataFrame, top: int = 25) -> DataFrame:
    """Songs per credited artist (every collaborator counts), the ``top`` most credited."""
    return multi_value_counts(tracks, "artists_name", ",", top, name="artist").select(
        "artist", F.col("n").alias("n_tracks"), F.col("rank").cast("int")
    )


def _top_label_means(tracks: DataFrame, label: str, out_label: str, k: int, metrics=RANKING_METRICS) -> DataFrame:
    parts = [
        top_k_label_mean(tracks, label, m, k, "row_no").select(
            F.lit(m).alias("metric"), F.col(label).alias(out_label), "mean_value", "n_rows"
        )
        for m in metrics
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_artists(tracks: DataFrame, k: int = 10, metrics=RANKING_METRICS) -> DataFrame:
    """Artist labels (as stored, not split) of the top ``k`` songs per ranking metric."""
    return _top_label_means(tracks, "artists_name", "artist_label", k, metrics)


def top_tracks(tracks: DataFrame, k: int = 10, metrics=RANKING_METRICS) -> DataFrame:
    """Titles of the top ``k`` songs per ranking metric."""
    return _top_label_means(tracks, "track_name", "track_name", k, metrics)


def release_calendar(tracks: DataFrame, top: int = 14) -> DataFrame:
    """The ``top`` most frequent release years, months and days of month."""
    parts = ("released_year", "released_month", "released_day")
    cells = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("value")) for p in parts]))
    counts = (
        tracks.select(cells.alias("_c"))
        .select("_c.part", "_c.value")
        .where(F.col("value").isNotNull())
        .groupBy("part", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ranked_counts(counts, "value", "n", top, by="part").withColumn("rank", F.col("rank").cast("int"))


def oldest_tracks(tracks: DataFrame, before: int = 1960) -> DataFrame:
    return tracks.where(F.col("released_year") < before).select("row_no", "released_year", "artists_name", "track_name")


def largest_collaborations(tracks: DataFrame, k: int = 13) -> DataFrame:
    return top_k(tracks.select("row_no", "track_name", "artists_name", "artist_count"), "artist_count", k, "row_no")


def top_track_per_year(tracks: DataFrame) -> DataFrame:
    return argmax_per_group(tracks, "released_year", "streams", "row_no", ["row_no", "track_name", "streams"])


def title_words(tracks: DataFrame, top: int = 200, block_list=TITLE_BLOCK_LIST) -> DataFrame:
    return word_frequencies(tracks, "track_name", block_list, top)


def title_collocations(tracks: DataFrame, threshold: float = 30.0, block_list=TITLE_BLOCK_LIST) -> DataFrame:
    """Adjacent title word pairs strong enough (log-likelihood ratio above ``threshold``)
    to be shown as phrases in the word cloud."""
    return word_collocations(tracks, "track_name", block_list, threshold)


def artist_count_shares(tracks: DataFrame, n: int = 3) -> DataFrame:
    return top_n_with_other(tracks, "artist_count", n)


def yearly_trends(tracks: DataFrame) -> DataFrame:
    return tracks.groupBy("released_year").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg("streams").alias("mean_streams"),
        F.avg("danceability_pct").alias("mean_danceability"),
        F.avg("energy_pct").alias("mean_energy"),
    )


# ---------------------------------------------------------------- jobs over a folder


def _tracks(spark: SparkSession, folder: str) -> DataFrame:
    return clean_tracks(load_songs(spark, folder))


def clean_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the non-numeric audit and the clean song table; returns the clean table.

    The two writes are independent jobs and are submitted together.
    """
    from concurrent.futures import ThreadPoolExecutor

    raw = load_songs(spark, folder)
    with ThreadPoolExecutor(max_workers=2) as pool:
        audit = pool.submit(write_new_table, non_numeric_audit(raw), "track_non_numeric_audit")
        clean = pool.submit(write_new_table, clean_tracks(raw), "tracks")
        audit.result()
        return clean.result()


def non_numeric_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return non_numeric_audit(load_songs(spark, folder))


def null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw listing."""
    return quality.null_counts(load_songs(spark, folder))


def duplicate_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Songs listed again, equal in every column but the position."""
    return quality.duplicate_count(load_songs(spark, folder), exclude=("row_no",))


def table_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count and non-null count per column of the raw listing."""
    return quality.table_overview(load_songs(spark, folder))


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column profile of the clean songs: class, distinct values, range, mean, spread, nulls."""
    return quality.column_profile(_tracks(spark, folder), "released", exclude=("row_no",))


def correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric song columns."""
    return correlations(_tracks(spark, folder))


def feature_histograms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histograms of the audio features (30 bins) and tempo (14 bins)."""
    return feature_histograms(_tracks(spark, folder))


def feature_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed density of each audio feature on the scale of its 30-bin histogram."""
    return feature_density(_tracks(spark, folder))


def key_mode_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return key_mode_distribution(_tracks(spark, folder))


def key_mode_top_streamed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Songs per key and per mode among the 30 most streamed."""
    return key_mode_distribution(_tracks(spark, folder), top=30)


def artist_track_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return artist_track_counts(_tracks(spark, folder))


def top_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_artists(_tracks(spark, folder))


def top_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_tracks(_tracks(spark, folder))


def release_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return release_calendar(_tracks(spark, folder))


def oldest_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Songs released before 1960."""
    return oldest_tracks(_tracks(spark, folder))


def largest_collaborations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 songs with the most credited artists."""
    return largest_collaborations(_tracks(spark, folder))


def top_track_per_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most streamed song of each release year."""
    return top_track_per_year(_tracks(spark, folder))


def title_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 commonest title words, the counts behind the word cloud."""
    return title_words(_tracks(spark, folder))


def title_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_collocations(_tracks(spark, folder))


def artist_count_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of songs by number of credited artists: the three commonest counts and the rest."""
    return artist_count_shares(_tracks(spark, folder))


def yearly_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean streams, danceability and energy per release year."""
    return yearly_trends(_tracks(spark, folder))
