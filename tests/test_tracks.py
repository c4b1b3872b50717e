import os

import pytest

from tallyframe.plans import tracks
from tallyframe.plans import tracks_sql as q
from tests.oracle import assert_same_rows, duckdb_rows

ORACLE_PAIRS = [
    (tracks.clean_tracks_job, q.TRACK_CLEAN_SQL),
    (tracks.non_numeric_audit_job, q.NON_NUMERIC_AUDIT_SQL),
    (tracks.null_counts_job, q.TRACK_NULL_COUNTS_SQL),
    (tracks.table_overview_job, q.TRACK_TABLE_OVERVIEW_SQL),
    (tracks.duplicate_count_job, q.TRACK_DUPLICATE_COUNT_SQL),
    (tracks.column_profile_job, q.TRACK_COLUMN_PROFILE_SQL),
    (tracks.correlations_job, q.TRACK_CORRELATIONS_SQL),
    (tracks.feature_histograms_job, q.FEATURE_HISTOGRAMS_SQL),
    (tracks.feature_density_job, q.FEATURE_DENSITY_SQL),
    (tracks.key_mode_distribution_job, q.KEY_MODE_DISTRIBUTION_SQL),
    (tracks.key_mode_top_streamed_job, q.KEY_MODE_TOP_STREAMED_SQL),
    (tracks.artist_track_counts_job, q.ARTIST_TRACK_COUNTS_SQL),
    (tracks.top_artists_job, q.TOP_ARTISTS_SQL),
    (tracks.top_tracks_job, q.TOP_TRACKS_SQL),
    (tracks.release_calendar_job, q.RELEASE_CALENDAR_SQL),
    (tracks.oldest_tracks_job, q.OLDEST_TRACKS_SQL),
    (tracks.largest_collaborations_job, q.LARGEST_COLLABORATIONS_SQL),
    (tracks.top_track_per_year_job, q.TOP_TRACK_PER_YEAR_SQL),
    (tracks.title_words_job, q.TITLE_WORDS_SQL),
    (tracks.artist_count_shares_job, q.ARTIST_COUNT_SHARES_SQL),
    (tracks.yearly_trends_job, q.YEARLY_TRENDS_SQL),
    (tracks.title_collocations_job, q.TITLE_COLLOCATIONS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_PAIRS, ids=[j.__name__ for j, _ in ORACLE_PAIRS])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), rel=1e-7, abs_tol=1e-7)


def test_collocations_find_a_fixed_phrase(spark):
    from tallyframe.operators.stats import word_collocations

    titles = [("Blue Moon",)] * 40 + [("Red Sun",), ("Moon Red",), ("Sun Blue",)] * 3 + [("Green Tree",)]
    df = spark.createDataFrame(titles, "t string")
    got = {r["phrase"]: r["n"] for r in word_collocations(df, "t", threshold=30).collect()}
    assert got == {"Blue Moon": 40}


def test_reports_ignore_partitioning(spark, sf001):
    raw = tracks.load_songs(spark, sf001)
    for report in (tracks.top_track_per_year, tracks.title_words, tracks.key_mode_distribution):
        base = sorted(tuple(r) for r in report(tracks.clean_tracks(raw)).collect())
        shuffled = report(tracks.clean_tracks(raw.repartition(9)))
        assert sorted(tuple(r) for r in shuffled.collect()) == base


def _songs(spark):
    """Made-up songs: a corrupt stream count, comma-grouped and missing chart ranks, a
    tie for a year's top song and titles with punctuation and accents."""
    base = dict(artist_count=1, released_month=1, released_day=1, in_spotify_playlists=1, in_spotify_charts=0,
                in_apple_playlists=0, in_apple_charts=0, in_deezer_playlists="0", in_deezer_charts=0, bpm=100,
                mode="Major", danceability_pct=50, valence_pct=50, energy_pct=50, acousticness_pct=0,
                instrumentalness_pct=0, liveness_pct=10, speechiness_pct=5)
    rows = [
        dict(base, row_no=0, track_name="Blue Sky (feat. Bo)", artists_name="Al, Bo", released_year=2022, streams="100", in_shazam_charts="5", key="C#"),
        dict(base, row_no=1, track_name="Blue-Moon Remix", artists_name="Al", released_year=2022, streams="100", in_shazam_charts=None, key=None),
        dict(base, row_no=2, track_name="blue REMIX", artists_name="Cy", released_year=1958, streams="BPM110", in_shazam_charts="1,200", key="C#"),
        dict(base, row_no=3, track_name="Café 2", artists_name="Al,Cy , Di", released_year=2021, streams="51", in_shazam_charts="0", key="A"),
    ]
    return spark.createDataFrame([tuple(r[f] for f in tracks.RAW_SCHEMA.fieldNames()) for r in rows], tracks.RAW_SCHEMA)


def test_small_listing(spark):
    raw = _songs(spark)
    audit = {(r["row_no"], r["column_name"]) for r in tracks.non_numeric_audit(raw).collect()}
    assert audit == {(2, "streams"), (2, "in_shazam_charts")}
    clean = {r["row_no"]: r for r in tracks.clean_tracks(raw).collect()}
    assert clean[2]["streams"] == 83 and clean[2]["in_shazam_charts"] == 1200
    assert clean[1]["in_shazam_charts"] is None
    from tallyframe.operators.quality import column_profile

    prof = {r["column_name"]: r for r in column_profile(tracks.clean_tracks(raw), exclude=("row_no",)).collect()}
    assert (prof["key"]["n_unique"], prof["key"]["n_missing"]) == (3, 1)
    assert prof["released_year"]["kind"] == "qualitative" and prof["bpm"]["kind"] == "quantitative"
    t = tracks.clean_tracks(raw)
    keys = {(r["attribute"], r["value"]): r["n"] for r in tracks.key_mode_distribution(t).collect()}
    assert keys == {("key", "C#"): 2, ("key", "A"): 1, ("mode", "Major"): 4}
    artists = {r["artist"]: r["n_tracks"] for r in tracks.artist_track_counts(t).collect()}
    assert artists == {"Al": 3, "Cy": 2, "Bo": 1, "Di": 1}
    top = {r["released_year"]: r["row_no"] for r in tracks.top_track_per_year(t).collect()}
    assert top == {1958: 2, 2021: 3, 2022: 0}
    words = {r["word"]: r["n"] for r in tracks.title_words(t, block_list=()).collect()}
    assert words == {"Blue": 2, "Bluemoon": 1, "Bo": 1, "Caf": 1, "Feat": 1, "Remix": 2, "Sky": 1}


def test_rankings_and_trends_of_the_small_listing(spark):
    t = tracks.clean_tracks(_songs(spark))
    assert [tuple(r) for r in tracks.oldest_tracks(t).collect()] == [(2, 1958, "Cy", "blue REMIX")]
    assert [r["row_no"] for r in tracks.largest_collaborations(t, k=2).collect()] == [0, 1]
    trends = {r["released_year"]: (r["n_tracks"], r["mean_streams"], r["mean_energy"]) for r in tracks.yearly_trends(t).collect()}
    assert trends == {1958: (1, 83.0, 50.0), 2021: (1, 51.0, 50.0), 2022: (2, 100.0, 50.0)}
    calendar = {(r["part"], r["value"]): (r["n"], r["rank"]) for r in tracks.release_calendar(t, top=2).collect()}
    assert calendar == {("released_year", 2022): (2, 1), ("released_year", 1958): (1, 2), ("released_month", 1): (4, 1), ("released_day", 1): (4, 1)}
    artists = {r["artist_label"]: (r["mean_value"], r["n_rows"]) for r in tracks.top_artists(t, k=3, metrics=("streams",)).collect()}
    assert artists == {"Al, Bo": (100.0, 1), "Al": (100.0, 1), "Cy": (83.0, 1)}
    titles = {r["track_name"] for r in tracks.top_tracks(t, k=1, metrics=("streams",)).collect()}
    assert titles == {"Blue Sky (feat. Bo)"}
