"""Independent SQL statements (DuckDB dialect) of the song reports, over a view named
``songs``. Statements over many columns are generated from the column lists."""

from tallyframe.plans.tracks import AUDIO_FEATURES, RANKING_METRICS, TITLE_BLOCK_LIST

_NUMERIC = (
    "artist_count", "released_year", "released_month", "released_day", "in_spotify_playlists",
    "in_spotify_charts", "streams", "in_apple_playlists", "in_apple_charts", "in_deezer_playlists",
    "in_deezer_charts", "in_shazam_charts", "bpm", *AUDIO_FEATURES,
)
_TEXT = ("track_name", "artists_name", "key", "mode")
_ALL_CLEAN = (
    "row_no", "track_name", "artists_name", "artist_count", "released_year", "released_month",
    "released_day", "in_spotify_playlists", "in_spotify_charts", "streams", "in_apple_playlists",
    "in_apple_charts", "in_deezer_playlists", "in_deezer_charts", "in_shazam_charts", "bpm", "key",
    "mode", *AUDIO_FEATURES,
)
_RAW_TYPES = {c: "bigint" for c in _ALL_CLEAN}
_RAW_TYPES.update({c: "string" for c in (*_TEXT, "streams", "in_deezer_playlists", "in_shazam_charts")})


def _grouped(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(replace({col}, ',', ''), '[0-9]+') "
        f"THEN try_cast(replace({col}, ',', '') AS BIGINT) END"
    )


_TRACKS = f"""
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(streams, '[0-9]+') THEN try_cast(streams AS BIGINT) END AS streams_parsed
    FROM songs
),
stream_mean AS (SELECT CAST(sum(streams_parsed) // count(streams_parsed) AS BIGINT) AS m FROM parsed),
tracks AS (
    SELECT row_no, track_name, artists_name, artist_count, released_year, released_month, released_day,
           in_spotify_playlists, in_spotify_charts,
           coalesce(streams_parsed, (SELECT m FROM stream_mean)) AS streams,
           in_apple_playlists, in_apple_charts, {_grouped('in_deezer_playlists')} AS in_deezer_playlists,
           in_deezer_charts, {_grouped('in_shazam_charts')} AS in_shazam_charts, bpm, key, mode,
           {', '.join(AUDIO_FEATURES)}
    FROM parsed
)"""


def _with_tracks(select: str) -> str:
    return "WITH " + _TRACKS + "\n" + select


TRACK_CLEAN_SQL = _with_tracks("SELECT * FROM tracks")

_FLOAT_LITERAL = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"

NON_NUMERIC_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT row_no, '{c}' AS column_name, {c} AS value FROM songs "
    f"WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{_FLOAT_LITERAL}')"
    for c in ("streams", "in_deezer_playlists", "in_shazam_charts")
)

TRACK_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null FROM songs" for c in _ALL_CLEAN
)

TRACK_TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_RAW_TYPES[c]}' AS data_type, count(*) AS n_rows, count({c}) AS n_non_null FROM songs"
    for c in _ALL_CLEAN
)

TRACK_DUPLICATE_COUNT_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(c for c in _ALL_CLEAN if c != 'row_no')} FROM songs))
           AS n_duplicates
FROM songs"""


def _profile_row(c: str) -> str:
    text = c in _TEXT
    kind = "qualitative" if text or "released" in c else "quantitative"
    if text:
        stats = (f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)", "NULL", "NULL", "NULL", "NULL")
    else:
        x = f"CAST({c} AS DOUBLE)"
        stats = ("NULL", f"min({x})", f"max({x})", f"avg({x})", f"stddev_samp({x})")
    dtype = "string" if text else "bigint"
    return (
        f"SELECT '{c}' AS column_name, '{dtype}' AS data_type, '{kind}' AS kind, "
        f"CAST({stats[0]} AS BIGINT) AS n_unique, CAST({stats[1]} AS DOUBLE) AS min_value, "
        f"CAST({stats[2]} AS DOUBLE) AS max_value, CAST({stats[3]} AS DOUBLE) AS mean, "
        f"CAST({stats[4]} AS DOUBLE) AS std, count(*) - count({c}) AS n_missing FROM tracks"
    )


TRACK_COLUMN_PROFILE_SQL = _with_tracks(" UNION ALL ".join(_profile_row(c) for c in _ALL_CLEAN if c != "row_no"))

TRACK_CORRELATIONS_SQL = _with_tracks(
    " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        + ("CASE WHEN count({a}) >= 2 AND stddev_pop({a}) > 0 THEN 1.0 END".format(a=a) if a == b else
           f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END")
        + " AS r FROM tracks"
        for a in _NUMERIC
        for b in _NUMERIC
    )
)


def _histogram(feature: str, bins: int) -> str:
    return f"""
SELECT '{feature}' AS feature, g.i AS bin,
       CASE WHEN g.i >= {bins} THEN s.hi ELSE s.lo + g.i * s.w END AS bin_start,
       CASE WHEN g.i + 1 >= {bins} THEN s.hi ELSE s.lo + (g.i + 1) * s.w END AS bin_end,
       (SELECT count(*) FROM tracks t
        WHERE t.{feature} IS NOT NULL
          AND t.{feature} >= (CASE WHEN g.i >= {bins} THEN s.hi ELSE s.lo + g.i * s.w END)
          AND (t.{feature} < (CASE WHEN g.i + 1 >= {bins} THEN s.hi ELSE s.lo + (g.i + 1) * s.w END)
               OR (g.i = {bins} - 1 AND t.{feature} <= s.hi))) AS n
FROM (SELECT lo, hi, (hi - lo) / {bins} AS w FROM (
        SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
        FROM (SELECT CAST({feature} AS DOUBLE) AS x FROM tracks WHERE {feature} IS NOT NULL))) s,
     (SELECT CAST(range AS INTEGER) AS i FROM range(0, {bins})) g"""


FEATURE_HISTOGRAMS_SQL = _with_tracks(
    " UNION ALL ".join([_histogram(f, 30) for f in AUDIO_FEATURES] + [_histogram("bpm", 14)])
)


def _density(feature: str, grid: int = 200, bins: int = 30) -> str:
    return f"""
SELECT '{feature}' AS feature, CAST(g.i AS INTEGER) AS grid_index, g.x,
       CASE WHEN s.h > 0 THEN sum(v.c * exp(-((g.x - v.x) * (g.x - v.x)) / (2 * s.h * s.h)) / (s.h * sqrt(2 * pi())))
                              * (s.hi - s.lo) / {bins} END AS density
FROM (SELECT min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(x), -0.2) AS h
      FROM (SELECT CAST({feature} AS DOUBLE) AS x FROM tracks WHERE {feature} IS NOT NULL)) s,
     LATERAL (SELECT range AS i, CASE WHEN range = {grid - 1} THEN s.hi
                                      ELSE s.lo + range * (s.hi - s.lo) / {grid - 1} END AS x
              FROM range(0, {grid})) g,
     (SELECT CAST({feature} AS DOUBLE) AS x, count(*) AS c FROM tracks WHERE {feature} IS NOT NULL GROUP BY 1) v
GROUP BY g.i, g.x, s.h, s.lo, s.hi"""


FEATURE_DENSITY_SQL = _with_tracks(" UNION ALL ".join(_density(f) for f in AUDIO_FEATURES))

_KEY_MODE = """
SELECT 'key' AS attribute, key AS value, count(*) AS n FROM {src} WHERE key IS NOT NULL GROUP BY key
UNION ALL
SELECT 'mode', mode, count(*) FROM {src} WHERE mode IS NOT NULL GROUP BY mode"""

KEY_MODE_DISTRIBUTION_SQL = _with_tracks(_KEY_MODE.format(src="tracks"))

KEY_MODE_TOP_STREAMED_SQL = _with_tracks(
    ", top30 AS (SELECT * FROM tracks ORDER BY streams DESC, row_no LIMIT 30)" + _KEY_MODE.format(src="top30")
)

ARTIST_TRACK_COUNTS_SQL = _with_tracks("""
, credits AS (
    SELECT regexp_replace(unnest(string_split(artists_name, ',')), '^\\s+|\\s+$', '', 'g') AS artist FROM tracks
)
, counts AS (SELECT artist, count(*) AS n_tracks FROM credits GROUP BY artist)
SELECT artist, n_tracks, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY n_tracks DESC, artist COLLATE "C") AS rank FROM counts
) WHERE rank <= 25""")


def _top_label(label: str, out_label: str) -> str:
    parts = []
    for m in RANKING_METRICS:
        parts.append(
            f"SELECT '{m}' AS metric, {label} AS {out_label}, avg(CAST({m} AS DOUBLE)) AS mean_value, "
            f"count(*) AS n_rows FROM (SELECT * FROM tracks ORDER BY {m} DESC NULLS LAST, row_no LIMIT 10) "
            f"GROUP BY {label}"
        )
    return _with_tracks(" UNION ALL ".join(parts))


TOP_ARTISTS_SQL = _top_label("artists_name", "artist_label")

TOP_TRACKS_SQL = _top_label("track_name", "track_name")

RELEASE_CALENDAR_SQL = _with_tracks(" UNION ALL ".join(
    f"""SELECT part, value, n, CAST(rank AS INTEGER) AS rank FROM (
        SELECT '{p}' AS part, {p} AS value, count(*) AS n,
               row_number() OVER (ORDER BY count(*) DESC, {p}) AS rank
        FROM tracks WHERE {p} IS NOT NULL GROUP BY {p}) WHERE rank <= 14"""
    for p in ("released_year", "released_month", "released_day")
))

OLDEST_TRACKS_SQL = _with_tracks(
    "SELECT row_no, released_year, artists_name, track_name FROM tracks WHERE released_year < 1960"
)

LARGEST_COLLABORATIONS_SQL = _with_tracks(
    "SELECT row_no, track_name, artists_name, artist_count FROM tracks ORDER BY artist_count DESC, row_no LIMIT 13"
)

TOP_TRACK_PER_YEAR_SQL = _with_tracks("""
SELECT released_year, row_no, track_name, streams FROM (
    SELECT *, row_number() OVER (PARTITION BY released_year ORDER BY streams DESC, row_no) AS r
    FROM tracks WHERE streams IS NOT NULL
) WHERE r = 1""")

_BLOCKED = "[" + ", ".join(f"'{w}'" for w in TITLE_BLOCK_LIST) + "]"

TITLE_WORDS_SQL = _with_tracks(f"""
, raw_words AS (
    SELECT unnest(string_split(regexp_replace(track_name, '[^A-Za-z ]', '', 'g'), ' ')) AS w FROM tracks
)
, words AS (
    SELECT upper(w[1]) || lower(w[2:]) AS word FROM raw_words
    WHERE w <> '' AND NOT list_contains({_BLOCKED}, w)
)
, counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
, folded AS (
    SELECT CASE WHEN word LIKE '%s' AND word NOT LIKE '%ss'
                 AND EXISTS (SELECT 1 FROM counts c2 WHERE c2.word = left(counts.word, length(counts.word) - 1))
                THEN left(word, length(word) - 1) ELSE word END AS word, n
    FROM counts
)
SELECT word, CAST(sum(n) AS BIGINT) AS n FROM folded GROUP BY word ORDER BY n DESC, word COLLATE "C" LIMIT 200""")

ARTIST_COUNT_SHARES_SQL = _with_tracks("""
, counts AS (SELECT artist_count, count(*) AS n FROM tracks GROUP BY artist_count)
, ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, artist_count) AS r FROM counts)
SELECT CASE WHEN r <= 3 THEN CAST(artist_count AS VARCHAR) ELSE 'other' END AS label,
       CAST(sum(n) AS BIGINT) AS n, sum(n) / (SELECT count(*) FROM tracks) AS share
FROM ranked GROUP BY 1""")

YEARLY_TRENDS_SQL = _with_tracks("""
SELECT released_year, count(*) AS n_tracks, avg(streams) AS mean_streams,
       avg(danceability_pct) AS mean_danceability, avg(energy_pct) AS mean_energy
FROM tracks GROUP BY released_year""")

TITLE_COLLOCATIONS_SQL = _with_tracks(f"""
, titles AS (
    SELECT list_transform(
               list_filter(string_split(regexp_replace(track_name, '[^A-Za-z ]', '', 'g'), ' '),
                           lambda w: w <> '' AND NOT list_contains({_BLOCKED}, w)),
               lambda w: upper(w[1]) || lower(w[2:])) AS ws
    FROM tracks
)
, unigrams AS (SELECT w AS word, count(*) AS c FROM (SELECT unnest(ws) AS w FROM titles) GROUP BY w)
, pairs AS (
    SELECT ws[i] AS first, ws[i + 1] AS second
    FROM (SELECT ws, unnest(range(1, len(ws))) AS i FROM titles WHERE len(ws) >= 2)
)
, counted AS (SELECT first, second, count(*) AS n FROM pairs GROUP BY ALL)
, stats AS (
    SELECT p.first, p.second, p.n, CAST(p.n AS DOUBLE) AS c12, CAST(a.c AS DOUBLE) AS c1, CAST(b.c AS DOUBLE) AS c2,
           (SELECT CAST(sum(c) AS DOUBLE) FROM unigrams) AS total
    FROM counted p JOIN unigrams a ON a.word = p.first JOIN unigrams b ON b.word = p.second
)
, scored AS (
    SELECT *, 2 * (
        (CASE WHEN c12 > 0 THEN c12 * ln(c12 / c1) ELSE 0 END) + (CASE WHEN c1 - c12 > 0 THEN (c1 - c12) * ln(1 - c12 / c1) ELSE 0 END)
      + (CASE WHEN c2 - c12 > 0 THEN (c2 - c12) * ln((c2 - c12) / (total - c1)) ELSE 0 END)
      + (CASE WHEN total - c1 - (c2 - c12) > 0 THEN (total - c1 - (c2 - c12)) * ln(1 - (c2 - c12) / (total - c1)) ELSE 0 END)
      - (CASE WHEN c12 > 0 THEN c12 * ln(c2 / total) ELSE 0 END) - (CASE WHEN c1 - c12 > 0 THEN (c1 - c12) * ln(1 - c2 / total) ELSE 0 END)
      - (CASE WHEN c2 - c12 > 0 THEN (c2 - c12) * ln(c2 / total) ELSE 0 END)
      - (CASE WHEN total - c1 - (c2 - c12) > 0 THEN (total - c1 - (c2 - c12)) * ln(1 - c2 / total) ELSE 0 END)
    ) AS score
    FROM stats
)
SELECT first || ' ' || second AS phrase, first, second, n, score FROM scored WHERE score > 30""")
