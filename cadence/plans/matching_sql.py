"""Reference SQL (DuckDB dialect) for the matching jobs, used by the tests.

Each statement runs over views named after the tables of a data folder and
states the job's result directly, joins in the written order, with the
dislike exclusion as a correlated NOT EXISTS.
"""

from __future__ import annotations

from cadence.plans.accounts_sql import ENCODED_FEEDBACK, NET_FEEDBACK

# A stored interaction below zero for the same listener and track.
_NOT_DISLIKED = """NOT EXISTS (SELECT 1 FROM interactions i
    WHERE i.user_id = {u}.user_id AND i.track_id = t.track_id AND i.feedback < 0)"""

# Join path from a user_links row `ul` to a track row `t`, per source.
_PATHS = {
    "top_tracks": ("top_track", "JOIN tracks t ON t.track_id = ul.target_id"),
    "saved_tracks": ("saved_track", "JOIN tracks t ON t.track_id = ul.target_id"),
    "playlists": ("playlist", """JOIN catalog_links pt ON pt.relation = 'playlist_track' AND pt.parent_id = ul.target_id
        JOIN tracks t ON t.track_id = pt.child_id"""),
    "top_artists_top_tracks": ("top_artist", """JOIN catalog_links att ON att.relation = 'artist_top_track' AND att.parent_id = ul.target_id
        JOIN tracks t ON t.track_id = att.child_id"""),
    "top_artists_albums": ("top_artist", """JOIN catalog_links aa ON aa.relation = 'artist_album' AND aa.parent_id = ul.target_id
        JOIN albums al ON al.album_id = aa.child_id AND al.album_type = 'album'
        JOIN catalog_links abt ON abt.relation = 'album_track' AND abt.parent_id = al.album_id
        JOIN tracks t ON t.track_id = abt.child_id"""),
    "top_artists_singles": ("top_artist", """JOIN catalog_links aa ON aa.relation = 'artist_album' AND aa.parent_id = ul.target_id
        JOIN albums al ON al.album_id = aa.child_id AND al.album_type = 'single'
        JOIN catalog_links abt ON abt.relation = 'album_track' AND abt.parent_id = al.album_id
        JOIN tracks t ON t.track_id = abt.child_id"""),
    "followed_artists_top_tracks": ("followed_artist", """JOIN catalog_links att ON att.relation = 'artist_top_track' AND att.parent_id = ul.target_id
        JOIN tracks t ON t.track_id = att.child_id"""),
    "followed_artists_albums": ("followed_artist", """JOIN catalog_links aa ON aa.relation = 'artist_album' AND aa.parent_id = ul.target_id
        JOIN albums al ON al.album_id = aa.child_id AND al.album_type = 'album'
        JOIN catalog_links abt ON abt.relation = 'album_track' AND abt.parent_id = al.album_id
        JOIN tracks t ON t.track_id = abt.child_id"""),
    "followed_artists_singles": ("followed_artist", """JOIN catalog_links aa ON aa.relation = 'artist_album' AND aa.parent_id = ul.target_id
        JOIN albums al ON al.album_id = aa.child_id AND al.album_type = 'single'
        JOIN catalog_links abt ON abt.relation = 'album_track' AND abt.parent_id = al.album_id
        JOIN tracks t ON t.track_id = abt.child_id"""),
    "saved_albums": ("saved_album", """JOIN catalog_links abt ON abt.relation = 'album_track' AND abt.parent_id = ul.target_id
        JOIN tracks t ON t.track_id = abt.child_id"""),
}


def _source_in_window(source: str) -> str:
    relation, path = _PATHS[source]
    return f"""SELECT ul.user_id, t.track_id, t.bpm
    FROM user_links ul
        {path}
    WHERE ul.relation = '{relation}' AND t.bpm BETWEEN 118.5 AND 121.5 AND t.time_signature = 4
      AND {_NOT_DISLIKED.format(u='ul')}"""


# Bag of (user_id, track_id, bpm) per source at 118.5-121.5 BPM.
SOURCE_IN_WINDOW = {source: _source_in_window(source) for source in _PATHS}

# Tracks of the playlist held by most listeners (ties: smallest id).
ONE_PLAYLIST_IN_WINDOW = f"""WITH x AS (
    SELECT target_id AS playlist_id FROM user_links WHERE relation = 'playlist'
    GROUP BY target_id ORDER BY count(*) DESC, target_id LIMIT 1)
SELECT ul.user_id, t.track_id, t.bpm
FROM user_links ul
    JOIN x ON ul.target_id = x.playlist_id
    JOIN catalog_links pt ON pt.relation = 'playlist_track' AND pt.parent_id = x.playlist_id
    JOIN tracks t ON t.track_id = pt.child_id
WHERE ul.relation = 'playlist' AND t.bpm BETWEEN 118.5 AND 121.5 AND t.time_signature = 4
  AND {_NOT_DISLIKED.format(u='ul')}"""

# Validated requests: finite decimal target, window, known/unknown sources.
PARSED_REQUESTS = """WITH r AS (
    SELECT request_id, user_id,
        CASE WHEN regexp_full_match(bpm, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(bpm AS DOUBLE)) THEN TRY_CAST(bpm AS DOUBLE) END AS target,
        string_split(coalesce(sources, ''), ',') AS tokens
    FROM bpm_requests)
SELECT request_id, user_id, target IS NOT NULL AS valid, target,
    target - 1.5 AS lo, target + 1.5 AS hi,
    list_sort(list_distinct(list_filter(tokens, lambda x: x IN ('top_tracks', 'saved_tracks', 'playlists',
        'top_artists_top_tracks', 'top_artists_albums', 'top_artists_singles',
        'followed_artists_top_tracks', 'followed_artists_albums', 'followed_artists_singles',
        'saved_albums')))) AS known,
    list_sort(list_distinct(list_filter(tokens, lambda x: x NOT IN ('top_tracks', 'saved_tracks', 'playlists',
        'top_artists_top_tracks', 'top_artists_albums', 'top_artists_singles',
        'followed_artists_top_tracks', 'followed_artists_albums', 'followed_artists_singles',
        'saved_albums')))) AS unknown
FROM r"""


def _request_paths(window: bool) -> str:
    parts = []
    for source, (relation, path) in _PATHS.items():
        cond = "t.bpm BETWEEN s.lo AND s.hi AND t.time_signature = 4" if window else \
            "t.time_signature = 3"
        parts.append(f"""SELECT s.request_id, s.user_id, '{source}' AS source, t.track_id, t.bpm, t.time_signature, s.target
    FROM src s
        JOIN user_links ul ON ul.user_id = s.user_id AND ul.relation = '{relation}'
        {path}
    WHERE s.source = '{source}' AND {cond}""")
    return "\n    UNION ALL\n    ".join(parts)


_REQUEST_BAG = f"""WITH parsed AS ({PARSED_REQUESTS}),
src AS (SELECT request_id, user_id, target, lo, hi, unnest(known) AS source FROM parsed WHERE valid),
bag AS ({_request_paths(True)}),
kept AS (SELECT * FROM bag WHERE {_NOT_DISLIKED.format(u='bag').replace('t.track_id', 'bag.track_id')})"""

# Distinct (request_id, track_id) matching each valid request, no cap.
REQUEST_MATCHES = _REQUEST_BAG + """
SELECT DISTINCT request_id, user_id, track_id, bpm FROM kept"""

# Matches with their sources and bag path counts.
REQUEST_MATCH_SOURCES = _REQUEST_BAG + """
SELECT request_id, any_value(user_id) AS user_id, track_id, any_value(bpm) AS bpm,
    list_sort(list_distinct(list(source))) AS sources, count(*) AS paths
FROM kept GROUP BY request_id, track_id"""

_RANKED = _REQUEST_BAG + """,
matches AS (SELECT DISTINCT request_id, user_id, track_id, bpm, target FROM kept),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY abs(bpm - target), track_id COLLATE "C") AS pos FROM matches)"""

# At most 1000 matches per request, nearest target first.
NEAREST_MATCHES = _RANKED + """
SELECT request_id, user_id, track_id, bpm, CAST(pos AS INTEGER) AS pos FROM ranked WHERE pos <= 1000"""

# The request job's answer rows.
REQUEST_ANSWERS_ROWS = _RANKED + """
SELECT request_id, user_id, track_id, bpm FROM ranked WHERE pos <= 1000"""

_LIVE_DISLIKES = """NOT EXISTS (SELECT 1 FROM ({net}) d
    WHERE d.user_id = bag.user_id AND d.track_id = bag.track_id AND d.feedback < 0)"""

# Request answers with dislikes from stored scores plus all feedback events.
LIVE_FEEDBACK_ANSWERS = REQUEST_ANSWERS_ROWS.replace(
    "kept AS (SELECT * FROM bag WHERE " + _NOT_DISLIKED.format(u='bag').replace('t.track_id', 'bag.track_id') + ")",
    "kept AS (SELECT * FROM bag WHERE " + _LIVE_DISLIKES.format(net=NET_FEEDBACK) + ")")
assert LIVE_FEEDBACK_ANSWERS != REQUEST_ANSWERS_ROWS

# One answer per valid request: count, user, bounds and the kept track -> bpm map.
REQUEST_ANSWERS = _RANKED + """,
kept_rows AS (SELECT * FROM ranked WHERE pos <= 1000)
SELECT p.request_id, p.user_id AS user,
    CAST(count(k.track_id) AS INTEGER) AS count, p.lo AS min, p.hi AS max,
    coalesce(map_from_entries(list({'k': k.track_id, 'v': k.bpm}) FILTER (WHERE k.track_id IS NOT NULL)),
             MAP {}) AS tracks
FROM parsed p LEFT JOIN kept_rows k ON k.request_id = p.request_id
WHERE p.valid
GROUP BY p.request_id, p.user_id, p.lo, p.hi"""

# The playlist each valid request creates (brand 'Cadence', prefix 'spotify:track:').
PLAYLISTS_TO_CREATE = _REQUEST_BAG + """,
m AS (SELECT DISTINCT request_id, track_id FROM kept)
SELECT p.request_id, p.user_id,
    'Cadence ' || CAST(CAST(round(p.target) AS BIGINT) AS VARCHAR) || ' BPM' AS name,
    'This playlist was created by Cadence. All songs in this playlist have a BPM range of '
        || printf('%.6f', p.lo) || '-' || printf('%.6f', p.hi) AS description,
    false AS public,
    list('spotify:track:' || m.track_id ORDER BY m.track_id COLLATE "C") AS uris,
    CAST(ceil(count(*) / 100.0) AS INTEGER) AS chunks
FROM parsed p JOIN m ON m.request_id = p.request_id
WHERE p.valid
GROUP BY p.request_id, p.user_id, p.target, p.lo, p.hi"""

# Distinct tracks in 3/4 reachable through each request's known sources.
TIME_SIGNATURE_MATCHES = f"""WITH parsed AS ({PARSED_REQUESTS}),
src AS (SELECT request_id, user_id, target, lo, hi, unnest(known) AS source FROM parsed),
bag AS ({_request_paths(False)})
SELECT DISTINCT request_id, user_id, track_id, time_signature FROM bag
WHERE {_NOT_DISLIKED.format(u='bag').replace('t.track_id', 'bag.track_id')}"""

# Nearest preset tempo and its playlist per valid request.
PRESET_PLAYLISTS = f"""WITH parsed AS ({PARSED_REQUESTS}),
r AS (SELECT request_id, round(target / 5.0) * 5 AS rb FROM parsed WHERE valid)
SELECT r.request_id,
    CASE WHEN rb BETWEEN -2147483648 AND 2147483647 THEN CAST(rb AS INTEGER) END AS rounded_bpm,
    p.playlist_id, p.playlist_id IS NOT NULL AS found
FROM r LEFT JOIN tempo_presets p ON p.preset_bpm = r.rb"""

# First five top artists per listener.
RECOMMENDATION_SEEDS = """SELECT user_id, artist_id, CAST(seed_no AS INTEGER) AS seed_no FROM (
    SELECT user_id, target_id AS artist_id, row_number() OVER (PARTITION BY user_id
        ORDER BY rank ASC NULLS LAST, target_id COLLATE "C") AS seed_no
    FROM user_links WHERE relation = 'top_artist') WHERE seed_no <= 5"""


def _preset_bag() -> str:
    parts = []
    for source, (relation, path) in _PATHS.items():
        parts.append(f"""SELECT ul.user_id, p.preset_bpm, t.track_id, '{source}' AS source
    FROM user_links ul
        {path}
        JOIN tempo_presets p ON t.bpm BETWEEN p.preset_bpm - 1.5 AND p.preset_bpm + 1.5
    WHERE ul.relation = '{relation}' AND t.time_signature = 4
      AND {_NOT_DISLIKED.format(u='ul')}""")
    return "\n    UNION ALL\n    ".join(parts)


# Distinct reachable tracks per listener and preset, zeros included.
PRESET_TRACK_COUNTS = f"""WITH bag AS ({_preset_bag()}),
counts AS (SELECT user_id, preset_bpm, count(DISTINCT track_id) AS n FROM bag GROUP BY ALL),
users AS (SELECT DISTINCT user_id FROM user_links)
SELECT u.user_id, p.preset_bpm, p.playlist_id, CAST(coalesce(c.n, 0) AS BIGINT) AS tracks
FROM users u CROSS JOIN tempo_presets p
    LEFT JOIN counts c ON c.user_id = u.user_id AND c.preset_bpm = p.preset_bpm"""

# Matches at the presets that each source yields, and those of all sources together.
SOURCE_SHARES = f"""WITH bag AS (SELECT DISTINCT * FROM ({_preset_bag()})),
counts AS (SELECT user_id, source, count(*) AS n FROM bag GROUP BY ALL),
totals AS (SELECT user_id, count(DISTINCT (preset_bpm, track_id)) AS n FROM bag GROUP BY ALL),
cells AS (SELECT * FROM (SELECT DISTINCT user_id FROM user_links)
    CROSS JOIN (SELECT unnest(['{"', '".join(_PATHS)}']) AS source))
SELECT cells.user_id, cells.source, coalesce(c.n, 0) AS tracks, coalesce(t.n, 0) AS total, c0 AS share
FROM cells LEFT JOIN counts c USING (user_id, source) LEFT JOIN totals t USING (user_id),
    LATERAL (SELECT CASE WHEN t.n > 0 THEN coalesce(c.n, 0) / t.n END AS c0)"""

# Playlist chunks of 100 URIs per request.
PLAYLIST_CHUNK_ROWS = REQUEST_MATCHES.replace(
    "SELECT DISTINCT request_id, user_id, track_id, bpm FROM kept",
    """, m AS (SELECT DISTINCT request_id, track_id FROM kept),
n AS (SELECT request_id, track_id, CAST((row_number() OVER (PARTITION BY request_id
    ORDER BY track_id COLLATE "C") - 1) // 100 AS INTEGER) AS chunk_no FROM m)
SELECT request_id, chunk_no, list('spotify:track:' || track_id ORDER BY track_id COLLATE "C") AS uris
FROM n GROUP BY request_id, chunk_no""")


def _reach_all() -> str:
    parts = []
    for source, (relation, path) in _PATHS.items():
        parts.append(f"""SELECT ul.user_id, t.track_id,
        coalesce(t.bpm, 0) > 0 AND coalesce(t.time_signature, 0) > 0 AS has_tempo,
        coalesce(t.time_signature, 0) = 4 AS four_four
    FROM user_links ul
        {path}
    WHERE ul.relation = '{relation}'""")
    return "\n    UNION ALL\n    ".join(parts)


# Per listener: reachable tracks, those with a usable tempo, those in 4/4.
LISTENER_COVERAGE = f"""WITH r AS (SELECT DISTINCT * FROM ({_reach_all()}))
SELECT user_id, count(*) AS tracks, count_if(has_tempo) AS with_tempo, count_if(four_four) AS four_four,
    round(count_if(has_tempo) / count(*), 6) AS tempo_share
FROM r GROUP BY user_id"""

# Up to 100 tracks per request that fans of the listener's first five top artists have and the listener neither has nor dislikes.
RECOMMENDED_TRACKS = f"""WITH parsed AS ({PARSED_REQUESTS}),
seeds AS ({RECOMMENDATION_SEEDS}),
kept AS (SELECT DISTINCT user_id, target_id AS track_id FROM user_links WHERE relation IN ('top_track', 'saved_track')),
scored AS (
    SELECT p.request_id, p.user_id, t.track_id, t.bpm, count(DISTINCT (s.artist_id, f.user_id)) AS score
    FROM parsed p
        JOIN seeds s ON s.user_id = p.user_id
        JOIN user_links f ON f.relation = 'top_artist' AND f.target_id = s.artist_id AND f.user_id <> p.user_id
        JOIN kept k ON k.user_id = f.user_id
        JOIN tracks t ON t.track_id = k.track_id AND t.bpm BETWEEN p.target - 2 AND p.target + 2
    WHERE p.valid
        AND NOT EXISTS (SELECT 1 FROM kept own WHERE own.user_id = p.user_id AND own.track_id = t.track_id)
        AND NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = p.user_id AND i.track_id = t.track_id AND i.feedback < 0)
    GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, track_id COLLATE "C") AS pos FROM scored)
SELECT request_id, user_id, track_id, bpm, score, CAST(pos AS INTEGER) AS pos FROM placed WHERE pos <= 100"""

# Request answers with each pair's score from stored feedback and the events received up to the request.
REPLAYED_REQUESTS = f"""WITH parsed AS ({PARSED_REQUESTS}),
src AS (SELECT request_id, user_id, target, lo, hi, unnest(known) AS source FROM parsed WHERE valid),
bag AS ({_request_paths(True)}),
events AS (SELECT e.user_id, e.track_id, e.code, f.received_at FROM ({ENCODED_FEEDBACK}) e
    JOIN (SELECT event_id, min(received_at) AS received_at FROM feedback_events GROUP BY event_id) f USING (event_id)
    WHERE status = 'ok' AND user_id IN (SELECT user_id FROM listeners) AND track_id IN (SELECT track_id FROM tracks)),
matches AS (SELECT DISTINCT b.request_id, b.user_id, b.track_id, b.bpm, b.target, r.requested_at FROM bag b JOIN bpm_requests r USING (request_id)),
stored AS (SELECT user_id, track_id, sum(feedback) AS feedback FROM interactions GROUP BY ALL),
told AS (SELECT m.request_id, m.track_id, sum(e.code) AS codes FROM matches m
    JOIN events e ON e.user_id = m.user_id AND e.track_id = m.track_id AND e.received_at <= m.requested_at GROUP BY ALL),
scored AS (SELECT m.*, CAST(coalesce(s.feedback, 0) + coalesce(t.codes, 0) AS BIGINT) AS score
    FROM matches m LEFT JOIN stored s USING (user_id, track_id) LEFT JOIN told t USING (request_id, track_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY abs(bpm - target), track_id COLLATE "C") AS pos
    FROM scored WHERE score >= 0)
SELECT request_id, user_id, track_id, bpm, score FROM ranked WHERE pos <= 1000"""


def _reached() -> str:
    return "\n    UNION\n    ".join(f"""SELECT ul.user_id, '{source}' AS source, t.track_id
    FROM user_links ul
        {path}
    WHERE ul.relation = '{relation}'""" for source, (relation, path) in _PATHS.items())


# Reachable tracks with a tempo by country, source and album type, with all subtotals (null: all).
TEMPO_COVERAGE = f"""WITH base AS (SELECT coalesce(l.country, '') AS country, r.source, coalesce(a.album_type, '') AS album_type,
        r.user_id, r.track_id, coalesce(t.bpm > 0 AND NOT isnan(t.bpm), false) AS tempo, coalesce(t.time_signature = 4, false) AS four
    FROM ({_reached()}) r JOIN tracks t USING (track_id) LEFT JOIN albums a USING (album_id) LEFT JOIN listeners l USING (user_id))
SELECT country, source, album_type, count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks,
    count(DISTINCT track_id) FILTER (WHERE tempo) AS with_tempo, count(DISTINCT track_id) FILTER (WHERE tempo AND four) AS matchable
FROM base GROUP BY CUBE (country, source, album_type)"""

# Tracks without a tempo in batches of 100, those that most listeners reach first.
TRACKS_WITHOUT_TEMPO = f"""WITH lacking AS (SELECT track_id FROM tracks WHERE bpm IS NULL OR isnan(bpm) OR bpm <= 0),
reached AS (SELECT track_id, count(DISTINCT user_id) AS listeners FROM ({_reached()}) r
    WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = r.user_id AND i.track_id = r.track_id AND i.feedback < 0)
    GROUP BY track_id),
counted AS (SELECT track_id, coalesce(listeners, 0) AS listeners FROM lacking LEFT JOIN reached USING (track_id))
SELECT track_id, listeners,
    CAST((row_number() OVER (ORDER BY listeners DESC, track_id COLLATE "C") - 1) // 100 + 1 AS INTEGER) AS batch_no FROM counted"""

# Up to 30 of the newest tracks by a listener's artists, as of 2026-06-01.
RELEASE_PLAYLISTS = """WITH dated AS (SELECT album_id, TRY_CAST(CASE
        WHEN regexp_full_match(release_date, '\\d{4}') THEN release_date || '-01-01'
        WHEN regexp_full_match(release_date, '\\d{4}-\\d{2}') THEN release_date || '-01'
        WHEN regexp_full_match(release_date, '\\d{4}-\\d{2}-\\d{2}') THEN release_date END AS DATE) AS released
    FROM albums WHERE album_type IN ('album', 'single') AND release_date NOT LIKE '0000%'),
offered AS (SELECT ul.user_id, t.track_id, d.album_id, d.released,
        row_number() OVER (PARTITION BY ul.user_id, t.track_id ORDER BY d.released, d.album_id COLLATE "C") AS choice
    FROM user_links ul
        JOIN catalog_links aa ON aa.relation = 'artist_album' AND aa.parent_id = ul.target_id
        JOIN dated d ON d.album_id = aa.child_id AND d.released <= DATE '2026-06-01'
        JOIN catalog_links abt ON abt.relation = 'album_track' AND abt.parent_id = d.album_id
        JOIN tracks t ON t.track_id = abt.child_id
    WHERE ul.relation IN ('followed_artist', 'top_artist')),
new AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY released DESC, track_id COLLATE "C") AS pos FROM offered o
    WHERE choice = 1
        AND NOT EXISTS (SELECT 1 FROM user_links k WHERE k.user_id = o.user_id AND k.target_id = o.track_id AND k.relation IN ('top_track', 'saved_track'))
        AND NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = o.user_id AND i.track_id = o.track_id AND i.feedback < 0))
SELECT user_id, CAST(pos AS INTEGER) AS pos, track_id, album_id, released FROM new WHERE pos <= 30"""


# Accepted feedback with the latest request of the week before that offered its track.
FEEDBACK_BY_REQUEST = f"""WITH offers AS (SELECT a.request_id, a.user_id, a.track_id, r.requested_at
    FROM ({REPLAYED_REQUESTS}) a JOIN bpm_requests r USING (request_id)),
times AS (SELECT event_id, any_value(event_time) AS event_time, any_value(received_at) AS received_at FROM feedback_events GROUP BY event_id),
events AS (SELECT e.event_id, e.user_id, e.track_id, e.code, t.event_time, t.received_at > t.event_time + INTERVAL 3 DAY AS late
    FROM ({ENCODED_FEEDBACK}) e JOIN times t USING (event_id) WHERE e.status = 'ok'),
fitting AS (SELECT e.event_id, arg_max(o.request_id, (o.requested_at, o.request_id)) AS request_id FROM events e JOIN offers o
    ON o.user_id = e.user_id AND o.track_id = e.track_id AND o.requested_at <= e.event_time
        AND o.requested_at >= e.event_time - INTERVAL 7 DAY WHERE NOT e.late GROUP BY e.event_id)
SELECT e.event_id, e.user_id, e.track_id, e.code,
    CASE WHEN late THEN 'late' WHEN f.request_id IS NULL THEN 'unlinked' ELSE 'linked' END AS status, f.request_id
FROM events e LEFT JOIN fitting f USING (event_id)"""
