"""Reference SQL (DuckDB dialect) for the feedback, freshness and
integrity jobs, used by the tests."""

from __future__ import annotations

# One row per distinct event: code, or rejected with a reason.
ENCODED_FEEDBACK = """SELECT event_id, any_value(user_id) AS user_id, any_value(track_id) AS track_id,
    CAST(any_value(CASE WHEN track_id = '' OR feedback IS NULL OR feedback = '' THEN NULL
        WHEN feedback = 'LIKE' THEN 1 WHEN feedback = 'DISLIKE' THEN -1 ELSE 0 END) AS INTEGER) AS code,
    any_value(CASE WHEN track_id = '' OR feedback IS NULL OR feedback = '' THEN 'rejected' ELSE 'ok' END) AS status,
    any_value(CASE WHEN track_id = '' THEN 'missing_track'
        WHEN feedback IS NULL OR feedback = '' THEN 'missing_feedback' END) AS reason
FROM feedback_events GROUP BY event_id"""

# Stored net scores plus accepted events of known listeners and tracks.
NET_FEEDBACK = f"""WITH e AS ({ENCODED_FEEDBACK}),
counted AS (SELECT user_id, track_id, code AS feedback FROM e
    WHERE status = 'ok' AND user_id IN (SELECT user_id FROM listeners)
      AND track_id IN (SELECT track_id FROM tracks)),
allrows AS (SELECT user_id, track_id, feedback FROM interactions UNION ALL SELECT * FROM counted)
SELECT user_id, track_id, CAST(sum(feedback) AS BIGINT) AS feedback FROM allrows GROUP BY user_id, track_id"""

# The same with the times of the updated interactions table.
MERGED_INTERACTIONS = f"""WITH e AS ({ENCODED_FEEDBACK}),
counted AS (SELECT e.user_id, e.track_id, e.code AS feedback, f.received_at
    FROM e JOIN (SELECT event_id, min(received_at) AS received_at FROM feedback_events GROUP BY event_id) f USING (event_id)
    WHERE status = 'ok' AND user_id IN (SELECT user_id FROM listeners)
      AND track_id IN (SELECT track_id FROM tracks)),
allrows AS (SELECT user_id, track_id, feedback, created_at AS stored, created_at, updated_at FROM interactions
    UNION ALL SELECT user_id, track_id, feedback, NULL, received_at, received_at FROM counted)
SELECT user_id, track_id, CAST(sum(feedback) AS BIGINT) AS feedback,
    coalesce(min(stored), min(created_at)) AS created_at, max(updated_at) AS updated_at
FROM allrows GROUP BY user_id, track_id"""

# Pairs whose net score is below zero.
DISLIKED_PAIRS = f"""SELECT * FROM ({NET_FEEDBACK}) WHERE feedback < 0"""

# Listeners more than three days old at 2026-06-01 00:00.
STALE_LISTENERS = """SELECT user_id, updated_at,
    CAST(floor(date_diff('microsecond', updated_at, TIMESTAMP '2026-06-01 00:00:00') / 1000000) AS BIGINT) AS age_seconds
FROM listeners
WHERE date_diff('microsecond', updated_at, TIMESTAMP '2026-06-01 00:00:00') > 259200000000"""

# Key values held by more than one row.
REPEATED_KEYS = """SELECT 'listeners' AS table_name, [user_id] AS key, count(*) AS rows FROM listeners GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'tracks', [track_id], count(*) FROM tracks GROUP BY track_id HAVING count(*) > 1
UNION ALL SELECT 'albums', [album_id], count(*) FROM albums GROUP BY album_id HAVING count(*) > 1
UNION ALL SELECT 'artists', [artist_id], count(*) FROM artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'playlists', [playlist_id], count(*) FROM playlists GROUP BY playlist_id HAVING count(*) > 1
UNION ALL SELECT 'user_links', [user_id, relation, target_id], count(*) FROM user_links
    GROUP BY user_id, relation, target_id HAVING count(*) > 1
UNION ALL SELECT 'catalog_links', [parent_id, relation, child_id], count(*) FROM catalog_links
    GROUP BY parent_id, relation, child_id HAVING count(*) > 1
UNION ALL SELECT 'interactions', [user_id, track_id], count(*) FROM interactions
    GROUP BY user_id, track_id HAVING count(*) > 1"""

# Relation rows whose referenced id is missing, per side.
BROKEN_REFERENCES = """WITH refs AS (
    SELECT 'user_links' AS table_name, relation, user_id AS from_id, target_id AS to_id, 'from' AS side,
        user_id AS missing_id, 'listeners' AS tbl FROM user_links
        WHERE relation IN ('top_track', 'saved_track', 'playlist', 'top_artist', 'followed_artist', 'saved_album')
    UNION ALL SELECT 'user_links', relation, user_id, target_id, 'to', target_id,
        CASE relation WHEN 'top_track' THEN 'tracks' WHEN 'saved_track' THEN 'tracks' WHEN 'playlist' THEN 'playlists'
            WHEN 'top_artist' THEN 'artists' WHEN 'followed_artist' THEN 'artists' WHEN 'saved_album' THEN 'albums' END
        FROM user_links
    UNION ALL SELECT 'catalog_links', relation, parent_id, child_id, 'from', parent_id,
        CASE relation WHEN 'playlist_track' THEN 'playlists' WHEN 'artist_top_track' THEN 'artists'
            WHEN 'artist_album' THEN 'artists' WHEN 'album_track' THEN 'albums' END FROM catalog_links
    UNION ALL SELECT 'catalog_links', relation, parent_id, child_id, 'to', child_id,
        CASE relation WHEN 'artist_album' THEN 'albums'
            WHEN 'playlist_track' THEN 'tracks' WHEN 'artist_top_track' THEN 'tracks' WHEN 'album_track' THEN 'tracks' END
        FROM catalog_links
    UNION ALL SELECT 'interactions', 'interaction', user_id, track_id, 'from', user_id, 'listeners' FROM interactions
    UNION ALL SELECT 'interactions', 'interaction', user_id, track_id, 'to', track_id, 'tracks' FROM interactions),
ids AS (SELECT 'listeners' AS tbl, user_id AS id FROM listeners UNION ALL SELECT 'tracks', track_id FROM tracks
    UNION ALL SELECT 'albums', album_id FROM albums UNION ALL SELECT 'artists', artist_id FROM artists
    UNION ALL SELECT 'playlists', playlist_id FROM playlists)
SELECT DISTINCT table_name, relation, from_id, to_id, side, missing_id FROM refs r
WHERE r.tbl IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.tbl = r.tbl AND ids.id = r.missing_id)"""

# Non-empty emails shared by several listeners.
SHARED_EMAILS = """SELECT email, count(*) AS users, list_sort(list(user_id)) AS user_ids
FROM listeners WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) >= 2"""

# Text values over their declared length.
OVER_LENGTH_VALUES = """SELECT 'listeners' AS table_name, 'user_id' AS column_name, user_id AS row_id, CAST(length(user_id) AS INTEGER) AS length FROM listeners WHERE length(user_id) > 255
UNION ALL SELECT 'listeners', 'email', user_id, length(email) FROM listeners WHERE length(email) > 255
UNION ALL SELECT 'listeners', 'display_name', user_id, length(display_name) FROM listeners WHERE length(display_name) > 255
UNION ALL SELECT 'listeners', 'country', user_id, length(country) FROM listeners WHERE length(country) > 2
UNION ALL SELECT 'tracks', 'track_id', track_id, length(track_id) FROM tracks WHERE length(track_id) > 255
UNION ALL SELECT 'tracks', 'name', track_id, length(name) FROM tracks WHERE length(name) > 255
UNION ALL SELECT 'tracks', 'album_id', track_id, length(album_id) FROM tracks WHERE length(album_id) > 255
UNION ALL SELECT 'albums', 'album_id', album_id, length(album_id) FROM albums WHERE length(album_id) > 255
UNION ALL SELECT 'albums', 'name', album_id, length(name) FROM albums WHERE length(name) > 255
UNION ALL SELECT 'artists', 'artist_id', artist_id, length(artist_id) FROM artists WHERE length(artist_id) > 255
UNION ALL SELECT 'artists', 'name', artist_id, length(name) FROM artists WHERE length(name) > 255
UNION ALL SELECT 'playlists', 'playlist_id', playlist_id, length(playlist_id) FROM playlists WHERE length(playlist_id) > 255
UNION ALL SELECT 'playlists', 'name', playlist_id, length(name) FROM playlists WHERE length(name) > 255
UNION ALL SELECT 'playlists', 'owner_id', playlist_id, length(owner_id) FROM playlists WHERE length(owner_id) > 255"""

# Nulls per declared not-null column, including columns with none.
NULL_COUNTS = """SELECT 'listeners' AS table_name, 'user_id' AS column_name, count_if(user_id IS NULL) AS null_rows FROM listeners
UNION ALL SELECT 'listeners', 'created_at', count_if(created_at IS NULL) FROM listeners
UNION ALL SELECT 'listeners', 'updated_at', count_if(updated_at IS NULL) FROM listeners
UNION ALL SELECT 'tracks', 'track_id', count_if(track_id IS NULL) FROM tracks
UNION ALL SELECT 'tracks', 'created_at', count_if(created_at IS NULL) FROM tracks
UNION ALL SELECT 'tracks', 'updated_at', count_if(updated_at IS NULL) FROM tracks
UNION ALL SELECT 'tracks', 'name', count_if(name IS NULL) FROM tracks
UNION ALL SELECT 'albums', 'album_id', count_if(album_id IS NULL) FROM albums
UNION ALL SELECT 'albums', 'created_at', count_if(created_at IS NULL) FROM albums
UNION ALL SELECT 'albums', 'updated_at', count_if(updated_at IS NULL) FROM albums
UNION ALL SELECT 'albums', 'name', count_if(name IS NULL) FROM albums
UNION ALL SELECT 'artists', 'artist_id', count_if(artist_id IS NULL) FROM artists
UNION ALL SELECT 'artists', 'created_at', count_if(created_at IS NULL) FROM artists
UNION ALL SELECT 'artists', 'updated_at', count_if(updated_at IS NULL) FROM artists
UNION ALL SELECT 'artists', 'name', count_if(name IS NULL) FROM artists
UNION ALL SELECT 'playlists', 'playlist_id', count_if(playlist_id IS NULL) FROM playlists
UNION ALL SELECT 'playlists', 'created_at', count_if(created_at IS NULL) FROM playlists
UNION ALL SELECT 'playlists', 'updated_at', count_if(updated_at IS NULL) FROM playlists
UNION ALL SELECT 'playlists', 'name', count_if(name IS NULL) FROM playlists
UNION ALL SELECT 'playlists', 'owner_id', count_if(owner_id IS NULL) FROM playlists
UNION ALL SELECT 'user_links', 'user_id', count_if(user_id IS NULL) FROM user_links
UNION ALL SELECT 'user_links', 'relation', count_if(relation IS NULL) FROM user_links
UNION ALL SELECT 'user_links', 'target_id', count_if(target_id IS NULL) FROM user_links
UNION ALL SELECT 'user_links', 'created_at', count_if(created_at IS NULL) FROM user_links
UNION ALL SELECT 'user_links', 'updated_at', count_if(updated_at IS NULL) FROM user_links
UNION ALL SELECT 'user_links', 'rank', count_if(rank IS NULL AND relation IN ('top_track', 'top_artist')) FROM user_links
UNION ALL SELECT 'catalog_links', 'parent_id', count_if(parent_id IS NULL) FROM catalog_links
UNION ALL SELECT 'catalog_links', 'relation', count_if(relation IS NULL) FROM catalog_links
UNION ALL SELECT 'catalog_links', 'child_id', count_if(child_id IS NULL) FROM catalog_links
UNION ALL SELECT 'catalog_links', 'created_at', count_if(created_at IS NULL) FROM catalog_links
UNION ALL SELECT 'catalog_links', 'updated_at', count_if(updated_at IS NULL) FROM catalog_links
UNION ALL SELECT 'catalog_links', 'rank', count_if(rank IS NULL AND relation = 'artist_top_track') FROM catalog_links
UNION ALL SELECT 'interactions', 'user_id', count_if(user_id IS NULL) FROM interactions
UNION ALL SELECT 'interactions', 'track_id', count_if(track_id IS NULL) FROM interactions
UNION ALL SELECT 'interactions', 'created_at', count_if(created_at IS NULL) FROM interactions
UNION ALL SELECT 'interactions', 'updated_at', count_if(updated_at IS NULL) FROM interactions"""

# Per day of arrival: feedback health counts.
FEEDBACK_BY_DAY = """WITH e AS (SELECT * FROM feedback_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
c AS (SELECT CAST(received_at AS DATE) AS day,
    CASE WHEN feedback = 'LIKE' THEN 1 WHEN feedback = 'DISLIKE' THEN -1 ELSE 0 END AS code,
    track_id <> '' AND feedback IS NOT NULL AND feedback <> ''
        AND user_id IN (SELECT user_id FROM listeners) AND track_id IN (SELECT track_id FROM tracks) AS counted,
    date_diff('microsecond', event_time, received_at) > 86400000000 AS late
    FROM e)
SELECT day, count(*) AS events, count_if(counted) AS accepted, count_if(NOT counted) AS refused,
    count_if(counted AND code = 1) AS likes, count_if(counted AND code = -1) AS dislikes,
    count_if(counted AND code = 0) AS other,
    CAST(coalesce(sum(CASE WHEN counted THEN code END), 0) AS BIGINT) AS net, count_if(late) AS late
FROM c GROUP BY day"""

# Runs of a listener's punctual events with pauses of half an hour at most.
FEEDBACK_SESSIONS = f"""WITH times AS (SELECT event_id, any_value(event_time) AS event_time, any_value(received_at) AS received_at
    FROM feedback_events GROUP BY event_id),
e AS (SELECT user_id, track_id, code, event_time FROM ({ENCODED_FEEDBACK}) JOIN times USING (event_id)
    WHERE status = 'ok' AND received_at <= event_time + INTERVAL 1 DAY),
marked AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
    count_if(code = 1) AS likes, count_if(code = -1) AS dislikes, count(DISTINCT track_id) AS tracks
FROM numbered GROUP BY user_id, session"""

# The ten tracks most listeners of a country liked within 24 hours, for windows from every full hour on.
TRENDING_TRACKS = f"""WITH times AS (SELECT event_id, any_value(event_time) AS event_time, any_value(received_at) AS received_at
    FROM feedback_events GROUP BY event_id),
likes AS (SELECT coalesce(l.country, '') AS country, e.user_id, e.track_id, date_trunc('hour', t.event_time) AS hour
    FROM ({ENCODED_FEEDBACK}) e JOIN times t USING (event_id) JOIN listeners l USING (user_id)
    WHERE e.status = 'ok' AND e.code = 1 AND t.received_at <= t.event_time + INTERVAL 1 DAY
        AND e.track_id IN (SELECT track_id FROM tracks)),
windows AS (SELECT country, user_id, track_id, hour - to_hours(CAST(back AS INTEGER)) AS window_start FROM likes, range(24) r(back)),
counts AS (SELECT window_start, country, track_id, count(DISTINCT user_id) AS likes FROM windows GROUP BY ALL)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, country,
    CAST(row_number() OVER (PARTITION BY window_start, country ORDER BY likes DESC, track_id COLLATE "C") AS INTEGER) AS pos, track_id, likes
FROM counts QUALIFY pos <= 10"""
