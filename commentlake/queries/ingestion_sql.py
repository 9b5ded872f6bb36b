"""DuckDB SQL equivalents of the queries in :mod:`commentlake.queries.ingestion`."""

from commentlake.queries.cleaning_sql import (
    NEWEST_COMMENTS_PER_VIDEO,
    label_sql,
    preprocess_sql,
    to_utc_sql,
)
from commentlake.queries.dashboard_sql import video_stats_sql

VIDEO_SEARCH = f"""
SELECT keyword, (row_number() OVER (PARTITION BY keyword ORDER BY published_at DESC, video_id))::INT AS place,
       video_id, published_at
FROM (SELECT DISTINCT keyword FROM search_runs)
JOIN (SELECT * REPLACE ({to_utc_sql("published_at")} AS published_at) FROM video_catalog)
  ON contains(lower(title), lower(keyword)) OR contains(lower(description), lower(keyword))
WHERE published_at >= TIMESTAMP '2026-04-29 12:00:00' - INTERVAL 60 DAY
QUALIFY place <= 50"""

SEARCH_VIDEO_IDS = """
SELECT run_id, hit_no, keyword, hit.id.video_id AS video_id
FROM (SELECT run_id, keyword, unnest(hits) AS hit, generate_subscripts(hits, 1)::INT AS hit_no FROM search_runs)
WHERE video_id IS NOT NULL"""

VIDEO_VIEW_COUNTS = f"""
SELECT run_id, entry.id AS video_id,
       if(regexp_full_match(entry.stats.view_count, '[0-9]{{1,18}}'), TRY_CAST(entry.stats.view_count AS BIGINT), 0)
           AS view_count,
       {to_utc_sql("received_at")} AS received_at
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS n FROM statistics_pages)
WHERE entry.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, entry.id ORDER BY response_id DESC, n DESC) = 1"""

COLLECT_KEYWORD_COMMENTS = f"""
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY video_place, place) AS row_no,
       row_id, video_id, author, text, like_count, published_at, fetched_at, coalesce(told, 0) AS view_count
FROM (SELECT keyword, place AS video_place, video_id FROM ({VIDEO_SEARCH}))
JOIN (SELECT video_id, place, row_id FROM ({NEWEST_COMMENTS_PER_VIDEO})) USING (video_id)
JOIN raw_comments USING (video_id, row_id)
LEFT JOIN (SELECT video_id, first(view_count ORDER BY received_at DESC, run_id DESC) AS told
           FROM ({VIDEO_VIEW_COUNTS}) GROUP BY video_id) USING (video_id)"""

_PAGES = """
SELECT *, coalesce(json_type(answer) = 'OBJECT' AND (answer ->> 'error') IS NULL, false) AS is_good,
       if(is_good, json_extract(answer, '$.items[*]'), []) AS items,
       if(is_good, nullif(answer ->> 'nextPageToken', ''), NULL) AS next_token
FROM (SELECT *, if(json_valid(body), body, NULL) AS answer FROM (SELECT DISTINCT * FROM thread_pages))"""

FLATTEN_THREAD_PAGES = f"""
SELECT page_id, item_no, run_id, video_id, snippet ->> 'authorDisplayName' AS author, snippet ->> 'textDisplay' AS text,
       (snippet ->> 'likeCount')::BIGINT AS like_count, snippet ->> 'publishedAt' AS published_at,
       {to_utc_sql("received_at")} AS fetched_at
FROM (SELECT page_id, run_id, video_id, received_at, generate_subscripts(items, 1)::INT AS item_no,
             json_extract(unnest(items), '$.snippet.topLevelComment.snippet') AS snippet
      FROM ({_PAGES}))"""

FAILED_THREAD_PAGES = f"""
SELECT page_id, run_id, video_id, page_token,
       CASE WHEN body IS NULL THEN 'timeout' WHEN contains(body, 'commentsDisabled') THEN 'disabled'
            WHEN json_type(answer) = 'OBJECT' THEN 'error' ELSE 'malformed' END AS problem,
       TRY_CAST(answer ->> '$.error.code' AS INT) AS code, answer ->> '$.error.errors[0].reason' AS reason,
       bool_or(is_good) OVER (PARTITION BY run_id, video_id, page_token ORDER BY page_id DESC) AS is_superseded
FROM ({_PAGES}) QUALIFY NOT is_good"""

FOLLOW_PAGE_TOKENS = f"""
WITH RECURSIVE answered AS MATERIALIZED (
    SELECT run_id, video_id, page_id, page_token, next_token, is_good, len(items) AS comments FROM ({_PAGES})
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, video_id, page_token)),
walk AS (
    SELECT *, [page_id] AS visited, 0::BIGINT AS comments_before FROM answered WHERE page_token IS NULL
    UNION ALL
    SELECT a.*, list_append(w.visited, a.page_id), w.comments_before + w.comments
    FROM walk w JOIN answered a ON a.run_id = w.run_id AND a.video_id = w.video_id AND a.page_token = w.next_token
    WHERE NOT list_contains(w.visited, a.page_id))
SELECT run_id, video_id, len(visited)::INT AS page_no, page_id, is_good, comments, comments_before FROM walk"""

FETCH_OUTCOMES = f"""
WITH chains AS (
    SELECT run_id, video_id, sum(comments) AS n, arg_max(page_id, page_no) AS page_id
    FROM ({FOLLOW_PAGE_TOKENS}) GROUP BY ALL)
SELECT run_id, video_id,
       CASE WHEN coalesce(n, 0) >= max_comments THEN 'capped' WHEN n IS NULL THEN 'missing'
            WHEN NOT is_good AND contains(body, 'commentsDisabled') THEN 'disabled' WHEN NOT is_good THEN 'failed'
            WHEN next_token IS NOT NULL THEN 'broken' ELSE 'complete' END AS outcome,
       if(outcome = 'capped', greatest(max_comments, 0), coalesce(n, 0))::BIGINT AS comments
FROM (SELECT DISTINCT run_id, video_id FROM ({SEARCH_VIDEO_IDS}))
JOIN search_runs USING (run_id)
LEFT JOIN chains USING (run_id, video_id)
LEFT JOIN (SELECT page_id, body, is_good, next_token FROM ({_PAGES})) USING (page_id)"""

INGEST_COMMENTS = f"""
WITH kept AS (
    FROM ({SEARCH_VIDEO_IDS})
    JOIN (SELECT run_id, max_comments FROM search_runs) USING (run_id)
    JOIN ({FOLLOW_PAGE_TOKENS}) USING (run_id, video_id)
    JOIN ({FLATTEN_THREAD_PAGES}) USING (run_id, video_id, page_id)
    QUALIFY max_comments IS NULL
         OR row_number() OVER (PARTITION BY run_id, hit_no ORDER BY page_no, item_no) <= max_comments)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY hit_no, page_no, item_no) AS row_no,
       video_id, author, text, like_count, published_at, fetched_at, coalesce(view_count, 0) AS view_count
FROM kept LEFT JOIN ({VIDEO_VIEW_COUNTS}) USING (run_id, video_id)"""

INGEST_RUN_SUMMARY = f"""
SELECT run_id, keyword, coalesce(len([hit FOR hit IN hits IF hit.id.video_id IS NOT NULL]), 0) AS videos_found,
       coalesce(n, 0) AS comments,
       if(n > 0, 'comments_' || replace(keyword, ' ', '_') || strftime({to_utc_sql("started_at")}, '_%Y%m%d_%H%M%S'), NULL)
           AS snapshot_name
FROM search_runs LEFT JOIN (SELECT run_id, count(*) AS n FROM ({INGEST_COMMENTS}) GROUP BY run_id) USING (run_id)"""

RESPONSES_TO_VIDEO_STATS = video_stats_sql(
    label_sql(preprocess_sql(INGEST_COMMENTS, order="run_id, row_no"))
)

BACKFILL_VIEW_COUNTS = f"""
SELECT row_id, video_id, coalesce(view_count, told, 0) AS view_count,
       CASE WHEN raw_comments.view_count IS NOT NULL THEN 'snapshot' WHEN told IS NULL THEN 'default'
            ELSE 'statistics' END AS origin
FROM raw_comments
LEFT JOIN (SELECT video_id, first(view_count ORDER BY received_at DESC, run_id DESC) AS told
           FROM ({VIDEO_VIEW_COUNTS}) GROUP BY video_id) USING (video_id)"""
