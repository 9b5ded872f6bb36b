"""DuckDB SQL equivalents of the queries in :mod:`commentlake.queries.files`."""

from commentlake.queries.cleaning_sql import label_sql, preprocess_sql, to_utc_sql

READ_JSON_SNAPSHOTS = """
SELECT inbox_id, record_no, file_name, record ->> 'video_id' AS video_id, record ->> 'author' AS author,
       record ->> 'text' AS text, (record ->> 'like_count')::BIGINT AS like_count,
       record ->> 'published_at' AS published_at, record ->> 'fetched_at' AS fetched_at,
       (record ->> 'view_count')::BIGINT AS view_count
FROM (SELECT inbox_id, file_name, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
      FROM (SELECT *, json_extract(if(json_valid(file_text), file_text, NULL), '$[*]') AS records
            FROM inbox_files WHERE ends_with(file_name, '.json')))"""

CHECK_SNAPSHOT_COLUMNS = r"""
SELECT inbox_id, file_name,
       concat_ws(',', if('like_count' IN names, NULL, 'like_count'), if('text' IN names, NULL, 'text'),
                 if('view_count' IN names, NULL, 'view_count')) AS missing_columns,
       'text' IN names AS can_preprocess, missing_columns = '' AS can_train, 'published_at' IN names AS has_dates
FROM (SELECT *, string_split(regexp_split_to_array(coalesce(file_text, ''), '\r?\n')[1], ',') AS names
      FROM inbox_files WHERE ends_with(file_name, '.csv'))"""

EXPORT_JSON_SNAPSHOTS = "SELECT * FROM raw_comments"

EXPORT_CSV_SNAPSHOTS = """
SELECT * REPLACE (nullif(video_id, '') AS video_id, nullif(author, '') AS author, nullif(text, '') AS text,
                  nullif(published_at, '') AS published_at, nullif(fetched_at, '') AS fetched_at)
FROM raw_comments"""

_CSV_FILES = f"""
SELECT *, modified_at > TIMESTAMP '2026-04-28 12:00:00' AS is_recent, NOT contains(file_path, '/') AS is_top_level,
       (SELECT count(*) FROM raw_comments WHERE raw_comments.file_id = listed.file_id) AS comments
FROM (SELECT * REPLACE ({to_utc_sql("modified_at")} AS modified_at) FROM snapshot_files) AS listed
WHERE ends_with(file_path, '.csv')"""

FILE_EXPLORER_REPORT = f"""
SELECT file_id, row_number() OVER (ORDER BY modified_at DESC, file_path) AS place, file_path,
       string_split(file_path, '/')[-1] AS file_name, modified_at,
       file_path || strftime(modified_at, ' (%Y-%m-%d %H:%M)') AS caption, is_recent, comments
FROM ({_CSV_FILES})"""

LATEST_FILES = f"""
WITH candidates AS (SELECT file_id, file_path, modified_at, comments FROM ({_CSV_FILES}) WHERE is_top_level)
(SELECT 'modified' AS chosen_by, * FROM candidates ORDER BY modified_at DESC, file_path DESC LIMIT 1)
UNION ALL
(SELECT 'name', * FROM candidates WHERE starts_with(file_path, 'comments_') ORDER BY file_path DESC LIMIT 1)
UNION ALL
(SELECT 'stamp', * FROM candidates WHERE regexp_full_match(file_path, '(?s)comments_.*[0-9]{{8}}_[0-9]{{6}}[.]csv')
 ORDER BY right(file_path, 19) DESC, file_path DESC LIMIT 1)"""

FILES_BY_DATE = f"""
SELECT modified_at::DATE AS modified_day, (row_number() OVER (ORDER BY modified_day DESC))::INT AS place,
       count(*) AS files, count(*) FILTER (is_recent) AS recent_files,
       first(file_path ORDER BY modified_at DESC, file_path) AS newest_path
FROM ({_CSV_FILES}) GROUP BY modified_day"""

SNAPSHOT_TOTALS = f"""
SELECT count(*) AS total_files, coalesce(sum(comments), 0)::BIGINT AS total_comments,
       count(*) FILTER (is_recent) AS recent_files, max(modified_at) AS last_updated
FROM ({_CSV_FILES})"""

SNAPSHOT_PREVIEWS = f"""
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY row_id))::INT AS place, file_path,
       strftime(modified_at, '%Y-%m-%d %H:%M:%S') AS modified_text, raw_comments.* EXCLUDE (file_id)
FROM ({_CSV_FILES}) JOIN raw_comments USING (file_id) WHERE is_top_level QUALIFY place <= 10"""

_ROWS_BY_DAY = f"SELECT raw_comments.*, modified_at::DATE AS day FROM raw_comments JOIN ({_CSV_FILES}) USING (file_id)"

PROCESSED_RUNS_CATALOG = f"""
SELECT strftime(processed_at, '%Y%m%d_%H%M%S') AS run_name, (rank() OVER (ORDER BY processed_at DESC))::INT AS place,
       processed_at, processed_at > TIMESTAMP '2026-04-28 12:00:00' AS is_recent, count(sentiment) AS comments,
       count(*) FILTER (sentiment = 'good') AS good_comments, count(*) FILTER (sentiment = 'bad') AS bad_comments,
       count(*) FILTER (sentiment = 'neutral') AS neutral_comments
FROM (SELECT modified_at::DATE AS day, max(modified_at) AS processed_at FROM ({_CSV_FILES}) GROUP BY day)
LEFT JOIN ({label_sql(preprocess_sql(_ROWS_BY_DAY, group="day, text"))}) USING (day)
GROUP BY processed_at"""
