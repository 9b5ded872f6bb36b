"""DuckDB reference queries for :mod:`commentlake.queries.dashboard`."""

from commentlake.queries.cleaning_sql import (
    LABEL_COMMENTS,
    PREPROCESS_COMMENTS,
    PREPROCESS_EACH_SNAPSHOT,
    label_sql,
)

SENTIMENTS = "(VALUES ('bad'), ('good'), ('neutral'))"

_DATED_COMMENTS = f"SELECT *, published_at::DATE AS published_day FROM ({LABEL_COMMENTS}) WHERE published_at IS NOT NULL"
_SENTIMENT_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (sentiment = '{label}') AS {label}"
    for label in ("bad", "good", "neutral")
)
_DATE_RANGE_COLUMNS = (
    "min(published_at)::DATE AS first_day, max(published_at)::DATE AS last_day"
)
_KPI_COLUMNS = """
count(*) AS total_comments, count(DISTINCT video_id) AS unique_videos,
coalesce(sum(like_count), 0)::BIGINT AS total_likes,
avg(CASE sentiment WHEN 'good' THEN 100 WHEN 'neutral' THEN 50 ELSE 0 END) AS sentiment_score"""


def video_stats_sql(query: str) -> str:
    """Build SQL that computes per-video statistics from the labelled rows of ``query``, excluding undated comments."""
    return f"""
    SELECT video_id, count(*) AS comments, coalesce(sum(like_count), 0)::BIGINT AS total_likes,
           avg(like_count) AS avg_likes, count(*) FILTER (sentiment = 'good') AS good_comments,
           count(*) FILTER (sentiment = 'bad') AS bad_comments,
           count(*) FILTER (sentiment = 'neutral') AS neutral_comments
    FROM ({query}) WHERE published_at IS NOT NULL GROUP BY video_id"""


def explode_words_sql(query: str) -> str:
    """Build SQL that explodes the processed rows of ``query`` into one row per ``word``, with its position ``word_no``."""
    return f"""
    SELECT row_id, file_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT *, string_split(cleaned_text, ' ') AS words FROM ({query}))"""


INSIGHTS_REPORT = f"SELECT {_KPI_COLUMNS} FROM ({_DATED_COMMENTS})"

FILTER_COMMENTS = f"""
SELECT row_id, video_id, published_at, like_count, cleaned_text, sentiment FROM ({_DATED_COMMENTS})
WHERE sentiment <> 'neutral' AND published_day BETWEEN DATE '2026-03-10' AND DATE '2026-04-10'
  AND video_id IN (SELECT video_id FROM video_catalog WHERE regexp_matches(title, '[uU][pP][dD][aA][tT][eE]'))"""

FILTERED_INSIGHTS_REPORT = (
    f"SELECT {_KPI_COLUMNS}, {_DATE_RANGE_COLUMNS} FROM ({FILTER_COMMENTS})"
)

KPIS_BY_FILTER = f"""
SELECT video_id, published_day, sentiment, {_KPI_COLUMNS} FROM ({_DATED_COMMENTS})
GROUP BY CUBE (video_id, published_day, sentiment) HAVING count(*) > 0"""

SENTIMENT_BREAKDOWN = f"""
SELECT sentiment, count(row_id) AS comments,
       coalesce(100 * comments / nullif(sum(comments) OVER (), 0), 0) AS percentage
FROM {SENTIMENTS} AS classes(sentiment) LEFT JOIN ({_DATED_COMMENTS}) USING (sentiment) GROUP BY sentiment"""


def _daily_counts_sql(series_key: str) -> str:
    return f"""
    WITH dated AS MATERIALIZED (SELECT *, {series_key} AS series FROM ({_DATED_COMMENTS})),
    calendar AS (
        SELECT series, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS published_day
        FROM (SELECT series, {_DATE_RANGE_COLUMNS} FROM dated GROUP BY series))
    SELECT series, published_day, count(row_id) AS comments, {_SENTIMENT_COUNT_COLUMNS}
    FROM calendar LEFT JOIN dated USING (series, published_day) GROUP BY ALL"""


DAILY_COMMENTS = f"SELECT published_day, comments FROM ({_daily_counts_sql('0')})"

DAILY_COMMENTS_PER_VIDEO = f"SELECT series AS video_id, * EXCLUDE (series) FROM ({_daily_counts_sql('video_id')})"

SENTIMENT_TREND_WIDE = f"SELECT published_day, {_SENTIMENT_COUNT_COLUMNS} FROM ({_DATED_COMMENTS}) GROUP BY published_day"

SENTIMENT_TREND = f"""
WITH dated AS MATERIALIZED ({_DATED_COMMENTS}),
grid AS (SELECT published_day, unnest((SELECT list(DISTINCT sentiment) FROM dated)) AS sentiment
         FROM (SELECT DISTINCT published_day FROM dated))
SELECT published_day, sentiment, count(row_id) AS comments
FROM grid LEFT JOIN dated USING (published_day, sentiment) GROUP BY ALL"""

VIDEO_STATS = video_stats_sql(LABEL_COMMENTS)

TOP_VIDEOS = f"""
SELECT video_id, (row_number() OVER (ORDER BY comments DESC, video_id))::INT AS place, comments, total_likes
FROM ({VIDEO_STATS}) QUALIFY place <= 10"""

ENGAGEMENT_TOP10 = f"""
WITH videos AS (
    SELECT video_id, coalesce(sum(like_count), 0) AS likes, nullif(count(like_count), 0) AS n,
           max(like_count) AS max_likes, count(*) AS comment_count, 100 * likes // n AS cents, 100 * likes % n AS rest
    FROM ({PREPROCESS_COMMENTS}) GROUP BY video_id)
SELECT video_id, (row_number() OVER (ORDER BY likes DESC, video_id))::INT AS place, likes::BIGINT AS total_likes,
       (cents + (2 * rest > n OR 2 * rest = n AND cents % 2 = 1)::INT) / 100 AS avg_likes, max_likes, comment_count
FROM videos QUALIFY place <= 10"""

VIDEO_SENTIMENT_HEATMAP = f"""
SELECT video_id, (row_number() OVER (ORDER BY video_id))::INT AS place, {_SENTIMENT_COUNT_COLUMNS}
FROM ({LABEL_COMMENTS}) GROUP BY video_id QUALIFY place <= 10"""

RANKED_WORDS = f"""
SELECT word, (row_number() OVER (ORDER BY count(*) DESC, min([row_id, word_no])))::INT AS place, count(*) AS frequency
FROM ({explode_words_sql(PREPROCESS_COMMENTS)}) GROUP BY word"""

TOP_WORDS = f"SELECT * FROM ({RANKED_WORDS}) WHERE place <= 20"

TOP_WORDS_PER_SNAPSHOT = f"""
SELECT file_id, word,
       (row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, min([row_id, word_no])))::INT AS place,
       count(*) AS frequency
FROM ({explode_words_sql(PREPROCESS_EACH_SNAPSHOT)}) GROUP BY file_id, word QUALIFY place <= 20"""

ADVANCED_REPORT = f"""
SELECT 'words' AS section, place, 'frequency' AS measure, word AS subject, frequency::DOUBLE AS amount
FROM ({TOP_WORDS})
UNION ALL
SELECT 'heatmap', place, unnest(['bad', 'good', 'neutral']), video_id, unnest([bad, good, neutral])
FROM ({VIDEO_SENTIMENT_HEATMAP})
UNION ALL
SELECT 'engagement', place, unnest(['total_likes', 'avg_likes', 'max_likes', 'comment_count']), video_id,
       unnest([total_likes, avg_likes, max_likes, comment_count])
FROM ({ENGAGEMENT_TOP10})"""

DATE_BOUNDS = f"""
SELECT coalesce(min(published_at)::DATE, DATE '2026-03-30') AS first_day,
       coalesce(max(published_at)::DATE, DATE '2026-04-29') AS last_day, count(*) - count(published_at) AS undated
FROM ({LABEL_COMMENTS})"""

VIDEO_FILTER_OPTIONS = f"SELECT video_id, min(row_id) AS first_row_id FROM ({PREPROCESS_COMMENTS}) GROUP BY video_id"

RECENT_COMMENTS = f"""
SELECT row_id, video_id, published_at, like_count, cleaned_text, sentiment FROM ({LABEL_COMMENTS})
WHERE published_at > TIMESTAMP '2026-04-28 12:00:00'"""

SNAPSHOT_KPIS = f"""
SELECT file_id, {_KPI_COLUMNS}, {_DATE_RANGE_COLUMNS} FROM ({label_sql(PREPROCESS_EACH_SNAPSHOT)})
WHERE published_at IS NOT NULL GROUP BY file_id"""

SNAPSHOT_SENTIMENT_BREAKDOWN = f"""
SELECT file_id, class AS sentiment, count(*) FILTER (sentiment = class) AS comments,
       100 * comments / count(*) AS percentage
FROM (SELECT file_id, sentiment, unnest(['bad', 'good', 'neutral']) AS class
      FROM ({label_sql(PREPROCESS_EACH_SNAPSHOT)}))
GROUP BY file_id, class"""

SNAPSHOT_DASHBOARD_REPORT = f"""
WITH comments AS MATERIALIZED (SELECT *, published_at::DATE AS day FROM ({label_sql(PREPROCESS_EACH_SNAPSHOT)})),
dated AS (FROM comments WHERE day IS NOT NULL),
spans AS (
    SELECT file_id, {_DATE_RANGE_COLUMNS}, list(DISTINCT day) AS days, list(DISTINCT sentiment) AS seen FROM dated GROUP BY file_id),
calendar AS (SELECT file_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans),
grid AS (SELECT file_id, day, unnest(seen) AS sentiment FROM (SELECT *, unnest(days) AS day FROM spans)),
stats AS (
    SELECT file_id, video_id, count(*) AS n, coalesce(sum(like_count), 0) AS likes, avg(like_count) AS mean,
           {_SENTIMENT_COUNT_COLUMNS}
    FROM dated GROUP BY ALL),
videos AS (
    SELECT file_id, video_id, count(*) AS texts, coalesce(sum(like_count), 0) AS likes, max(like_count) AS most,
           nullif(count(like_count), 0) AS n, 100 * likes // n AS cents, 100 * likes % n AS rest, {_SENTIMENT_COUNT_COLUMNS}
    FROM comments GROUP BY file_id, video_id),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY video_id))::INT AS by_id,
           (row_number() OVER (PARTITION BY file_id ORDER BY likes DESC, video_id))::INT AS by_likes,
           (cents + (2 * rest > n OR 2 * rest = n AND cents % 2 = 1)::INT) / 100 AS mean
    FROM videos)
SELECT file_id, 'daily' AS section, day::VARCHAR AS subject, 'comments' AS measure, NULL::INT AS place,
       count(row_id)::DOUBLE AS amount
FROM calendar LEFT JOIN dated USING (file_id, day) GROUP BY file_id, day
UNION ALL
SELECT file_id, 'trend', day::VARCHAR, sentiment, NULL, count(row_id)
FROM grid LEFT JOIN dated USING (file_id, day, sentiment) GROUP BY file_id, day, sentiment
UNION ALL
SELECT file_id, 'videos', video_id,
       unnest(['comments', 'total_likes', 'avg_likes', 'good_comments', 'bad_comments', 'neutral_comments']),
       NULL, unnest([n, likes, mean, good, bad, neutral])
FROM stats
UNION ALL
SELECT file_id, 'heatmap', video_id, unnest(['bad', 'good', 'neutral']), by_id, unnest([bad, good, neutral])
FROM ranked WHERE by_id <= 10
UNION ALL
SELECT file_id, 'engagement', video_id, unnest(['total_likes', 'avg_likes', 'max_likes', 'comment_count']), by_likes,
       unnest([likes, mean, most, texts])
FROM ranked WHERE by_likes <= 10"""
