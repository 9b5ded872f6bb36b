"""DuckDB SQL equivalents of the queries in :mod:`commentlake.queries.features`."""

from commentlake.queries.cleaning_sql import (
    LABEL_COMMENTS,
    PREPROCESS_COMMENTS,
    clean_text_sql,
)
from commentlake.queries.dashboard_sql import RANKED_WORDS, explode_words_sql


def _term_counts_sql(source_sql: str) -> str:
    return f"""
    WITH kept AS MATERIALIZED (
        SELECT row_id, word, word || ' ' || lead(word) OVER (PARTITION BY row_id ORDER BY word_no) AS pair
        FROM ({explode_words_sql(source_sql)})
        WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop_words WHERE list_name = 'features'))
    SELECT row_id, word AS term, 1 AS words, count(*) AS term_count FROM kept GROUP BY row_id, word
    UNION ALL
    SELECT row_id, pair, 2, count(*) FROM kept WHERE pair IS NOT NULL GROUP BY row_id, pair"""


FEATURE_TERMS = _term_counts_sql(PREPROCESS_COMMENTS)

TFIDF_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, total_count, doc_count,
       ln((1 + (SELECT count(*) FROM ({PREPROCESS_COMMENTS}))) / (1 + doc_count)) + 1 AS idf
FROM (SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count FROM ({FEATURE_TERMS})
      GROUP BY term ORDER BY total_count DESC, term LIMIT 5000)"""


def _tfidf_weights_sql(terms_sql: str) -> str:
    return f"""
    SELECT row_id, term, term_index,
           term_count * idf / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY row_id)) AS weight
    FROM ({terms_sql}) JOIN ({TFIDF_VOCABULARY}) USING (term)"""


TFIDF_WEIGHTS = _tfidf_weights_sql(FEATURE_TERMS)

_CLEANED_SUBMITTED_TEXTS = clean_text_sql(
    "SELECT text_id AS row_id, NULL AS file_id, text FROM typed_texts"
)

TFIDF_NEW_TEXTS = f"SELECT row_id AS text_id, term, term_index, weight FROM ({_tfidf_weights_sql(_term_counts_sql(_CLEANED_SUBMITTED_TEXTS))})"

SCALE_COUNTS = f"""
SELECT row_id,
       coalesce((likes - avg(likes) OVER ()) / nullif(stddev_pop(likes) OVER (), 0), 0) AS like_standard,
       coalesce((seen - avg(seen) OVER ()) / nullif(stddev_pop(seen) OVER (), 0), 0) AS view_standard,
       likes / greatest(max(likes) OVER (), 1) AS like_maxabs, seen / greatest(max(seen) OVER (), 1) AS view_maxabs
FROM (SELECT row_id, coalesce(like_count, 0) AS likes, coalesce(view_count, 0) AS seen FROM ({PREPROCESS_COMMENTS}))"""

FEATURE_VECTORS = f"""
WITH entries AS (
    SELECT row_id, term_index AS feature_index, weight AS feature_value FROM ({TFIDF_WEIGHTS})
    UNION ALL
    SELECT row_id, (SELECT count(*)::INT FROM ({TFIDF_VOCABULARY})) + unnest([0, 1]),
           unnest([like_standard, view_standard])
    FROM ({SCALE_COUNTS}))
SELECT entries.*, sentiment FROM entries JOIN ({LABEL_COMMENTS}) USING (row_id)"""

TRAINING_SUMMARY = f"""
SELECT count(*) AS dataset_size, count(*) * 4 // 5 AS train_size, dataset_size - train_size AS test_size,
       count(*) FILTER (sentiment = 'good') AS good, count(*) FILTER (sentiment = 'bad') AS bad,
       count(*) FILTER (sentiment = 'neutral') AS neutral
FROM ({LABEL_COMMENTS})"""

TOKEN_SEQUENCES = f"""
SELECT row_id, list_reverse(list_resize(backwards, 100, 0)) AS token_ids, len(backwards)::INT AS known_words
FROM (SELECT row_id, coalesce(list(place ORDER BY word_no DESC) FILTER (place < 5000), []) AS backwards
      FROM ({explode_words_sql(PREPROCESS_COMMENTS)}) JOIN ({RANKED_WORDS}) USING (word) GROUP BY row_id)"""

ENCODE_LABELS = f"""
SELECT row_id, sentiment, label_index, [(i = label_index)::INT FOR i IN range(classes)] AS one_hot
FROM (SELECT *, (dense_rank() OVER (ORDER BY sentiment) - 1)::INT AS label_index,
             count(DISTINCT sentiment) OVER () AS classes
      FROM ({LABEL_COMMENTS}))"""
