"""DuckDB reference queries for :mod:`commentlake.queries.cleaning`, and SQL builders shared with other queries."""

WHITE_SPACE = r"\t-\r \x{85}\p{Z}"
POSITIVE = "['good', 'great', 'love', 'amazing', 'nice', 'best']"
NEGATIVE = "['bad', 'hate', 'terrible', 'worst', 'awful']"


def to_utc_sql(timestamp_expr: str) -> str:
    """Build SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def parse_timestamp_sql(text_expr: str) -> str:
    """Build SQL that parses a timestamp string, returning null if it is invalid."""
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z?"
    is_valid = f"regexp_full_match({text_expr}, '{pattern}') AND {text_expr} >= '0001'"
    return (
        f"CASE WHEN {is_valid} THEN TRY_CAST(rtrim({text_expr}, 'Z') AS TIMESTAMP) END"
    )


def tokenize_sql(relation: str) -> str:
    """Build SQL that tokenizes the distinct values of the ``text`` column in ``relation``."""
    return rf"""
    WITH emoji AS (SELECT unnest(generate_series(first_code, last_code)) AS code FROM emoji_ranges),
    unlinked AS (
        SELECT text, regexp_replace(regexp_replace(text, '(http|www)[^{WHITE_SPACE}]+', '', 'g'),
                                    '[0-9#*]\x{{FE0F}}?\x{{20E3}}', '', 'g') AS rest
        FROM (SELECT DISTINCT text FROM {relation})),
    pieces AS (
        SELECT text, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
        FROM (SELECT text, regexp_extract_all(rest, '[[:ascii:]]+|[^[:ascii:]]') AS parts FROM unlinked)),
    runs AS (
        SELECT text, regexp_extract_all(string_agg(piece, '' ORDER BY n), '[A-Za-z]+') AS letters
        FROM pieces WHERE unicode(piece) NOT IN (FROM emoji) GROUP BY text),
    split AS (
        SELECT text, flatten([
            if(lower(w) IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'),
               [lower(w[:3]), lower(w[4:])], [lower(w)]) FOR w IN letters]) AS tokens
        FROM runs),
    judged AS (
        SELECT *, CASE WHEN length(token) < 3 THEN 'short'
                       WHEN token IN (SELECT word FROM stop_words WHERE list_name = 'cleaning') THEN 'stop'
                       ELSE 'kept' END AS verdict
        FROM (SELECT text, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token FROM split))
    SELECT judged.*, if(verdict = 'kept', coalesce(noun_lemmas.lemma, token), NULL) AS lemma
    FROM judged LEFT JOIN noun_lemmas ON word = token"""


def clean_text_sql(query: str) -> str:
    """Build SQL that adds a ``cleaned_text`` column derived from the ``text`` column of ``query``."""
    return f"""
    WITH given AS MATERIALIZED ({query}),
    joined AS (SELECT text, string_agg(lemma, ' ' ORDER BY token_no) AS kept FROM ({tokenize_sql("given")}) GROUP BY text)
    SELECT given.*, coalesce(kept, '') AS cleaned_text FROM given LEFT JOIN joined USING (text)"""


def score_sql(text_or_tokens: str) -> str:
    """Build SQL for the rule-based sentiment score of a text (substring match) or token list (whole-word match)."""
    count_template = "len([w FOR w IN {} IF contains({}, w)])"
    return f"({count_template.format(POSITIVE, text_or_tokens)} - {count_template.format(NEGATIVE, text_or_tokens)})::INT"


def sentiment_sql(text_or_tokens: str) -> str:
    """Build SQL for the rule-based sentiment label of a text or token list."""
    return f"CASE sign({score_sql(text_or_tokens)}) WHEN 1 THEN 'good' WHEN -1 THEN 'bad' ELSE 'neutral' END"


def preprocess_sql(query: str, group: str = "text", order: str = "row_id") -> str:
    """Build SQL that keeps the first row per ``group`` in ``query``, cleans its text and drops empty results."""
    is_first = f"row_number() OVER (PARTITION BY {group} ORDER BY {order}) = 1"
    dedup_query = f"FROM ({query}) WHERE text IS NOT NULL QUALIFY {is_first}"
    return f"SELECT * FROM ({clean_text_sql(dedup_query)}) WHERE cleaned_text <> ''"


def label_sql(query: str) -> str:
    """Build SQL that adds ``score`` and ``sentiment`` to the processed rows of ``query`` and parses ``published_at``."""
    return f"""
    SELECT * REPLACE ({parse_timestamp_sql("published_at")} AS published_at),
           {score_sql("cleaned_text")} AS score, {sentiment_sql("cleaned_text")} AS sentiment
    FROM ({query})"""


PARSE_TIMESTAMPS = f"""
SELECT *, published_at::DATE AS published_day
FROM (SELECT row_id, {parse_timestamp_sql("published_at")} AS published_at, {parse_timestamp_sql("fetched_at")} AS fetched_at
      FROM raw_comments)"""

DEDUP_TEXT = """
SELECT row_id, file_id, video_id, author, text, like_count, copies
FROM raw_comments
JOIN (SELECT min(row_id) AS row_id, count(*) AS copies FROM raw_comments WHERE text IS NOT NULL GROUP BY text)
USING (row_id)"""


def latest_versions_sql(relation: str) -> str:
    """Build SQL that selects the most recently fetched version of each comment in ``relation``."""
    return f"""
    SELECT row_id, video_id, author, text, published_at, like_count, view_count, fetched_at,
           count(DISTINCT file_id) OVER same AS snapshots
    FROM (SELECT * REPLACE ({parse_timestamp_sql("fetched_at")} AS fetched_at) FROM {relation})
    WINDOW same AS (PARTITION BY video_id, author, text, published_at)
    QUALIFY row_number() OVER (same ORDER BY fetched_at DESC NULLS LAST, row_id DESC) = 1"""


LATEST_COMMENT_VERSIONS = latest_versions_sql("raw_comments")

NEWEST_COMMENTS_PER_VIDEO = f"""
SELECT video_id,
       (row_number() OVER (PARTITION BY video_id ORDER BY published_at DESC NULLS LAST, row_id))::INT AS place,
       row_id, author, text, like_count, published_at
FROM (SELECT * REPLACE ({parse_timestamp_sql("published_at")} AS published_at) FROM ({LATEST_COMMENT_VERSIONS}))
QUALIFY place <= 100"""

CLEAN_TEXT = f"SELECT row_id, cleaned_text FROM ({clean_text_sql('FROM raw_comments')})"

_DECODED_COMMENTS = """
SELECT row_id, CASE WHEN text IS NOT NULL THEN coalesce(array_to_string([
    CASE part WHEN '&amp;' THEN '&' WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&quot;' THEN '"'
              WHEN '&#39;' THEN '''' ELSE part END
    FOR part IN regexp_extract_all(regexp_replace(text, '<[^>]*>', ' ', 'g'), '&(?:amp|lt|gt|quot|#39);|&|[^&]+')
], ''), '') END AS text
FROM raw_comments"""

CLEAN_TEXT_DECODED = f"SELECT row_id, text AS plain_text, cleaned_text FROM ({clean_text_sql(_DECODED_COMMENTS)})"

COMMENT_TOKENS = f"""
SELECT row_id, token_no, token, verdict, lemma FROM raw_comments JOIN ({tokenize_sql("raw_comments")}) USING (text)"""

PREPROCESS_COMMENTS = preprocess_sql("FROM raw_comments")

PREPROCESS_EACH_SNAPSHOT = preprocess_sql("FROM raw_comments", group="file_id, text")

PREPROCESS_LATEST_SNAPSHOT = preprocess_sql(r"""
FROM raw_comments WHERE file_id = (
    SELECT file_id FROM snapshot_files WHERE regexp_full_match(file_path, 'comments_[^/]*[0-9]{8}_[0-9]{6}\.csv')
    ORDER BY right(file_path, 19) DESC, file_path DESC LIMIT 1)""")

PREPROCESS_DROP_COUNTS = f"""
SELECT file_id, count(*) AS loaded, count(*) - count(text) AS null_text,
       count(text) - count(DISTINCT text) AS repeated_text,
       count(DISTINCT text) FILTER (cleaned_text = '') AS cleaned_empty,
       count(DISTINCT text) FILTER (cleaned_text <> '') AS kept
FROM ({clean_text_sql("FROM raw_comments")}) GROUP BY file_id"""

PROCESSED_PREVIEWS = f"""
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY row_id))::INT AS place,
       row_id, video_id, text, cleaned_text, sentiment
FROM ({label_sql(PREPROCESS_EACH_SNAPSHOT)}) QUALIFY place <= 5"""

LABEL_COMMENTS = f"""
SELECT row_id, video_id, like_count, view_count, published_at, cleaned_text, score, sentiment
FROM ({label_sql(PREPROCESS_COMMENTS)})"""

SQL_SENTIMENT_COUNTS = f"""
SELECT {sentiment_sql("cleaned_text")} AS sentiment, count(*) AS comments,
       count(*) FILTER (cleaned_text = '') AS empty_comments
FROM ({CLEAN_TEXT}) GROUP BY 1"""
