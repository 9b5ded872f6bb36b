"""DuckDB SQL equivalents of the queries in :mod:`commentlake.queries.models` that need no fitted model."""

from commentlake.queries.cleaning_sql import (
    LABEL_COMMENTS,
    WHITE_SPACE,
    sentiment_sql,
    clean_text_sql,
)

ANALYZE_TEXTS_BY_RULE = f"""
SELECT text_id, cleaned_text, {sentiment_sql("cleaned_text")} AS sentiment, 'rule' AS method, 0.7::DOUBLE AS confidence
FROM ({clean_text_sql("FROM typed_texts")}) WHERE regexp_matches(text, '[^{WHITE_SPACE}]')"""

_ONE_VS_REST_PREDICTIONS = f"""
SELECT sentiment AS truth, {sentiment_sql("string_split(cleaned_text, ' ')")} AS guess,
       unnest(['bad', 'good', 'neutral']) AS class
FROM ({LABEL_COMMENTS})"""

CLASSIFICATION_REPORT = f"""
SELECT class AS sentiment, count(*) FILTER (truth = class) AS true_rows,
       count(*) FILTER (guess = class) AS predicted_rows,
       count(*) FILTER (truth = class AND guess = class) AS correct_rows,
       correct_rows / greatest(predicted_rows, 1) AS "precision", correct_rows / greatest(true_rows, 1) AS recall,
       if(correct_rows = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
FROM ({_ONE_VS_REST_PREDICTIONS}) GROUP BY class HAVING true_rows + predicted_rows > 0"""

EVALUATION_METRICS = f"""
SELECT sum(correct_rows) / sum(true_rows) AS accuracy,
       avg("precision") AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
       sum("precision" * true_rows) / sum(true_rows) AS precision_weighted,
       sum(recall * true_rows) / sum(true_rows) AS recall_weighted, sum(f1 * true_rows) / sum(true_rows) AS f1_weighted
FROM ({CLASSIFICATION_REPORT})"""

CONFUSION_COUNTS = f"""
WITH grid AS (
    SELECT sentiment, unnest(['bad', 'good', 'neutral']) AS predicted_sentiment
    FROM (SELECT unnest(['bad', 'good', 'neutral']) AS sentiment))
SELECT sentiment, predicted_sentiment, count(truth) AS comments,
       comments / greatest(sum(comments) OVER (PARTITION BY sentiment), 1) AS share
FROM grid
LEFT JOIN (FROM ({_ONE_VS_REST_PREDICTIONS}) WHERE class = truth) ON truth = sentiment AND guess = predicted_sentiment
GROUP BY sentiment, predicted_sentiment"""
