"""Registration of text cleaning and rule-based sentiment classification as SQL functions."""

from pyspark.sql import SparkSession

from commentlake.functions import sentiment, text, times
from commentlake.lexicon import Lexicon


def register_sql_functions(spark: SparkSession, lexicon: Lexicon) -> None:
    """Register ``clean_text``, ``decode_html``, ``sentiment_score``, ``sentiment`` and ``parse_time`` in the session.

    Each takes one string argument. They use the same expressions as the jobs, and Spark inlines them into the query.
    """
    definitions = {
        "clean_text": ("STRING", text.clean("text", lexicon)),
        "decode_html": ("STRING", text.decode_html("text")),
        "sentiment_score": ("INT", sentiment.score("text")),
        "sentiment": ("STRING", sentiment.classify_sentiment("text")),
        "parse_time": ("TIMESTAMP", times.parse_time("text")),
    }
    for name, (return_type, body) in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS {return_type} RETURN {body}"
        )
