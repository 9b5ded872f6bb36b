"""Tests for row-level expressions. All input strings, including malformed ones, are synthetic."""

import random
import re
from datetime import date, datetime

from commentlake.functions import sentiment, text, times
from commentlake.functions.literals import is_in, lookup, quote
from commentlake.functions.parsing import parse_json_strict, parse_bigint
from commentlake.functions.registry import register_sql_functions
from commentlake.functions.terms import terms
from commentlake.lexicon import Lexicon
from commentlake.operators.preprocess import explain_tokens
from tests.support import evaluate_expression, raw_comments, values

FRAGMENTS = [
    *(
        "http",
        "www",
        "HTTP",
        "the",
        "Videos",
        "mens",
        "cans",
        "GONNA",
        "cannot",
        "gotta",
        "ab",
        "good",
        "x",
        "w",
    ),
    *" \n\t.<&#*1'\\",
    *"\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}\N{KELVIN SIGN}\N{ZERO WIDTH JOINER}",
    *"\N{VARIATION SELECTOR-16}\N{COMBINING ENCLOSING KEYCAP}\x85İé😢❤न",
]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def generate_noisy_texts(count):
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def reference_clean_text(value, lexicon):
    value = re.sub(r"(?:http|www)\S+", "", value)
    value = re.sub(
        "[0-9#*]\N{VARIATION SELECTOR-16}?\N{COMBINING ENCLOSING KEYCAP}", "", value
    )
    value = "".join(
        c
        for c in value
        if not any(start <= ord(c) <= end for start, end in lexicon.emoji_ranges)
    )
    words = [word.lower() for word in re.findall("[A-Za-z]+", value)]
    tokens = [
        token
        for word in words
        for token in ([word[:3], word[3:]] if word in text.CONTRACTIONS else [word])
    ]
    return " ".join(
        lexicon.lemmas.get(t, t)
        for t in tokens
        if len(t) >= 3 and t not in lexicon.cleaning_stop_words
    )


def test_cleaning_rules(spark, lexicon):
    cases = {
        None: "",
        "": "",
        "awwwesome video": "video",
        "HTTP://X.COM nice": "http com nice",
        "ends in www": "ends www",
        "https://a.example\N{IDEOGRAPHIC SPACE}after": "after",
        "noo😢bro": "noobro",
        "top1\N{VARIATION SELECTOR-16}\N{COMBINING ENCLOSING KEYCAP}ten": "topten",
        "a.b great.video": "great video",
        "I&#39;d &quot;like&quot;": "quot like quot",
        '<a href="https://x.example/z">t</a> ok then fine': "href fine",
        "gonna wanna cannot": "gon wan",
        "ads cans mens men media": "ad can men man medium",
        "नहीं चाहिए": "",
        "\N{KELVIN SIGN}ilo café": "ilo caf",
        "word " * 20_000 + "last": "word " * 20_000 + "last",
    }
    assert_expression_results(spark, text.clean("text", lexicon), cases)


def test_cleaning_matches_reference_implementation(spark, lexicon):
    assert_expression_results(
        spark,
        text.clean("text", lexicon),
        {
            value: reference_clean_text(value, lexicon)
            for value in generate_noisy_texts(3000)
        },
    )


def test_cleaning_with_empty_lexicon(spark):
    assert_expression_results(
        spark,
        text.clean("text", Lexicon()),
        {"The😢videos cannot": "the videos can not"},
    )


def test_kept_tokens_concatenate_to_cleaned_text(spark, lexicon):
    texts = generate_noisy_texts(500)
    tokens_df = explain_tokens(
        raw_comments(spark, *({"text": value} for value in texts)), lexicon
    )
    lemmas = values(tokens_df.filter("verdict = 'kept'"), "row_id", "token_no", "lemma")
    cleaned_texts = [
        " ".join(lemma for row_id, _, lemma in lemmas if row_id == n)
        for n in range(1, len(texts) + 1)
    ]
    assert cleaned_texts == [reference_clean_text(value, lexicon) for value in texts]


def test_html_is_decoded_once(spark):
    cases = {
        None: None,
        "a<br>b": "a b",
        "é>😢<<b>>": "é>😢 >",
        "<" * 300_000: "<" * 300_000,
        "<a\nhref='x'>y</a> 1 < 2": " y  1 < 2",
        "&amp;lt; &lt;b&gt; &quot;&#39; &AMP; &nbsp;": "&lt; <b> \"' &AMP; &nbsp;",
    }
    assert_expression_results(spark, text.decode_html("text"), cases)


def test_has_content_is_false_for_blank_text(spark):
    cases = {
        None: False,
        "": False,
        " \n\N{NO-BREAK SPACE}\N{EM SPACE}": False,
        " 😢": True,
    }
    assert_expression_results(spark, text.has_content("text"), cases)


def test_keyword_based_sentiment(spark):
    assert_expression_results(
        spark,
        sentiment.score("text"),
        {None: 0, "whatever": -1, "glove": 1, "good good bad": 0, "BEST nice": 2},
    )
    labels = {
        None: "neutral",
        "not good": "good",
        "goodbye": "good",
        "awful worst love": "bad",
    }
    assert_expression_results(spark, sentiment.classify_sentiment("text"), labels)
    assert_expression_results(
        spark,
        sentiment.classify_sentiment("text", whole_words=True),
        {"whatever": "neutral", "goodbye bad": "bad"},
    )


def test_timestamps_are_parsed_strictly_as_utc(spark):
    valid_cases = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_999),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "unknown",
            "2026-03-05",
            "2026-02-30T10:00:00Z",
            "0000-01-01T00:00:00",
            "2026-13-01T00:00:00",
        ),
        *(
            "2026-03-05T24:00:00",
            "2026-03-05T23:59:60",
            "2026-03-05 10:00:00",
            "2026-03-05t10:00:00z",
        ),
        *(
            " 2026-03-05T10:00:00",
            "2026-03-05T10:00:00Z\n",
            "2026-03-05T10:00:00+01:00",
            "2026-03-05T10:00:00.",
        ),
        *("2026-03-05T10:00:00.1234567", "٢٠٢٦-03-05T10:00:00"),
    ]
    assert_expression_results(
        spark, times.parse_time("text"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamps_are_formatted_in_utc(spark):
    timestamp_expr = times.parse_time("text")
    date_cases = {"1969-12-31T23:59:59.9": date(1969, 12, 31)}
    date_cases |= {"0001-01-01T00:00:00": date.min, "9999-12-31T23:59:59": date.max}
    assert_expression_results(spark, times.utc_date(timestamp_expr), date_cases)
    assert_expression_results(
        spark,
        times.format_utc_timestamp(timestamp_expr),
        {"2026-03-08T02:30:00.9": "2026-03-08 02:30:00"},
    )
    assert_expression_results(
        spark,
        times.format_filename_timestamp(timestamp_expr),
        {"2026-03-08T02:30:00.9": "20260308_023000"},
    )


def test_parse_bigint_accepts_only_unsigned_integers(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "1,204", "-1", "+1", " 1", "1\n", "1e3", "3.00", "٣", "9" * 19]
    )
    assert_expression_results(
        spark,
        parse_bigint("text"),
        invalid_cases | {"007": 7, "9" * 18: 10**18 - 1, "3.0": None},
    )
    assert_expression_results(
        spark,
        parse_bigint("text", allow_point_zero=True),
        invalid_cases | {"3.0": 3, ".0": None},
    )


def test_parse_json_strict_rejects_malformed_input(spark):
    invalid = [
        None,
        "",
        "null",
        "7",
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
    ]
    invalid += [
        '[{"a": 1}]',
        '{"a": 1,}',
        '{"a": 1, "b": {"c": 2}',
        '{"a": 1, "b": [2',
        '{"a": 1, "b": NaN}',
        '""',
    ]
    invalid += ['{"a": 1}],"x":[1', '{"a": 1},{}]}', '{}],"parts":[{},{"a": 1}']
    valid = ["{}", ' {"b": [1, {}], "a": 1}\n', '{"a": "not a number"}']
    cases = dict.fromkeys(invalid, False) | dict.fromkeys(valid, True)
    assert_expression_results(
        spark, f"{parse_json_strict('text', 'struct<a: int>')} IS NOT NULL", cases
    )


def test_terms_builds_bigrams_after_token_filtering(spark):
    cases = {
        None: [],
        "very": [],
        "fix": ["fix"],
        "fix very x ad": ["fix", "ad", "fix ad"],
    }
    assert_expression_results(spark, terms("text", {"very"}), cases)


def test_sql_literals_escape_special_characters(spark):
    special_strings = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        '"',
        "é😢",
        "",
        "100%_",
        "line\nbreak",
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(quote, special_strings))}").first())
        == special_strings
    )
    mapping = {value: n for n, value in enumerate(special_strings)}
    assert_expression_results(
        spark, lookup("text", mapping, "int"), mapping | {"other": None, None: None}
    )
    assert_expression_results(spark, is_in("text", []), {"a": False})


def test_registered_sql_functions_match_expressions(spark, lexicon):
    register_sql_functions(spark, lexicon)
    texts = [
        None,
        "The BEST<br>videos",
        "2026-03-05T10:00:00Z",
        *generate_noisy_texts(50),
    ]
    expressions_by_call = {
        "clean_text(decode_html(text))": text.clean(text.decode_html("text"), lexicon),
        "sentiment(text)": sentiment.classify_sentiment("text"),
        "sentiment_score(text)": sentiment.score("text"),
        "parse_time(text)": times.parse_time("text"),
    }
    for call, expression in expressions_by_call.items():
        assert evaluate_expression(spark, call, texts) == evaluate_expression(
            spark, expression, texts
        )
