"""Tests for rule-based lemmatization, using selected words and the sample lemma table."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from commentlake.functions import text
from commentlake.functions.nouns import lemmatize_noun
from commentlake.lexicon import BASIC_ENGLISH, load_lexicon
from commentlake.plans.lemmas import derive_lemmas
from commentlake.queries import cleaning
from commentlake.queries.cleaning_sql import COMMENT_TOKENS
from commentlake.sources.tables import read_table, table_path
from tests.support import evaluate_expression, run_sql, sample_tables_path, values

PLURALS = """
    options:option haters:hater types:type pleas:plea stories:story boxes:box patches:patch children:child women:woman
    feet:foot media:medium men:man classes:class buzzes:buzz sizes:size houses:house abuses:abuse buses:bus pies:pie
    movies:movie days:day caches:cache beaches:beach knives:knife lives:life olives:olive shelves:shelf moves:move
    heroes:hero shoes:shoe videos:video menus:menu emojis:emoji analyses:analysis topics:topic ads:ad blorbs:blorb"""
UNCHANGED = "thanks kindness iss pls vapis yas news series famous status analysis always specimen gas yes data love"


def test_singularizes_plurals_and_preserves_other_words(spark):
    expected = dict(pair.split(":") for pair in PLURALS.split()) | {
        word: word for word in UNCHANGED.split()
    }
    assert (
        dict(
            zip(expected, evaluate_expression(spark, lemmatize_noun("text"), expected))
        )
        == expected
    )


def test_precedence_is_stop_words_then_lemma_table_then_rules(spark):
    lexicon = replace(BASIC_ENGLISH, lemmas={"media": "media"})
    comment = "Thanks, does MEDIA give haters options?"
    assert evaluate_expression(spark, text.clean("text", lexicon), [comment, None]) == [
        "thanks media give hater option",
        "",
    ]
    assert (
        lexicon.cleaning_digest()
        != replace(lexicon, derives_lemmas=False).cleaning_digest()
    )


def test_rules_match_sample_table_within_tolerance(spark):
    tables_path = sample_tables_path("sf0.1")
    lemma_rows = values(cleaning.derive_noun_lemmas(spark, tables_path))
    word_counts_sql = f"SELECT token AS word, count(*) FROM ({COMMENT_TOKENS}) WHERE verdict = 'kept' GROUP BY token"
    expected = run_sql(
        tables_path,
        f"FROM ({word_counts_sql}) LEFT JOIN noun_lemmas USING (word) ORDER BY word",
    ).fetchall()
    assert [(word, n, reference) for word, n, _, reference in lemma_rows] == expected
    for has_reference, max_error_rate in ((True, 0.1), (False, 0.05)):
        comparisons = [
            (n, lemma != (reference or word))
            for word, n, lemma, reference in lemma_rows
            if bool(reference) == has_reference
        ]
        assert sum(
            n for n, is_mismatch in comparisons if is_mismatch
        ) <= max_error_rate * sum(n for n, _ in comparisons)


def test_cleaning_with_derived_lemma_table_matches_rules(spark, tmp_path, folder):
    tables_path = sample_tables_path("sf0.001")
    for name in ("stop_words", "emoji_ranges"):
        shutil.copy(table_path(tables_path, name), tmp_path)
    raw_df = read_table(spark, tables_path, "raw_comments")
    rule_lexicon = load_lexicon(spark, str(tmp_path))
    report = derive_lemmas(raw_df, rule_lexicon, folder)
    shutil.copytree(
        Path(report.folder, "noun_lemmas.parquet"), tmp_path / "noun_lemmas.parquet"
    )
    table_lexicon = load_lexicon(spark, str(tmp_path))
    assert (
        rule_lexicon.derives_lemmas
        and table_lexicon.lemmas
        and not table_lexicon.derives_lemmas
    )
    assert values(raw_df, "row_id", text.clean("text", table_lexicon)) == values(
        raw_df, "row_id", text.clean("text", rule_lexicon)
    )

    ((changed_count, total_count),) = values(
        report["words"], "sum(if(lemma != word, occurrences, 0))", "sum(occurrences)"
    )
    assert values(report["errors"]) == [
        (None, pytest.approx(changed_count / total_count))
    ]
