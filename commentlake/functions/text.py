"""Text cleaning expressions for comments."""

from commentlake.functions.literals import is_in, lookup, quote
from commentlake.functions.nouns import lemmatize_noun
from commentlake.lexicon import Lexicon

MIN_WORD_LENGTH = 3

# Maps each contraction to the two tokens it is split into.
CONTRACTIONS = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}

# HTML entities found in comment display text. "&amp;" comes last to avoid double decoding.
HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

_NOT_SPACE = r"\P{IsWhite_Space}"
_LINK = rf"(?:http|www){_NOT_SPACE}+"
_KEYCAP = r"[0-9#*]\x{FE0F}?\x{20E3}"


def has_content(text: str) -> str:
    """Check whether ``text`` contains any character other than Unicode whitespace; false for null."""
    return f"coalesce({text} RLIKE r'{_NOT_SPACE}', false)"


def decode_html(text: str) -> str:
    """Replace each HTML tag in ``text`` with a space and decode common entities."""
    # Skip the text after the last ">": it contains no tags, and the regex would scan to the end for every "<" in it.
    tail = f"substring_index({text}, '>', -1)"
    decoded = f"concat(regexp_replace(left({text}, length({text}) - length({tail})), '<[^>]*+>', ' '), {tail})"
    for entity, character in HTML_ENTITIES.items():
        decoded = f"replace({decoded}, {quote(entity)}, {quote(character)})"
    return decoded


def strip_links_and_emoji(text: str, lexicon: Lexicon) -> str:
    """Remove links, keycaps and emoji from ``text``. No space is inserted, so an emoji inside a word does not split it.

    ASCII-only text without links skips the regex, and a lookahead avoids trying the alternation at most positions.
    """
    removal_patterns = [_LINK, _KEYCAP]
    if lexicon.emoji_ranges:
        ranges = "".join(
            rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in lexicon.emoji_ranges
        )
        removal_patterns.append(f"[{ranges}]")
    pattern = r"(?=[hw0-9#*\P{ASCII}])(?:" + "|".join(removal_patterns) + ")"
    needs_regex = f"octet_length({text}) > length({text}) OR contains({text}, 'http') OR contains({text}, 'www')"
    return f"if({needs_regex}, regexp_replace({text}, r'{pattern}', ''), {text})"


def tokenize(text: str, lexicon: Lexicon) -> str:
    """Extract lowercase ASCII-letter tokens, ignoring links and splitting contractions. Tokens are not filtered."""
    parts = lookup("word", CONTRACTIONS, "array<string>")
    return f"flatten(transform({_extract_letter_runs(text, lexicon, 1)}, word -> coalesce({parts}, array(word))))"


def classify_token(token: str, lexicon: Lexicon) -> str:
    """Return the reason cleaning drops a token (``short`` or ``stop``), or ``kept`` if it is retained."""
    return (
        f"CASE WHEN length({token}) < {MIN_WORD_LENGTH} THEN 'short' "
        f"WHEN {is_in(token, lexicon.cleaning_stop_words)} THEN 'stop' ELSE 'kept' END"
    )


def lemma(token: str, lexicon: Lexicon) -> str:
    """Return the noun lemma that the lexicon lists or derives, falling back to the token itself."""
    return f"coalesce({lookup(token, lexicon.lemmas, 'string')}, {_lemmatize_fallback(token, lexicon)})"


def clean(text: str, lexicon: Lexicon) -> str:
    """Tokenize, filter and lemmatize ``text``, then join the tokens with spaces. Null yields an empty string.

    Contraction splitting, stop word removal and listed lemmas depend only on the word, so they are precomputed into
    one map and each word needs a single lookup.
    """
    replacement = f"coalesce({lookup('word', _build_replacement_map(lexicon), 'string')}, {_lemmatize_fallback('word', lexicon)})"
    words = f"transform({_extract_letter_runs(text, lexicon, MIN_WORD_LENGTH)}, word -> {replacement})"
    return f"concat_ws(' ', array_remove({words}, ''))"


def _lemmatize_fallback(word: str, lexicon: Lexicon) -> str:
    return lemmatize_noun(word) if lexicon.derives_lemmas else word


def _extract_letter_runs(text: str, lexicon: Lexicon, min_length: int) -> str:
    # Extract before lowercasing, which would convert a few non-ASCII characters, such as the Kelvin sign, to ASCII.
    letter_runs = f"regexp_extract_all({strip_links_and_emoji(text, lexicon)}, '[A-Za-z]{{{min_length},}}+', 0)"
    return f"transform({letter_runs}, letters -> lower(letters))"


def _build_replacement_map(lexicon: Lexicon) -> dict[str, str]:
    """Map each word that cleaning changes to its replacement, or to an empty string if it is dropped."""
    return {
        word: " ".join(
            lexicon.lemmas.get(part, part)
            for part in CONTRACTIONS.get(word, (word,))
            if len(part) >= MIN_WORD_LENGTH and part not in lexicon.cleaning_stop_words
        )
        for word in {*CONTRACTIONS, *lexicon.cleaning_stop_words, *lexicon.lemmas}
    }
