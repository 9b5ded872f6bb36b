"""Rule-based lemmatization of English nouns, for cleaning text without a lemma table."""

from commentlake.functions.literals import lookup

# Maps plurals not covered by the suffix rules to their singular forms.
IRREGULAR_PLURALS = dict(
    pair.split(":")
    for pair in """
    algae:alga alumni:alumnus analyses:analysis antennae:antenna appendices:appendix bacteria:bacterium cacti:cactus
    children:child corpora:corpus crises:crisis criteria:criterion curricula:curriculum diagnoses:diagnosis feet:foot
    formulae:formula fungi:fungus geese:goose grandchildren:grandchild hypotheses:hypothesis indices:index larvae:larva
    lice:louse matrices:matrix media:medium men:man mice:mouse millennia:millennium nuclei:nucleus oases:oasis oxen:ox
    parentheses:parenthesis phenomena:phenomenon quizzes:quiz radii:radius spectra:spectrum stimuli:stimulus
    syllabi:syllabus teeth:tooth theses:thesis vertebrae:vertebra vertices:vertex""".split()
)

# Non-plurals with a plural-like suffix: singular and mass nouns, other parts of speech, and proper nouns.
NOT_PLURALS = frozenset("""
    abdomen acumen alias amen atlas bias biceps bitumen canvas chaos cosmos diabetes ethos kudos lens lumen measles news
    omen pancreas ramen regimen semen series species specimen stamen thanks thermos
    athletics economics gymnastics logistics mathematics maths physics politics
    afterwards alas always anyways backwards besides congrats does downstairs forwards goes hers indoors nowadays oops
    ours outdoors overseas perhaps sometimes theirs towards upstairs upwards whereas whoops yikes yours
    charles christmas james lucas texas thomas vegas xmas yemen""".split())

# Nouns ending in "e", which the "es" and "ies" rules would otherwise strip incorrectly.
_NOUNS_ENDING_IN_E = (
    "auntie|beanie|bestie|birdie|brownie|budgie|calorie|cookie|cutie|foodie|freebie|genie|goalie|goodie|hippie|hoodie|"
    "indie|movie|newbie|pixie|prairie|rookie|selfie|smoothie|sweetie|veggie|zombie|"
    "^ache|avalanche|brioche|cache|cliche|headache|heartache|moustache|mustache|niche|psyche|quiche|toothache|"
    "^axe|pickaxe|finesse|impasse|mousse|posse"
)
# Nouns ending in a single "s" or in "o" that form their plural with "es".
_NOUNS_WITH_ES_PLURAL = (
    "alias|atlas|bias|bonus|^bus|campus|canvas|census|chorus|circus|focus|^gas|genius|^iris|^lens|octopus|^plus|status|"
    "virus|walrus|buffalo|cargo|domino|echo|embargo|hero|mango|mosquito|potato|tomato|tornado|torpedo|veto|volcano|zero"
)
# Nouns ending in "i" or "u" that form their plural with "s". Other words ending in "is" or "us" are treated as singular.
_NOUNS_ENDING_IN_VOWEL = "alibi|bikini|cpu|eau|emoji|^emu|gpu|guru|haiku|kiwi|menu|safari|^ski|taxi|tsunami|wiki"

# Each rule is (regex for the end of the stem, plural suffix, singular suffix). The first matching rule is applied.
SUFFIX_RULES = (
    (f"{_NOUNS_ENDING_IN_E}|{_NOUNS_ENDING_IN_VOWEL}", "s", ""),
    (f"{_NOUNS_WITH_ES_PLURAL}|ch|sh|ss|tz|x|zz", "es", ""),
    (".[^aeiou]", "ies", "y"),
    ("kni|^li|wi", "ves", "fe"),
    ("cal|dwar|^el|hal|hoo|lea|loa|scar|sel|shel|thie|wol", "ves", "f"),
    (".", "men", "man"),
    ("..[^isu]|^ad|^pc|^tv", "s", ""),
)


def lemmatize_noun(word: str) -> str:
    """Singularize a lowercase ASCII plural noun, leaving other words unchanged.

    Exceptions take precedence over the suffix rules. No dictionary is used, so unknown words are treated as English
    and verbs such as "looks" also lose their suffix. Most words have no plural suffix and skip regex matching.
    """
    exception_expr = lookup(
        word,
        IRREGULAR_PLURALS | {non_plural: non_plural for non_plural in NOT_PLURALS},
        "string",
    )
    when_clauses = " ".join(
        f"WHEN endswith({word}, '{plural}') AND {word} RLIKE '(?:{stem}){plural}$' "
        f"THEN concat(left({word}, length({word}) - {len(plural)}), '{singular}')"
        for stem, plural, singular in SUFFIX_RULES
    )
    return f"coalesce({exception_expr}, CASE {when_clauses} END, {word})"
