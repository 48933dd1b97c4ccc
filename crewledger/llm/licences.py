"""Sentence-based licence detection (German, Manabe and Inoue, 2010).

Each sentence is normalised and mapped to the identifiers of the known licence sentences it contains. Ordered rules
then match licences against the identifier sequence, so a passing mention of a licence, or clauses that are scattered
or out of order, do not produce a match. The sentence patterns and rules are defined in ``licence_rules``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.columns import let, text_or_empty
from crewledger.llm.licence_rules import (
    ALTERNATIVE_PATTERN,
    ANY_KNOWN,
    CATEGORIES,
    GRANT_PATTERN,
    KEYWORDS,
    LICENCE_NAME_PATTERNS,
    RIGHTS_RESERVED_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
)

# Sentence-ending punctuation (except after common abbreviations), a line with no alphanumerics, or a new licence tag.
_SENTENCE_END = r"(?i)[.!?](?<!\b(?:v|ver|inc|ltd|co|corp)\.)\s|\n(?=[^\p{L}\p{N}\n]*+(?:\n|licen[cs]e:))"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``licences`` and most restrictive ``category``, without a shuffle.

    ``licences`` holds sorted SPDX identifiers, or family names when no version is stated. ``sentences`` holds the
    identifier sequence used for matching: 'unknown' marks an unrecognised sentence with licensing keywords, and
    'other' marks a run of unrelated sentences. It is empty if the text contains only unrelated sentences.

    The category is 'none' when no licence is found, including for null and empty texts. Long texts are not truncated.
    Duplicate rows and null ids each produce a row, empty input returns no rows, and other columns are ignored.
    """
    parsed = docs.select(
        "doc_id",
        F.explode(F.array(_extract_sentence_identifiers(text_or_empty()))).alias(
            "sentences"
        ),
    )
    matched = parsed.select(
        "*", F.explode(F.array(_resolve_licences(F.col("sentences")))).alias("licences")
    )
    return matched.select(
        "doc_id",
        "licences",
        _most_restrictive_category(F.col("licences")).alias("category"),
        "sentences",
    )


def _extract_sentence_identifiers(text: Column) -> Column:
    def match_known(normalised: Column) -> Column:
        return F.when(
            normalised.rlike(ANY_KNOWN),
            F.nullif(_match_known_sentences(normalised), F.array()),
        )

    def classify_sentence(sentence: Column) -> Column:
        fallback = F.when(_has_keyword(sentence), F.lit(["unknown"])).otherwise(
            F.lit(["other"])
        )
        return F.coalesce(let(_normalise_sentence(sentence), match_known), fallback)

    def collapse_other_runs(names: Column) -> Column:
        return F.filter(
            names,
            lambda name, i: (name != "other") | ~name.eqNullSafe(F.get(names, i - 1)),
        )

    sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    identifiers = let(
        F.flatten(F.transform(sentences, classify_sentence)), collapse_other_runs
    )
    return let(
        identifiers,
        lambda names: F.when(names != F.lit(["other"]), names).otherwise(F.array()),
    )


def _has_keyword(text: Column) -> Column:
    return text.rlike(f"(?i){KEYWORDS}")


def _normalise_sentence(sentence: Column) -> Column:
    """Reduce a sentence to lowercase, space-padded words and numbers, removing comment markers and line breaks."""
    normalised = F.replace(
        F.replace(F.lower(sentence), F.lit("©"), F.lit(" c ")),
        F.lit("licence"),
        F.lit("license"),
    )
    return F.regexp_replace(
        F.concat(F.lit(" "), normalised, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )


def _match_known_sentences(sentence: Column) -> Column:
    """Return matching identifiers ordered by position. A sentence can match several if full stops are missing."""

    def locate_pattern(pattern: str, identifiers: Column) -> Column:
        return F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("place"),
            identifiers.alias("identifiers"),
        )

    clauses = [
        locate_pattern(f" (?:{pattern}) ", F.lit([name]))
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    matches = F.filter(
        F.array(
            *clauses, locate_pattern(GRANT_PATTERN, _extract_granted_licences(sentence))
        ),
        lambda clause: clause["place"] > 0,
    )
    return F.flatten(F.sort_array(matches)["identifiers"])


def _extract_granted_licences(sentence: Column) -> Column:
    """Return 'under:<licence>' for each licence named after a grant phrase, including any alternatives offered."""

    def to_identifier(phrase: Column) -> Column:
        padded = F.concat(phrase, F.lit(" "))
        return F.coalesce(
            *(
                F.when(padded.rlike(f"^(?:{pattern}) "), f"under:{licence}")
                for licence, pattern in LICENCE_NAME_PATTERNS.items()
            )
        )

    grants = F.filter(F.split(sentence, GRANT_PATTERN), lambda _, i: i > 0)
    alternatives = F.transform(
        grants,
        lambda grant: F.split(
            grant, f"{ALTERNATIVE_PATTERN}(?!at your option|any later|later)"
        ),
    )
    return F.array_compact(F.transform(F.flatten(alternatives), to_identifier))


def _resolve_licences(identifiers: Column) -> Column:
    """Apply the rules in order, replacing matched identifiers with their licence, and return the distinct licences."""
    sequence = F.concat(F.lit(" "), F.concat_ws(" ", identifiers), F.lit(" "))
    sequence = F.regexp_replace(
        sequence, RIGHTS_RESERVED_PATTERN, "all_rights_reserved"
    )
    for licence, pattern in RULES:
        sequence = F.regexp_replace(
            sequence, f"(?<= )(?:{pattern})(?= )", f"<{licence}>"
        )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>")))
    )


def _most_restrictive_category(licences: Column) -> Column:
    joined_licences = F.concat_ws(" ", licences)
    category_matches = [
        F.when(joined_licences.rlike(f"(?:^| )(?:{prefixes})"), category)
        for category, prefixes in CATEGORIES.items()
    ]
    return F.coalesce(*category_matches, F.lit("none"))
