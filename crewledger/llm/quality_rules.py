"""Rule-based quality filtering: compute text metrics once, record a failure bit per rule, and filter on the bitmask.

Once the metrics are stored, new policies and rule ablations can be evaluated without rereading the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.columns import let, text_or_empty

REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Character count metrics. None of them counts lowercase letters or spaces, so those are stripped first.
_LOWERCASE_TEXT_PATTERN = r"[\p{Ll} ]+"
_CHAR_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
    "n_capitals": r"\p{Lu}",
    "n_broken_chars": r"[\x00-\x08\x0E-\x1F\ufffd]",
}
# Metrics that count the lines matching a pattern.
_LINE_COUNT_PATTERNS = {
    "n_bullet_lines": r"^\s*[-*•‣◦]\s",
    "n_ellipsis_lines": r"(\.\.\.|…)\s*$",
}


@dataclass(frozen=True)
class Rule:
    """A named failure predicate on a text's metrics struct."""

    name: str
    fails: Callable[[Column], Column]


def _exceeds_percent(
    percent: int, numerator: str, denominator: str
) -> Callable[[Column], Column]:
    return lambda measured: 100 * measured[numerator] > percent * measured[denominator]


# A rule's index is its bit position. Stored bitmasks depend on this order, so only append new rules.
RULES = (
    Rule("too_few_words", lambda measured: measured["n_words"] < 20),
    Rule("repeated_passages", _exceeds_percent(30, "n_repeat_words", "n_words")),
    Rule("repeated_lines", _exceeds_percent(50, "n_dup_lines", "n_lines")),
    Rule("symbols", _exceeds_percent(10, "n_symbols", "n_words")),
    Rule("few_letters", _exceeds_percent(40, "n_non_letters", "word_chars")),
    Rule("capitals", _exceeds_percent(40, "n_capitals", "word_chars")),
    Rule(
        "short_words", lambda measured: measured["word_chars"] < 2 * measured["n_words"]
    ),
    Rule(
        "long_words", lambda measured: measured["word_chars"] > 15 * measured["n_words"]
    ),
    Rule("broken_characters", _exceeds_percent(1, "n_broken_chars", "word_chars")),
    Rule("bullet_lines", _exceeds_percent(90, "n_bullet_lines", "n_lines")),
    Rule("ellipsis_lines", _exceeds_percent(30, "n_ellipsis_lines", "n_lines")),
    Rule("echoed_words", _exceeds_percent(30, "n_echo_words", "n_words")),
)


@dataclass(frozen=True)
class Policy:
    """A versioned rule set. A document is rejected if it fails any of the named rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule.name: 1 << bit_index for bit_index, rule in enumerate(RULES)}
        return sum(bits[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("1", ("too_few_words", "repeated_passages"))
PROSE_POLICY = Policy(
    "2",
    (
        *BASE_POLICY.rules,
        *("repeated_lines", "echoed_words", "symbols", "few_letters", "capitals"),
        *("short_words", "long_words", "broken_characters"),
    ),
)
WEB_POLICY = Policy("3", (*PROSE_POLICY.rules, "bullet_lines", "ellipsis_lines"))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, metrics and ``failure_bits``, without a shuffle.

    Words are split on ASCII whitespace, and only lines containing a word are counted. ``n_dup_lines`` counts lines
    equal to an earlier line, ``n_echo_words`` words equal to the next word, and ``n_repeat_words`` words covered by
    a repeated 8-gram.

    A null or empty text has all-zero metrics and fails ``too_few_words``. Long texts are not truncated. Duplicate rows
    and null ids each produce a row, empty input produces no rows, and other columns are ignored.
    """
    metrics_df = docs.select(
        "doc_id", F.explode(F.array(_text_metrics(text_or_empty()))).alias("measured")
    )
    return metrics_df.select(
        "doc_id", "measured.*", _failure_bits(F.col("measured")).alias("failure_bits")
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the quality metrics."""
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_policy(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns."""
    return docs.filter(policy.keeps(let(_text_metrics(text_or_empty()), _failure_bits)))


def compute_ablations(
    metrics_df: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """For each rule with at least one failure, compute the impact of disabling or enabling it in the policy.

    ``docs_at_stake`` and ``words_at_stake`` count the documents, and their words, that fail this rule and no other
    policy rule. ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failure bits of its
    ``failed_docs``. A rule that is never the only failure is redundant.
    """
    bitmask_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(1 << bit_index).cast("bigint").alias("bit"),
        )
        for bit_index, rule in enumerate(RULES)
    ]
    failure_bits = F.col("failure_bits")
    rule_bit = F.col("bit")
    passes_other_rules = policy.keeps(failure_bits.bitwiseXOR(rule_bit))
    return (
        bitmask_counts.select("*", F.inline(F.array(*rules)))
        .filter(failure_bits.bitwiseAND(rule_bit) != 0)
        .groupBy("rule", "bit", (~policy.keeps(rule_bit)).alias("in_policy"))
        .agg(
            F.sum("docs").alias("failed_docs"),
            F.sum(F.when(passes_other_rules, F.col("docs")).otherwise(0)).alias(
                "docs_at_stake"
            ),
            F.sum(F.when(passes_other_rules, F.col("words")).otherwise(0)).alias(
                "words_at_stake"
            ),
            F.bit_and(failure_bits).alias("always_with"),
            F.bit_or(failure_bits).alias("ever_with"),
        )
    )


def _failure_bits(measured: Column) -> Column:
    bits = (
        F.shiftleft(rule.fails(measured).cast("bigint"), bit_index)
        for bit_index, rule in enumerate(RULES)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _text_metrics(text: Column) -> Column:
    def compute_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        stripped_text = parts["notable"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_repeat_words": F.when(
                _has_duplicate_window_hash(words), _count_words_in_repeats(words)
            ).otherwise(0),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i + 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            **{
                name: F.size(_filter_matching_lines(lines, pattern))
                for name, pattern in _LINE_COUNT_PATTERNS.items()
            },
            **{
                name: F.regexp_count(stripped_text, F.lit(pattern))
                for name, pattern in _CHAR_COUNT_PATTERNS.items()
            },
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    text_parts = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        _filter_matching_lines(F.split(text, "\n"), _WORD_PATTERN).alias("lines"),
        F.regexp_replace(text, _LOWERCASE_TEXT_PATTERN, "").alias("notable"),
    )
    return let(text_parts, compute_metrics)


def _filter_matching_lines(lines: Column, pattern: str) -> Column:
    return F.filter(lines, lambda line: line.rlike(pattern))


def _has_duplicate_window_hash(items: Column, width: int = 1) -> Column:
    """Check for duplicate n-gram hashes, which most texts do not have. Each recursive step doubles ``width``."""
    if width == REPEAT_WINDOW:
        return F.size(F.array_distinct(items)) < F.size(items)
    pair_hashes = F.zip_with(
        items,
        F.slice(items, width + 1, F.size(items)),
        lambda left, right: F.xxhash64(left, right),
    )
    return let(
        pair_hashes, lambda hashes: _has_duplicate_window_hash(hashes, 2 * width)
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by text to make duplicates adjacent."""

    def build_ngram(first_word: Column, pos: Column) -> Column:
        text = F.concat_ws(
            " ",
            first_word,
            *(words[pos + offset] for offset in range(1, REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), pos.alias("place"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n_words: acc + n_words)

    ngrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))),
        build_ngram,
    )
    return let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
