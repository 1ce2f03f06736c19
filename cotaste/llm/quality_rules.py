"""Rule-based document quality filtering on text statistics, using only built-in DataFrame functions.

Two fixed rules reject short or highly repetitive texts. The remaining rules are learned from labelled
documents as a decision list and compiled into one CASE expression. Applying them requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.llm.columns import bind, text_or_empty, expand_struct_fields
from cotaste.llm.decision_list import Rule, first_matching_rule, learn_decision_list
from cotaste.llm.sampling import collect_labelled_sample

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 3
# Number of low bits of a window's 64-bit key that hold its start index; the high bits hold its hash.
START_BITS = 31

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_SIZE = 20_000

# Features available to learned rules: ratio name -> (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def _window_words(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(WINDOW_WORDS)]


def _candidate_repeat_starts(words: Column) -> Column:
    """Return the start indices of windows with a duplicate hash; integers sort faster than strings."""

    def pack_key(start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*_window_words(words, start)), START_BITS
        ).bitwiseOR(start)

    def find_duplicate_starts(keys: Column) -> Column:
        def matches_previous_hash(i: Column) -> Column:
            return F.shiftright(keys[i - 1].bitwiseXOR(keys[i]), START_BITS) == 0

        match_indices = F.filter(
            F.sequence(F.lit(1), F.size(keys) - 1), matches_previous_hash
        )
        matched_keys = F.flatten(
            F.transform(match_indices, lambda i: F.array(keys[i - 1], keys[i]))
        )
        return F.transform(
            F.array_distinct(matched_keys),
            lambda key: key.bitwiseAND(2**START_BITS - 1).cast("int"),
        )

    return bind(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_key)
        ),
        find_duplicate_starts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Candidates are found by hash and verified by text."""

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *_window_words(words, start)).alias("phrase"),
            start.alias("start"),
        )

    def count_covered_words(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["phrase"].isin(
                F.get(windows, i - 1)["phrase"], F.get(windows, i + 1)["phrase"]
            )

        starts = F.filter(windows, is_duplicate)["start"]
        positions = F.transform(
            starts,
            lambda start: F.array(*(start + offset for offset in range(WINDOW_WORDS))),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    candidates = F.sort_array(
        F.transform(_candidate_repeat_starts(words), build_window)
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, bind(candidates, count_covered_words)
    ).otherwise(0)


def _compute_counts() -> Column:
    def build_counts_struct(words: Column, chars: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(chars),
            "n_symbols": F.regexp_count(chars, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.length(F.regexp_replace(chars, r"\P{Lu}+", "")),
            "n_non_letters": F.length(F.regexp_replace(chars, r"\p{L}+", "")),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def compute_from_words(words: Column) -> Column:
        lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
        text_parts = F.struct(
            F.concat_ws("", words).alias("chars"), lines.alias("lines")
        )
        return bind(
            text_parts,
            lambda parts: build_counts_struct(words, parts["chars"], parts["lines"]),
        )

    return bind(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0), compute_from_words
    )


def _compute_ratios(counts: Column | DataFrame) -> dict[str, Column]:
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the counts below and the derived ``RATIOS``; all are 0 for a text without words.

    * ``n_words``: runs of characters other than spaces, tabs and line breaks.
    * ``word_chars``: code points in words; ``n_symbols``, ``n_capitals``, ``n_non_letters`` count subsets.
    * ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    counts = expand_struct_fields(docs, "doc_id", _compute_counts())
    return counts.withColumns(_compute_ratios(counts))


def learn_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> list[Rule]:
    """Learn rules that reject documents with ``quality`` 0, training on at most ``sample_size`` documents.

    Returns no rules if there are no labels or only one class.
    """
    ratios = bind(
        _compute_counts(), lambda counts: F.array(*_compute_ratios(counts).values())
    )
    features, is_good = collect_labelled_sample(docs, labels, ratios, sample_size)
    return learn_decision_list(
        dict(zip(RATIOS, features.reshape(-1, len(RATIOS)).T, strict=True)), ~is_good
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns plus ``base_failed, rule, kept`` for every document.

    ``base_failed`` flags texts with too few words (including null or empty texts) or too many repeated words.
    ``rule`` describes the first learned rule that rejects the text. ``kept`` is true if neither applies.
    Texts are never truncated. Duplicate rows and null ids are evaluated like any other row, extra
    columns are dropped, and empty input produces empty output.
    """
    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    evaluated = compute_text_statistics(docs).selectExpr(
        "*", f"{base_failed} AS base_failed"
    )
    evaluated = evaluated.withColumn("rule", first_matching_rule(rules))
    return evaluated.selectExpr("*", "NOT base_failed AND rule IS NULL AS kept")
