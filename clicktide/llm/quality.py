"""Filter documents on text statistics: two fixed thresholds, then rules learned from labels.

Statistics and rules are column expressions, so evaluating a corpus takes one scan and no shuffle.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.decision_list import DecisionList, learn_decision_list
from clicktide.llm.text import WORD_PATTERN, let, lines, text_or_empty, words
from clicktide.settings import require_positive

Counts = dict[str, Column]

_CHARACTERS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_sentence_marks": "[.!?]",
}
# Matches most of a text but none of the characters above. Stripped once so each count scans less.
_PLAIN = "[a-z ]+"
_WINDOW_WORDS = 3
_START_BITS = 31

# Rule features as (numerator, denominator). Ratios are used so they do not grow with text length.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count and ratio columns computed over each full text. All are 0 for null or empty text.

    ``word_chars`` counts code points in words, and ``n_lines`` counts non-blank lines.
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a three-word window that occurs more than once in the text.
    """
    text = text_or_empty()
    counts_df = _with_counts(docs, words(text), _word_counts)
    counts_df = _with_counts(
        counts_df, F.regexp_replace(text, _PLAIN, ""), _character_counts
    )
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    counts_df = _with_counts(counts_df, non_blank_lines, _line_counts)
    return counts_df.withColumns(
        {
            name: F.col(num) / F.greatest(denom, F.lit(1))
            for name, (num, denom) in _RATIOS.items()
        }
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents with quality 0 in ``labels`` (``doc_id``, ``quality``).

    Rules are fitted to the statistics of at most ``max_examples`` labelled documents, sampled by
    id hash. Null labels are ignored, and conflicting labels resolve to the minimum. Unless both
    classes are present, the decision list is empty and accepts every document.
    """
    require_positive(max_examples=max_examples)
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        with_statistics(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .groupBy("doc_id")
        .agg(F.min(F.array(F.col("bad").cast("double"), *_RATIOS)))
        .collect()
    )
    matrix = (
        np.array([values for _, values in sorted(examples)])
        .reshape(-1, 1 + len(_RATIOS))
        .T
    )
    # A rule that covers less than 0.1% of the examples is likely to be fitting label noise.
    min_support = max(2, len(examples) // 1000)
    return learn_decision_list(
        dict(zip(_RATIOS, matrix[1:])), matrix[0] == 1, min_support
    )


def evaluate_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the statistics, ``base_failed``, ``failed_rule`` and ``kept`` to every row.

    A text fails the base checks if it has too few words (including null or empty text) or too many
    words in repeated windows. Rows are evaluated independently, so ids may be null or duplicated.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_statistics(docs)
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn("failed_rule", rules.first_match())
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    )


def _with_counts(
    docs: DataFrame, expr: Column, count_fn: Callable[[Column], Counts]
) -> DataFrame:
    """Add the count columns from ``count_fn(expr)``, replacing columns of the same names.

    A generator expression emits the counts, so filtering on them cannot re-evaluate ``expr``.
    """

    def to_struct(col: Column) -> Column:
        return F.struct(
            *[count.cast("long").alias(name) for name, count in count_fn(col).items()]
        )

    return docs.drop(*count_fn(expr)).select(
        "*", F.inline(F.transform(F.array(expr), to_struct))
    )


def _word_counts(tokens: Column) -> Counts:
    return {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_repeat_words": _count_words_in_repeated_windows(tokens),
    }


def _character_counts(text: Column) -> Counts:
    return {
        name: F.regexp_count(text, F.lit(pattern))
        for name, pattern in _CHARACTERS.items()
    }


def _line_counts(worded_lines: Column) -> Counts:
    n_lines = F.size(worded_lines)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - F.size(F.array_distinct(worded_lines)),
    }


def _count_words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated windows, sorting to make duplicates adjacent.

    Windows are first sorted as packed longs: hash in the high bits, start index in the low bits.
    Only the few with a duplicate hash are then sorted and compared by content, so hash collisions
    cannot affect the count.
    """
    n_windows = F.size(tokens) - (_WINDOW_WORDS - 1)
    offsets = range(_WINDOW_WORDS)

    def next_tokens(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in offsets[1:]]

    def pack_window(token: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(token, *next_tokens(start)), _START_BITS
        ).bitwiseOR(start)

    def unpack_window(code: Column) -> Column:
        start = code.bitwiseAND(2**_START_BITS - 1).cast("int")
        content = F.concat_ws(" ", tokens[start], *next_tokens(start))
        return F.struct(content.alias("content"), start.alias("start"))

    packed = F.transform(F.slice(tokens, 1, n_windows), pack_window)
    candidates = _filter_duplicates_by_key(
        packed, lambda code: F.shiftright(code, _START_BITS)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, unpack_window), lambda window: window.content
    )
    covered = F.transform(
        repeated, lambda window: F.array(*[window.start + n for n in offsets])
    )
    return F.when(
        n_windows > 1, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by their key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)
