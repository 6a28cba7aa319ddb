"""Rule-based quality filtering: a table of thresholds compiled into a single projection without UDFs.

The metrics follow Rae et al., "Scaling language models: methods, analysis and insights from
training Gopher" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import any_of, is_true, alias_columns
from offerloom.llm.expressions import WORD_PATTERN, let, sanitize_text, extract_words

REPEAT_WINDOW = 5

SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_ALPHA_WORD_PATTERN = r"(?<!\S)[^\s\p{L}]++(?!\S)"
UPPERCASE_PATTERN = r"\p{Lu}{2,}"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"

# The most common function words per language. Natural prose in any of these languages contains many.
STOP_WORDS = {
    "en": "the of and to a in is that it for on was with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y los se del las por un con no una para su es al lo",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
}


class Threshold(NamedTuple):
    """A text of at least `from_words` words fails if its `measure` is below `low` or above `high`."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


THRESHOLDS = (
    Threshold("n_words", low=10),
    Threshold("repeat_word_ratio", high=0.2),
    Threshold("mean_word_length", low=2, high=14),
    Threshold("symbol_ratio", high=0.15),
    Threshold("letterless_word_ratio", high=0.4),
    Threshold("capitals_ratio", high=0.5),
    Threshold("stop_word_ratio", low=0.03, from_words=50),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3, from_words=50),
)

# Each ratio's numerator and denominator. A threshold can reference a ratio or one of these counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "capitals_ratio": ("n_capital_runs", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of `REPEAT_WINDOW` words."""

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return any_of(
                entry["window"] == F.get(sorted_ngrams, i + offset)["window"]
                for offset in (-1, 1)
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, count: total + count)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        # Most texts have no duplicate n-grams, so check with a hash set first to skip the sort.
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), get_ngram)
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngrams, count_from_ngrams)
    ).otherwise(0)


def text_counts(text: Column, stop_words: Mapping[str, str] = STOP_WORDS) -> Column:
    """Return a struct of all counts used in `RATIOS`. Lines are split on "\\n"; lines without a word are ignored."""
    all_stop_words = sorted(
        {
            form
            for words in stop_words.values()
            for word in words.split()
            for form in (word, word.title())
        }
    )

    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(full_text, F.lit(SYMBOL_PATTERN)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(all_stop_words))
            ),
            "n_letterless_words": F.regexp_count(
                full_text, F.lit(NON_ALPHA_WORD_PATTERN)
            ),
            "n_capital_runs": F.regexp_count(full_text, F.lit(UPPERCASE_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_and_count(full_text: Column) -> Column:
        nonblank_lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            extract_words(full_text),
            lambda words: let(
                nonblank_lines, lambda lines: build_counts(full_text, words, lines)
            ),
        )

    return let(text, split_and_count)


def _violates_threshold(counts: Column, threshold: Threshold) -> Column:
    if threshold.measure in RATIOS:
        numerator, denominator = (counts[name] for name in RATIOS[threshold.measure])
        value = F.when(denominator > 0, numerator / denominator)
    elif any(threshold.measure in names for names in RATIOS.values()):
        value = counts[threshold.measure]
    else:
        raise ValueError(
            f"there is no measure {threshold.measure!r}; the ratios are {sorted(RATIOS)}"
        )
    out_of_range = (value < F.lit(threshold.low)) | (value > F.lit(threshold.high))
    return is_true(out_of_range & (counts["n_words"] >= threshold.from_words))


def with_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add a `quality` struct with `counts` for the full `text`, the `failed` metrics, and `kept` (none failed).

    Rows, including duplicates, are evaluated independently without a shuffle. Null text is treated as empty:
    its counts are 0, and a ratio with a zero denominator never fails. Bounds are inclusive. Runtime is
    O(n log n) in a text's word count. An existing `quality` column is replaced.
    """

    def evaluate_thresholds(counts: Column) -> Column:
        violations = [
            F.when(_violates_threshold(counts, threshold), threshold.measure)
            for threshold in thresholds
        ]
        failed = F.filter(
            F.array(*violations).cast("array<string>"),
            lambda measure: measure.isNotNull(),
        )
        return let(
            failed,
            lambda names: F.struct(
                *alias_columns(counts=counts, failed=names, kept=F.size(names) == 0)
            ),
        )

    return docs.withColumn(
        "quality", let(text_counts(sanitize_text(), stop_words), evaluate_thresholds)
    )
