import random
import re
from collections import Counter

import pytest

from offerloom.llm.quality import Threshold, with_quality
from offerloom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    uses_python_udf,
    read_sample_rows,
    words,
)
from tests.support import executed_plan, collect_as_map

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def evaluate_quality(spark, texts, *args):
    rows = (
        with_quality(documents(spark, enumerate(texts)), *args)
        .select("doc_id", "quality")
        .collect()
    )
    return [quality for _, quality in sorted(rows)]


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " \r\n", "<é😀>\t"], k=n))
        for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "ab c d e f a bc d e f",
        random_text(0, 100_000, vocabulary=12),
    ]
    actual = [
        tuple(quality.counts[name] for name in COUNT_COLUMNS)
        for quality in evaluate_quality(spark, texts)
    ]
    assert actual == [reference_counts(text) for text in texts]


def test_each_rule_rejects_only_violating_text(spark):
    lines = [f"the {random_text(n, 5)}" for n in range(12)]
    cases = {
        "\n".join(lines): [],
        "the short one": ["n_words"],
        " ".join(lines * 2): ["repeat_word_ratio"],
        " ".join(line.replace("w", "w" * 20) for line in lines): ["mean_word_length"],
        "## ".join(lines): ["symbol_ratio"],
        " ".join(lines).replace("w", "1"): ["letterless_word_ratio"],
        " ".join(lines).replace("w", "WW"): ["capitals_ratio"],
        random_text(0, 60): ["stop_word_ratio"],
        "\n".join([" ".join(lines), *["menu"] * 4]): ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "…\n".join(lines): ["ellipsis_line_ratio"],
        None: ["n_words"],
    }
    assert [(q.failed, q.kept) for q in evaluate_quality(spark, cases)] == [
        (failed, not failed) for failed in cases.values()
    ]


def test_threshold_is_inclusive(spark):
    texts = [
        f"a b c d e {random_text(0, num_filler_words)} a b c d e"
        for num_filler_words in (40, 39)
    ]
    assert [
        q.kept
        for q in evaluate_quality(
            spark, texts, [Threshold("repeat_word_ratio", high=0.2)]
        )
    ] == [True, False]


def test_sample_verdicts_match_labels_without_shuffle_or_python_udf(spark, sample):
    verdicts_df = quality_verdicts(spark, sample)
    actual = collect_as_map(verdicts_df, "doc_id", *COUNT_COLUMNS, "base_failed")
    passed_by_id = collect_as_map(verdicts_df, "doc_id", "kept")
    for row in read_sample_rows(sample):
        counts = reference_counts(row["text"])
        assert actual[row["doc_id"]] == (
            *counts,
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0],
        )
    labels = read_sample_rows(sample, "labels")
    assert sum(
        passed_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.95 * len(labels)
    plan = executed_plan(verdicts_df)
    assert not uses_python_udf(plan) and "Exchange" not in plan


def test_handles_empty_input_or_rules_and_rejects_unknown_metric(spark):
    assert (
        evaluate_quality(spark, []) == []
        and evaluate_quality(spark, [None], [])[0].kept
    )
    with pytest.raises(ValueError, match="no measure"):
        evaluate_quality(spark, [], [Threshold("beauty", low=1)])
