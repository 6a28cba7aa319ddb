import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offerloom.llm import near_duplicates
from offerloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from offerloom.llm.order_minhash import (
    OrderMinHasher,
    has_common_subsequence,
    label_occurrences,
    hash_shingles,
)
from offerloom.llm.queries import duplicate_classes
from tests.llm.corpus import documents, random_text, read_sample_rows, words
from tests.support import collect_as_map, sorted_tuples


def lcs_length(a, b):
    row = np.zeros(len(b) + 1, int)
    for item in a:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (np.asarray(b) == item))
        )
    return int(row[-1])


def reference_clusters(texts):
    """Map each document ID to its cluster ID by computing the LCS of every pair with enough shared shingles."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words((text or "").lower())
        shingles[doc_id] = np.array(
            [hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))]
        )
    sets, clusters = {n: set(hashes.tolist()) for n, hashes in shingles.items()}, {
        n: n for n in texts
    }
    for (id_a, a), (id_b, b) in itertools.combinations(shingles.items(), 2):
        if (
            clusters[id_a] != clusters[id_b]
            and 0.8 <= len(a) / len(b) <= 1.25
            and not sets[id_a].isdisjoint(sets[id_b])
        ):
            if 9 * np.isin(a, b).sum() >= 4 * (len(a) + len(b)) <= 9 * lcs_length(a, b):
                low, high = sorted([clusters[id_a], clusters[id_b]])
                clusters = {
                    n: low if root == high else root for n, root in clusters.items()
                }
    return clusters


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


@pytest.mark.parametrize("seed", range(40))
def test_banded_alignment_finds_the_longest_common_subsequence(seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(1, rng.choice([3, 30, 3000]), rng.integers(1, 500)).astype(
        np.uint64
    )
    b = np.append(
        np.roll(a, rng.integers(100))[rng.random(len(a)) < rng.uniform(0.2, 1)],
        a[: rng.integers(1, 90)],
    )
    lcs_len = lcs_length(a, b)
    assert (
        has_common_subsequence(a, b, lcs_len)
        and has_common_subsequence(b, a, lcs_len)
        and not has_common_subsequence(a, b, lcs_len + 1)
    )


def test_order_minhash_is_sensitive_to_order_and_repetition():
    halves = [random_text(seed, 500) for seed in (1, 2)]
    texts = pa.array(
        [
            " ".join(halves),
            " ".join(reversed(halves)),
            apply_random_edits(" ".join(halves), 0, 4),
        ]
    )
    original, swapped, edited = OrderMinHasher(2000, 4).signatures(
        hash_shingles(texts, 5)
    )
    # The four sampled shingles keep their order only if they all come from the same half (probability 1/8).
    assert (original == swapped).mean() == pytest.approx(1 / 8, abs=0.03) and (
        original == edited
    ).mean() > 0.8
    assert len(set(label_occurrences(np.array([5, 5, 6, 5, 0, 0], np.uint64)))) == 6


def test_sample_clusters_match_all_pairs_reference(spark, sample):
    expected = reference_clusters(
        {row["doc_id"]: row["text"] for row in read_sample_rows(sample)}
    )
    assert (
        collect_as_map(duplicate_classes(spark, sample), "doc_id", "class_id")
        == expected
    )


def test_finds_duplicate_pairs_missed_by_leader_comparison(spark, monkeypatch):
    base = random_text(0, 120)
    chain = list(
        itertools.accumulate(
            range(25),
            lambda text, seed: apply_random_edits(text, seed, 2),
            initial=base,
        )
    )
    truncated = [" ".join(base.split()[:length]) for length in (98, 97, 80, 79, 78)]
    texts = dict(
        enumerate(
            [
                *chain,
                *truncated,
                *(apply_random_edits(base, 100 + seed, seed % 7) for seed in range(80)),
            ]
        )
    )
    expected = reference_clusters(texts)
    assert (
        collect_as_map(
            cluster_near_duplicates(documents(spark, texts.items())),
            "doc_id",
            "class_id",
        )
        == expected
    )
    # The exact filter must find every duplicate pair even if no leader matches any member.
    original_pairs_with_leaders = near_duplicates._pairs_with_leaders
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_leaders",
        lambda *dfs: original_pairs_with_leaders(*dfs).limit(0),
    )
    assert (
        collect_as_map(
            cluster_near_duplicates(documents(spark, texts.items())),
            "doc_id",
            "class_id",
        )
        == expected
    )


@pytest.fixture
def aligned(monkeypatch):
    """Record the number of candidate pairs passed to each verification step."""
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return pair_counts


def test_large_clusters_and_boilerplate_need_few_alignments(spark, aligned):
    base = random_text(0, 200)
    boilerplate = random_text(1, 70)
    texts = [base] * 300 + [apply_random_edits(base, seed, 1) for seed in range(600)]
    texts += [f"{random_text(seed, 30)} {boilerplate}" for seed in range(2, 602)]
    clusters = collect_as_map(
        cluster_near_duplicates(documents(spark, enumerate(texts))),
        "doc_id",
        "class_id",
    )
    assert clusters == {n: 0 if n < 900 else n for n in range(1500)} and sum(
        aligned
    ) < 3 * len(texts)


def test_loosely_similar_documents_average_under_one_extra_alignment(spark, aligned):
    base = random_text(0, 200)
    texts = [apply_random_edits(base, seed, seed % 15) for seed in range(5000)]
    assert cluster_near_duplicates(documents(spark, enumerate(texts))).count() == len(
        texts
    )
    assert 0 < sum(aligned[1:]) < len(texts)


def test_deduplicates_edge_case_rows(spark):
    long_text = random_text(5, 60_000)
    halves = [random_text(6, 50), random_text(7, 50)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\twords"),
        (6, "two words more"),
    ]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, apply_random_edits(long_text, 0, 300)),
        (9, " ".join(halves)),
        (10, " ".join(halves[::-1])),
    ]
    rows += [
        (None, halves[0]),
        (11, halves[0] + " end"),
        (None, "alone"),
        (4, "same id, other text"),
    ]
    # Sharing four of five shingles is exactly at the similarity threshold.
    rows += [
        (12, "a b c d e f g h"),
        (13, "a b c d e f g h i"),
        (14, "a b c d e f g x"),
    ]
    docs_df = documents(spark, rows)
    cluster_ids = [1, 1, 1, 4, 4, 6, 7, 7, 7, 9, 10, 11, 11, None, 4, 12, 12, 14]
    assert Counter(sorted_tuples(cluster_near_duplicates(docs_df))) == Counter(
        zip([row[0] for row in rows], cluster_ids)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(sorted_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        {row for row, c in zip(rows, cluster_ids) if row[0] == c}
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
