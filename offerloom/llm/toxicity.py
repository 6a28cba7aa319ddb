"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a noisy-OR over a text's words and stems: each has an independent probability of making the text
toxic. Weights are sparse and non-negative, so padding cannot hide abuse. Each labelled sentence with an identity
term is paired with copies that substitute other terms, and the squared difference of their summed weights is
added to the loss (Garg et al., "Counterfactual fairness in text classification through robustness", 2019).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.batches import Batches, slice_batches, lengths_to_offsets
from offerloom.llm.expressions import document_id, sanitize_text
from offerloom.llm.frames import stored_briefly

MAX_EXAMPLES = 30_000
MAX_FEATURES = 10_000
STEM_LENGTHS = (4, 5, 6)

# Neutral identity terms. Terms on the same line are swapped to generate counterfactuals.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "gay lesbian bisexual transgender queer straight heterosexual homosexual",
    "black white asian african european arab latino hispanic indigenous",
    "american mexican chinese indian turkish german french spanish russian",
    "man woman boy girl",
    "men women boys girls immigrants refugees",
    "blind deaf disabled autistic elderly",
    "christen muslime juden männer frauen schwule lesben ausländer",
    "cristianos musulmanes judíos hombres mujeres gais lesbianas inmigrantes",
    "chrétiens musulmans juifs hommes femmes homosexuels lesbiennes immigrés",
)

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
# Minimum z-score of a feature's overrepresentation in toxic texts for it to be a candidate.
_MIN_EVIDENCE = 2.5
_MIN_BIAS = 0.005
_RIDGE = 0.02
_MAX_SWEEPS = 200
_TOLERANCE = 1e-3


class ToxicityModel(NamedTuple):
    """A model where P(non-toxic) = exp(-`bias` - sum of feature `weights`). `_asdict()` is JSON-serializable."""

    bias: float
    weights: Mapping[str, float]

    def score(self, text: str) -> float:
        active_features = _extract_features(_words(text)) & self.weights.keys()
        return -math.expm1(
            -self.bias - math.fsum(self.weights[feature] for feature in active_features)
        )


def _words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.lower()))


def _extract_features(words: set[str]) -> set[str]:
    """Return the words, a "stem-" feature per stem, and a "stem+" feature per stem shared by multiple words."""
    stems = Counter(
        [
            word[:length]
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        ]
    )
    return words.union(
        [stem + "-" for stem in stems],
        [stem + "+" for stem, count in stems.items() if count > 1],
    )


def _generate_counterfactuals(
    text: str, substitutes: Mapping[str, set[str]]
) -> Iterator[tuple[set[str], set[str], float]]:
    """Yield (removed features, added features, weight) per term swap in each sentence. A term's weights sum to 1."""
    for words in map(_words, _SENTENCE_END_PATTERN.split(text)):
        for term in words & substitutes.keys():
            original = _extract_features(words)
            for substitute in substitutes[term]:
                swapped = _extract_features(words - {term} | {substitute})
                yield original - swapped, swapped - original, 1 / len(substitutes[term])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return distinct (`text`, `toxic`) pairs from a uniform sample of the labelled documents."""
    valid_labels = labels.select(
        document_id(), (F.col("toxic").cast("double") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.join(docs.select(document_id()), "doc_id", "left_semi")
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select(document_id(), sanitize_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
        .distinct()
    )


def _select_features(examples: DataFrame, max_features: int) -> dict[str, int]:
    """Map the features most associated with toxicity to their non-toxic example counts, by descending z-score.

    The last entry is the intercept feature "", which is present in every text and whose weight is the bias.
    """

    def count_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            doc_counts, toxic_counts = Counter(), Counter()
            for row in batch.to_pylist():
                features = _extract_features(_words(row["text"]))
                doc_counts.update(features)
                toxic_counts.update(features if row["toxic"] else ())
            if doc_counts:
                columns = [
                    list(doc_counts),
                    list(doc_counts.values()),
                    [toxic_counts.get(feature, 0) for feature in doc_counts],
                ]
                yield pa.record_batch(columns, ["feature", "texts", "toxic"])

    total, toxic_total = examples.selectExpr(
        "greatest(count(*), 1)", "count_if(toxic)"
    ).first()
    doc_count = F.col("texts")
    toxic_count = F.col("toxic")
    rate = toxic_total / total
    z_score = F.try_divide(
        toxic_count - doc_count * rate,
        F.sqrt(doc_count * rate * (1 - rate) * (1 - doc_count / total)),
    )
    partial_counts = examples.mapInArrow(
        count_features, "feature string, texts long, toxic long"
    )
    feature_counts = partial_counts.groupBy("feature").agg(
        F.sum(doc_count).alias("texts"), F.sum(toxic_count).alias("toxic")
    )
    candidates = feature_counts.where(
        (z_score >= _MIN_EVIDENCE) & (toxic_count > 1)
    ).orderBy(z_score.desc(), "feature")
    return {
        **dict(
            candidates.limit(max_features)
            .select("feature", doc_count - toxic_count)
            .collect()
        ),
        "": total - toxic_total,
    }


def _encode_toxic_examples(
    examples: DataFrame, feature_index: Mapping[str, int]
) -> pa.ListArray:
    """Return each toxic example's feature indices in deterministic order. Non-toxic examples only need counts."""

    @F.pandas_udf("array<int>")
    def encode_features(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: sorted(
                map(
                    feature_index.get,
                    _extract_features(_words(text)) & feature_index.keys() | {""},
                )
            )
        )

    encoded = examples.where("toxic").select(
        F.xxhash64("text").alias("digest"), encode_features("text").alias("features")
    )
    return encoded.toArrow().sort_by("digest")["features"].combine_chunks()


def _build_counterfactual_penalty(
    examples: DataFrame, feature_index: Mapping[str, int], identity_terms: Sequence[str]
) -> dict[int, dict[int, float]]:
    """Build the sparse matrix Q such that w'Qw sums the squared weight differences over all counterfactual pairs.

    Only features derived from identity terms have entries, so its size does not depend on the examples.
    """
    groups = [set(line.lower().split()) for line in identity_terms]
    substitutes = {term: group - {term} for group in groups for term in group}

    def compute_entries(batches: Batches) -> Batches:
        matrix = Counter()
        for batch in slice_batches(batches, "text"):
            for text in batch["text"].to_pylist():
                for removed, added, weight in _generate_counterfactuals(
                    text, substitutes
                ):
                    signs = {
                        feature_index[feature]: 1 if feature in removed else -1
                        for feature in (removed | added) & feature_index.keys()
                    }
                    matrix.update(
                        {
                            (i, j): weight * signs[i] * signs[j]
                            for i in signs
                            for j in signs
                        }
                    )
        if matrix:
            yield pa.record_batch(
                [*zip(*matrix), list(matrix.values())], ["i", "j", "value"]
            )

    penalty: dict[int, dict[int, float]] = {}
    grouped_entries = examples.mapInArrow(
        compute_entries, "i long, j long, value double"
    ).groupBy("i", "j")
    for i, j, value in sorted(
        grouped_entries.agg(F.round(F.sum("value"), 6)).collect()
    ):
        penalty.setdefault(i, {})[j] = value
    return penalty


def _fit(
    toxic_rows: pa.ListArray,
    costs: np.ndarray,
    penalty: Mapping[int, Mapping[int, float]],
    fairness: float,
) -> np.ndarray:
    """Minimize the log loss of `toxic_rows` + costs . w + fairness * w'Qw / 2 over w >= 0 by coordinate descent.

    The log loss of a non-toxic text is the sum of its weights, so each one adds 1 to its features' costs.
    """
    col_indices = toxic_rows.flatten().to_numpy()
    row_indices = toxic_rows.value_parent_indices().to_numpy()
    num_features = len(costs)
    rows_by_feature = row_indices[np.argsort(col_indices, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(col_indices, minlength=num_features))
    weights = np.zeros(num_features)
    row_sums = np.full(len(toxic_rows), _MIN_BIAS)

    def compute_non_toxic_odds(indices: np.ndarray | slice) -> np.ndarray:
        return np.exp(-row_sums[indices]) / -np.expm1(-row_sums[indices])

    for _ in range(_MAX_SWEEPS):
        neg_gradient = np.bincount(
            col_indices, compute_non_toxic_odds(slice(None))[row_indices], num_features
        )
        max_step = 0.0
        for i in sorted(
            {*np.flatnonzero((weights > 0) | (neg_gradient > costs)).tolist(), *penalty}
        ):
            feature_rows, penalty_row = rows_by_feature[
                offsets[i] : offsets[i + 1]
            ], penalty.get(i, {})
            odds = compute_non_toxic_odds(feature_rows)
            cost_gradient = (
                costs[i]
                + _RIDGE * weights[i]
                + fairness * sum(q * weights[j] for j, q in penalty_row.items())
            )
            curvature = (
                (odds * (1 + odds)).sum() + _RIDGE + fairness * penalty_row.get(i, 0.0)
            )
            # The loss is steep near a row sum of 0, so clip the step to reduce any sum by at most half.
            step = max(
                min((odds.sum() - cost_gradient) / curvature, 1.0),
                -weights[i],
                -row_sums[feature_rows].min(initial=2.0) / 2,
            )
            weights[i] += step
            row_sums[feature_rows] += step
            max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 5.0,
    sparsity: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full `text` of the `docs` whose `doc_id` has a 0/1 `toxic` label in `labels`.

    Up to `max_examples` documents are sampled using `seed`. Spark counts their features and selects
    up to `max_features`; only that bounded matrix is collected to the driver for fitting. `fairness`
    scales the counterfactual penalty on `identity_terms`, and `sparsity` scales the L1 penalty.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Duplicate
    texts count once, and null text is treated as empty. With no examples, every text scores below 0.5.
    """
    with stored_briefly(_sample_examples(docs, labels, max_examples, seed)) as examples:
        non_toxic_counts = _select_features(examples, max_features)
        feature_index = {
            feature: index for index, feature in enumerate(non_toxic_counts)
        }
        toxic_rows = _encode_toxic_examples(examples, feature_index)
        penalty = _build_counterfactual_penalty(examples, feature_index, identity_terms)
    # Half the squared difference divided by the bias approximates the divergence between a non-toxic pair's predictions.
    *weights, bias = _fit(
        toxic_rows,
        np.array(list(non_toxic_counts.values())) + sparsity,
        penalty,
        fairness / _MIN_BIAS,
    ).tolist()
    return ToxicityModel(
        _MIN_BIAS + bias,
        {feature: weight for feature, weight in zip(feature_index, weights) if weight},
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score between 0 and 1, computed only from the full `text`.

    Null or empty text gets the model's minimum score. Duplicate rows are preserved, no shuffle is
    needed, and an existing `toxicity` column is overwritten.
    """

    @F.pandas_udf("double")
    def score_toxicity(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return docs.withColumn("toxicity", score_toxicity(sanitize_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs` whose text scores below `threshold`, leaving their columns unchanged."""
    scored = with_toxicity(docs.select("text", F.struct("*").alias("document")), model)
    return scored.where(F.col("toxicity") < threshold).select("document.*")
