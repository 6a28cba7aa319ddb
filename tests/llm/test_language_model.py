import functools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerloom.llm import language_model
from offerloom.llm.elias_fano import EliasFano, encode
from offerloom.llm.language_model import (
    DISCOUNTS,
    LanguageModel,
    score_texts,
    train_language_model,
)
from offerloom.llm.ngram_trie import PROBABILITIES, quantise
from offerloom.llm.queries import language_model_scores
from offerloom.llm.token_blocks import pack, unpack, word_blocks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import collect_as_map, sorted_tuples

NUMBERS = st.sampled_from([3, 300, 2**40, 2**62]).flatmap(
    lambda max_value: st.lists(st.integers(0, max_value), max_size=200)
)


def tokens(text):
    return [word.encode().lower() for word in words(text)] + [b""]


@functools.cache
def rounded(probability):
    return PROBABILITIES[quantise(np.array(probability))]


class ReferenceModel:
    """A dictionary-based reference implementation of the language model's smoothing."""

    def __init__(self, texts, discounts=DISCOUNTS):
        self.discounts = discounts
        self.counts = Counter()
        self.totals = Counter()
        for text in texts:
            for contexts, token in self.events(text):
                self.counts.update((context, token) for context in contexts)
                self.totals.update(contexts)
        self.kinds = Counter(context for context, _ in self.counts)

    def events(self, text):
        padded_tokens = [b"", *tokens(text)]
        for i in range(1, len(padded_tokens)):
            yield [
                tuple(padded_tokens[i - n : i])
                for n in range(min(i, len(self.discounts)) + 1)
            ], padded_tokens[i]

    def score(self, text):
        n_known, unigram_score, score = 0, 0.0, 0.0
        for (empty_context, *contexts), token in self.events(text):
            prob = (self.counts[empty_context, token] + 1) / (
                self.totals[empty_context] + self.kinds[empty_context] + 1
            )
            n_known = n_known + bool(self.counts[empty_context, token])
            unigram_score = unigram_score + math.log10(prob)
            for context, discount in zip(contexts, self.discounts):
                if total := self.totals[context]:
                    discounted_prob = rounded(
                        max(self.counts[context, token] - discount, 0) / total
                    )
                    prob = min(
                        discounted_prob
                        + rounded(discount * self.kinds[context] / total) * prob,
                        1,
                    )
            score += math.log10(prob)
        return pytest.approx((len(tokens(text)), n_known, unigram_score, score))


def collect_scores(df):
    return collect_as_map(df, "doc_id", "n_tokens", "n_known", "unigram_score", "score")


@settings(deadline=None, database=None, max_examples=300)
@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_search_match_numpy(values, targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        values + targets, np.int64
    )
    sequence = EliasFano(encode(values))
    assert sequence.at(np.arange(len(sequence))).tolist() == values.tolist()
    indices, is_exact_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()
    if len(targets):
        assert unpack(pack(np.stack([targets, targets // 3])), 2).tolist() == [
            list(targets),
            list(targets // 3),
        ]


def test_encoded_size_and_quantisation_error_are_bounded():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * len(encode(values)) / len(values) < 2 + 10 + 0.1
    probabilities = np.logspace(-8, 0, 999)
    assert (
        np.abs(np.log10(PROBABILITIES[quantise(probabilities)] / probabilities)).max()
        < 0.05
    )


def test_sample_scores_match_reference_model(spark, samples):
    sample = str(samples / "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample)}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = language_model_scores(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.totals[()],
        )
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        ) == reference.score(texts[row.doc_id])


@pytest.mark.parametrize("discounts", [(0.5,), (0.75, 1.0, 0.5)])
def test_ngram_orders_match_reference_across_blocks_and_shards(
    spark, monkeypatch, tmp_path, discounts
):
    monkeypatch.setattr(
        language_model, "word_blocks", functools.partial(word_blocks, block_bytes=3000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "A a É é",
        random_text(0, 9000, 400),
        *(random_text(n, n % 9, 4) for n in range(150)),
    ]
    docs = documents(spark, enumerate(texts))
    model_dir = str(tmp_path / "a model")
    is_training = F.col("doc_id") % 5 != 4
    _, scores = train_language_model(
        docs, is_training, folder=model_dir, discounts=discounts, shard_tokens=900
    )
    reference = ReferenceModel(
        [text for n, text in enumerate(texts) if n % 5 != 4], discounts
    )
    assert collect_scores(scores) == {
        n: reference.score(text) for n, text in enumerate(texts)
    }
    new_texts = ["w1 w2 unseen w3", "unseen", None]
    new_scores = score_texts(
        documents(spark, enumerate(new_texts)), LanguageModel.load(spark, model_dir)
    )
    assert collect_scores(new_scores) == {
        n: reference.score(text) for n, text in enumerate(new_texts)
    }
    with pytest.raises(FileExistsError):
        train_language_model(docs, folder=model_dir)


def test_word_order_affects_held_out_scores(spark):
    sentences = [
        f"the {animal} sat on the {surface}"
        for animal in ("cat", "dog", "hen")
        for surface in ("mat", "log", "box")
    ]
    docs = documents(
        spark, enumerate([sentences[0], "mat the on cat sat the", *sentences[1:]])
    )
    scores = collect_as_map(
        train_language_model(docs, F.col("doc_id") > 1)[1],
        "doc_id",
        "unigram_score",
        "score",
    )
    assert (
        scores[0][0] == pytest.approx(scores[1][0])
        and scores[0][1] > scores[0][0] > scores[1][1]
    )


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (None, "a b")]])
def test_handles_empty_training_set(spark, rows):
    _, scores = train_language_model(documents(spark, rows), F.col("doc_id") > 0)
    assert sorted_tuples(scores) == [(None, 3, 0, 0.0, 0.0)] * len(rows)
