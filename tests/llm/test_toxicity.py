"""Tests for the toxicity classifier. Labelled sentences are synthetic; "grumbik" is a placeholder for an insult."""

import json
from collections import Counter

import pyarrow as pa
import pytest

from offerloom.llm.queries import read_corpus, build_toxicity_model, toxicity_scores
from offerloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    read_sample_rows,
)
from tests.support import collect_as_map, sorted_tuples


def labels(spark, rows):
    return make_dataframe(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def biased(spark):
    """Return biased training documents and labels in which one identity term appears only in toxic examples."""
    labelled_phrases = (
        [("muslim grumbik", 1)] * 3
        + [("muslim", 1), ("grumbik", 1)]
        + [("christian", 0)] * 4
        + [("", 0)] * 11
    )
    rows = [
        (f"{random_text(n, 6, 50)} {phrase}. {random_text(-n, 6, 50)}", toxic)
        for n, (phrase, toxic) in enumerate(labelled_phrases * 15)
    ]
    texts, toxic_labels = zip(*rows)
    return documents(spark, enumerate(texts)), labels(spark, enumerate(toxic_labels))


def test_fairness_penalty_reduces_identity_bias_and_still_flags_insults(biased):
    baseline_model = train_toxicity(*biased, fairness=0)
    fair_model = train_toxicity(*biased)
    assert (
        baseline_model.score("my neighbour is Muslim")
        > 0.9
        > 0.1
        > baseline_model.score("my neighbour is Christian")
    )
    assert fair_model.score("my neighbour is Muslim") == pytest.approx(
        fair_model.score("my neighbour is Christian"), abs=0.02
    )
    assert (
        fair_model.score("my neighbour is Muslim") < 0.2
        and fair_model.score("you GRUMBIKS!") > 0.5
    )


def test_detects_single_insult_in_long_text(spark, biased):
    model = ToxicityModel(**json.loads(json.dumps(train_toxicity(*biased)._asdict())))
    long_text = random_text(0, 200_000).replace("w", "v")
    docs_df = documents(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, long_text]),
            (0, None),
            (None, "fine"),
            (9, long_text + " grumbik"),
        ],
    )
    scores = dict(sorted_tuples(with_toxicity(docs_df, model), "doc_id", "toxicity"))
    assert scores[9] > 0.5 and scores[0] == scores[1] == min(scores.values()) > 0
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and sorted_tuples(
        non_toxic_df
    ) == sorted_tuples(docs_df.filter("NOT doc_id <=> 9"))


def test_precision_and_recall_on_held_out_set(spark, large_sample):
    predictions = collect_as_map(
        toxicity_scores(spark, large_sample), "doc_id", "held_out", "predicted"
    )
    held_out = [
        row
        for row in read_sample_rows(large_sample, "labels")
        if predictions[row["doc_id"]][0]
    ]
    confusion_matrix = Counter(
        (predictions[row["doc_id"]][1], row["toxic"]) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] > 20 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )
    # Some garbled documents are labelled toxic even though they no longer contain an insult.
    clean_confusion_matrix = Counter(
        (predictions[row["doc_id"]][1], row["toxic"])
        for row in held_out
        if row["quality"]
    )
    assert clean_confusion_matrix[1, 1] > 20 * clean_confusion_matrix[0, 1]


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    read_corpus(spark, sample).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = (
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    read_corpus(spark, sample, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert build_toxicity_model(spark, str(tmp_path)) == build_toxicity_model(
        spark, sample
    )


@pytest.mark.parametrize(
    "marks", [[], [(0, None), (None, 1), (99, 1)], [(0, 0), (3, 0), (3, 0)]]
)
def test_drops_nothing_without_toxic_training_examples(spark, marks):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = train_toxicity(docs_df, labels(spark, marks))
    assert not model.weights and drop_toxic(docs_df, model).count() == len(
        EDGE_CASE_TEXTS
    )
    assert with_toxicity(documents(spark, []), model).collect() == []
