from collections import Counter, defaultdict

from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from offerloom.llm.frames import stored
from offerloom.llm.queries import read_corpus, tokenize_documents
from offerloom.llm.secret_scan import MASK, with_secrets
from offerloom.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    words,
)
from tests.support import collect_as_map, count_values, sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, sample):
    stage_dfs = [read_corpus(spark, sample)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], sample)))
    raw_df, non_toxic_df, deduplicated_df, redacted_df, mixed_df, packed_df = stage_dfs
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs[:-1])

    non_toxic_texts = collect_as_map(non_toxic_df, "doc_id", "text")
    labels = read_sample_rows(sample, "labels")
    assert sum(
        (row["doc_id"] not in non_toxic_texts) == row["toxic"] for row in labels
    ) > 0.97 * len(labels)

    before = collect_as_map(deduplicated_df, "doc_id", "text")
    after = collect_as_map(redacted_df, "doc_id", "text")
    assert before.items() <= non_toxic_texts.items() and len(before) == len(
        set(before.values())
    ) < len(set(non_toxic_texts.values()))

    assert before.keys() == after.keys() and before != after
    assert all(text == before[doc_id] or MASK in text for doc_id, text in after.items())
    assert (
        with_secrets(redacted_df)
        .filter("size(secrets) > 0 OR n_chars != length(text)")
        .isEmpty()
    )

    word_counts = defaultdict(int)
    for doc_id, source, text in sorted_tuples(mixed_df, "doc_id", "source", "text"):
        assert text == after[doc_id]
        word_counts[source] += len(words(text))
    low_weight, medium_weight, high_weight = (
        [word_counts[source] for source in sorted(word_counts)[start::3]]
        for start in range(3)
    )
    assert max(low_weight) < min(medium_weight) and max(medium_weight) < min(
        high_weight
    )

    assert count_values(packed_df, "doc_id", "piece", "ids") == count_values(
        tokenize_documents(mixed_df), "doc_id", "piece", "ids"
    )
    fills = [
        fill
        for (fill,) in packed_df.groupBy("sequence_id")
        .agg(F.sum("length"))
        .drop("sequence_id")
        .collect()
    ]
    assert max(fills) <= 2048 and sum(fills) > 0.98 * 2048 * len(fills)


def run_pipeline(spark, corpus_dir, rows):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.range(len(rows)).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(corpus_dir))


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 30)),
        (9, random_text(2, 30)),
        (9, random_text(2, 30)),
    ]
    # With a single source, the mixing stage samples every document with at least one word exactly once.
    assert count_values(
        run_pipeline(spark, tmp_path, rows).filter("piece = 0"), "doc_id"
    ) == Counter([3, 4, 5, None, 9])


def test_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).collect() == []


def test_output_is_unchanged_when_every_write_task_is_retried(
    spark, samples, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    corpus_dir = str(samples / "sf0.001")
    original_write = scratch._written
    expected = sorted_tuples(corpus_pipeline.run(spark, corpus_dir))
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda df, *args: original_write(
            df.mapInArrow(fail_first_attempt, df.schema), *args
        ),
    )
    assert sorted_tuples(corpus_pipeline.run(spark, corpus_dir)) == expected
