from collections import Counter

import pyarrow as pa
import pytest

from offerloom.llm.mixing import assign_cyclic_weights, mix_sources
from offerloom.llm.queries import source_mix, build_weighted_mix
from offerloom.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    uses_python_udf,
    read_sample_rows,
    words,
)
from tests.support import executed_plan, collect_as_map, sorted_tuples


def weights(spark, *rows):
    return make_dataframe(spark, rows, source=pa.string(), weight=pa.float64())


def reference_targets(sizes):
    source_weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped_weight = sum(
            source_weights[source] for source in sizes if source not in capped
        )
        shares = {
            s: (sum(sizes.values()) - sum(capped.values()))
            * source_weights[s]
            / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return {**shares, **capped}
        capped.update(newly_capped)


def assert_mixed_to_targets(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    for row in usage:
        epochs = targets[row.source] / (sizes[row.source] or 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_sample_mix_meets_targets_without_python_udfs(spark, sample):
    usage = source_mix(spark, sample)
    assert_mixed_to_targets(
        usage.collect(),
        [(r["doc_id"], r["text"], r["source"]) for r in read_sample_rows(sample)],
    )
    assert not uses_python_udf(executed_plan(usage))


def test_handles_edge_case_rows_and_exhausted_sources(spark):
    rows = [(n, random_text(n, 40), "big") for n in range(60)] + [
        (n, random_text(n, 30), "Ω") for n in range(60, 68)
    ]
    rows += [
        (70, "a b", "Tiny"),
        (71, None, "mute"),
        (None, random_text(1, 90), None),
        *[(72, random_text(2, 25), "")] * 3,
    ]
    rows += [(80 + n, text, "😀") for n, text in enumerate(EDGE_CASE_TEXTS)]
    assert_mixed_to_targets(
        build_weighted_mix(documents(spark, rows)).usage().collect(), rows
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = documents(
        spark, [(0, "", source) for source in ["😀", None, "￮", "a", "B", "a"]]
    )
    expected = {"B": 1, "a": 2, "￮": 3, "😀": 1, None: 2}
    assert (
        collect_as_map(assign_cyclic_weights(docs, (1, 2, 3)), "source", "weight")
        == expected
    )


def test_blocks_are_full_and_every_prefix_matches_source_weights(spark):
    docs = documents(
        spark, [(n, random_text(n, 5 + n % 30), "abc"[n % 3]) for n in range(600)]
    )
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    columns = ("slot", "offset", "length", "source", "doc_id", "start")
    spans = sorted(
        sorted_tuples(
            mix_sources(docs, weights(spark, *shares.items()), block_words=10).spans,
            *columns
        )
    )
    block_sizes, block_sources = Counter(), {}
    for slot, offset, length, source, *_ in spans:
        assert (
            offset == block_sizes[slot]
            and block_sources.setdefault(slot, source) == source
        )
        block_sizes[slot] += length
    assert set(block_sizes.values()) == {10}
    blocks_per_source = Counter()
    for count, source in enumerate(block_sources.values(), 1):
        blocks_per_source[source] += 1
        assert all(
            abs(blocks_per_source[name] - share * count) < 4
            for name, share in shares.items()
        )
    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        repartitioned_mix = mix_sources(
            docs.repartition(5), weights(spark, *shares.items()), block_words=10
        )
        assert sorted(sorted_tuples(repartitioned_mix.spans, *columns)) == spans


def test_upsamples_and_downsamples_whole_documents(spark):
    rows = (
        [(n, random_text(n, 10), "a") for n in range(17)]
        + [(20, random_text(20, 10), "b")] * 2
        + [(30, random_text(30, 10), "c")]
    )
    docs = documents(spark, rows)
    mixed = mix_sources(
        docs,
        weights(
            spark, ("a", 1), ("b", 2), ("b", 3), ("c", float("nan")), ("absent", 9)
        ),
    )
    assert collect_as_map(mixed.sources, "source", "target") == {
        "a": 140,
        "b": 60,
        "c": 0,
    }
    sampled_docs = mixed.documents().select("document.*")
    doc_counts = Counter(sorted_tuples(sampled_docs, "doc_id", "text", "source"))
    assert sampled_docs.columns == docs.columns and set(doc_counts) <= set(rows)
    assert doc_counts.pop(rows[17]) == 6 and list(doc_counts.values()) == [1] * 14


def test_heavily_duplicated_document_does_not_skew_partitions(spark, largest_slices):
    rows = [(None, "the same words", "a")] * 1000 + [
        (n, random_text(n, 3), "a") for n in range(2000)
    ]
    mixed = mix_sources(documents(spark, rows), weights(spark, ("a", 1)))
    assert Counter(
        sorted_tuples(
            mixed.documents().select("document.*"), "doc_id", "text", "source"
        )
    ) == Counter(rows)
    assert max(largest_slices) < 60


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_corpus(spark, rows):
    mixed = build_weighted_mix(documents(spark, rows))
    assert (
        sorted_tuples(mixed.usage()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
        and mixed.documents().collect() == []
    )
