import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerloom.operators.copies import (
    DUPLICATE_COUNT,
    DUPLICATE_INDEX,
    explode_duplicates,
    number_duplicates,
)
from offerloom.operators.joins import MAX_BROADCAST_ROWS
from offerloom.operators.sampling import (
    assign_stratified_labels,
    exact_share,
    sampling_hash,
    with_control_group,
)
from offerloom.plans.audiences.splits import (
    hash_control_group,
    stratified_control_group,
)
from tests.support import collect_as_map, count_values, sorted_tuples

STRATUM_SIZES = {
    "one": 1,
    "nine": 9,
    "ten": 10,
    "eleven": 11,
    "": 25,
    None: 100,
    "large": 3000,
}


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (stratum, f"{stratum}-{i}")
        for stratum, size in STRATUM_SIZES.items()
        for i in range(size)
    ]
    return spark.createDataFrame(rows, "stratum string, id string").checkpoint()


def sample_controls(df, share=0.1, **kwargs):
    split_df = with_control_group(
        df, share, strata=["stratum"], identity=["id"], **kwargs
    )
    return set(sorted_tuples(split_df.filter("control_group = 'Y'"), "stratum", "id"))


@pytest.mark.parametrize("percent", [0, 10, 29, 100])
def test_stratum_sample_size_is_exact_share_rounded_down(people, percent):
    sample_sizes = Counter(
        stratum for stratum, _ in sample_controls(people, percent / 100)
    )
    assert sample_sizes == Counter(
        {stratum: size * percent // 100 for stratum, size in STRATUM_SIZES.items()}
    )


@pytest.mark.parametrize("bucket_bits", [1, 5, 14])
def test_sampling_matches_sorting_each_stratum_by_hash(people, bucket_bits):
    expected = {}
    hashed_rows = people.select(
        "stratum", sampling_hash(["id"], 7, "arm"), "id"
    ).collect()
    for stratum, size in STRATUM_SIZES.items():
        ranked = sorted(
            (row_hash, row_id)
            for row_stratum, row_hash, row_id in hashed_rows
            if row_stratum == stratum
        )
        labels = ["a"] * (size // 3) + ["b"] * (size // 4) + [None] * size
        expected.update((row_id, label) for (_, row_id), label in zip(ranked, labels))
    shares = {"a": "1/3", "nobody": 0, "b": 0.25}
    labeled_df = assign_stratified_labels(
        people,
        "arm",
        shares,
        strata=["stratum"],
        identity=["id"],
        seed=7,
        bucket_bits=bucket_bits,
    )
    assert collect_as_map(labeled_df, "id", "arm") == expected


def test_sampling_depends_on_seed_not_partitioning_or_row_order(people):
    baseline = sample_controls(people, seed=1)
    assert (
        sample_controls(
            people.repartition(7).sortWithinPartitions(F.desc("id")), seed=1
        )
        == baseline
    )
    assert 0.04 < len(baseline & sample_controls(people, seed=2)) / len(baseline) < 0.18


def test_sampling_is_uniform_across_id_range(people):
    indices = [
        int(row_id.split("-")[1])
        for stratum, row_id in sample_controls(people, 0.5)
        if stratum == "large"
    ]
    assert all(
        abs(count - 150) < 35 for count in Counter(i // 300 for i in indices).values()
    )


def test_sampling_is_exact_when_strata_exceed_broadcast_limit(spark):
    pairs_df = spark.range(2 * (MAX_BROADCAST_ROWS + 1)).selectExpr(
        "id div 2 AS stratum", "id"
    )
    split_df = with_control_group(pairs_df, 0.5, strata=["stratum"], identity=["id"])
    counts_df = split_df.groupBy("stratum").agg(
        F.count("*"), F.expr("count_if(control_group = 'Y')")
    )
    assert sorted_tuples(counts_df.drop("stratum").distinct()) == [(2, 1)]


def test_duplicate_rows_are_sampled_individually(spark):
    numbered_df = number_duplicates(spark.range(50).selectExpr("'same' AS id"))
    split_df = with_control_group(
        numbered_df, 0.1, strata=[], identity=numbered_df.columns
    )
    assert count_values(split_df, "control_group") == {"Y": 5, "N": 45}


def test_duplicate_indices_are_contiguous_across_slices(spark):
    counts_df = spark.createDataFrame(
        [("a", 25), (None, 10), ("c", 1)], f"id string, {DUPLICATE_COUNT} bigint"
    )
    expected = [
        (row_id, i + 1) for row_id, count in counts_df.collect() for i in range(count)
    ]
    assert count_values(
        explode_duplicates(counts_df, copies_per_slice=10), "id", DUPLICATE_INDEX
    ) == Counter(expected)


def test_rejects_invalid_shares(people):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_share(10)
    with pytest.raises(ValueError, match="more than 1"):
        assign_stratified_labels(
            people, "arm", {"a": 0.6, "b": 0.5}, strata=[], identity=["id"]
        )


def test_stratified_control_group_samples_ten_percent_of_each_product(spark, messy):
    rows = stratified_control_group(spark, messy).toArrow().to_pylist()
    sizes = count_values(rows, "crm_product")
    group_counts = count_values(rows, "crm_product", "control_group")
    assert None in sizes and len({row["cust_acct_appl_id"] for row in rows}) == len(
        rows
    )
    assert all(row["stratum_size"] == sizes[row["crm_product"]] for row in rows)
    assert all(
        group_counts[product, "Y"] == size // 10 for product, size in sizes.items()
    )


def test_hash_control_group_depends_only_on_id_and_holds_out_about_ten_percent(
    spark, sample
):
    rows = hash_control_group(spark, sample).toArrow().to_pylist()
    for row in rows:
        assert (
            row["bucket"]
            == int(hashlib.md5(row["cust_acct_appl_id"].encode()).hexdigest()[:8], 16)
            % 100
        )
        assert (row["control_group"] == "Y") == (row["bucket"] < 10)
    group_counts = count_values(rows, "crm_product", "control_group")
    for product, size in count_values(rows, "crm_product").items():
        assert abs(group_counts[product, "Y"] - size / 10) <= 1 + 1.5 * math.sqrt(size)
