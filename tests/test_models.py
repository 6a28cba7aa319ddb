"""Test the ML jobs for model quality on held-out data and for data leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from offerloom.jobs import JOB_GROUPS
from offerloom.models.propensity import CLASSES, spend_propensity_model
from offerloom.models.response import offer_activation_model, offer_uplift_model
from offerloom.models.segments import spender_segments
from offerloom.session import run_concurrently
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.tables import output_table
from tests.messy import messy_tables
from tests.support import collect_as_map, make_records, query_duckdb, sorted_tuples

PURCHASES_SQL = (
    "(SELECT DISTINCT * FROM card_txn WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0)"
)
SPEND_CLASSES_SQL = """
    SELECT
        cust_acct_appl_id,
        sum(if(trandate >= cut - INTERVAL 3 MONTH AND trandate < cut, crm_amt_net, 0)) AS earlier,
        sum(if(trandate >= cut AND trandate < cut + INTERVAL 3 MONTH, crm_amt_net, 0)) AS later,
        CASE
            WHEN later = 0 THEN 'no'
            WHEN later <= earlier THEN 'less'
            WHEN later <= earlier + 500 THEN 'more_under_500'
            ELSE 'more_over_500'
        END AS class
    FROM (SELECT *, DATE '{cut}' AS cut FROM account_card WHERE open_dt < cut)
    LEFT JOIN {purchases} USING (cust_acct_appl_id)
    GROUP BY cust_acct_appl_id
"""
RATE_MEMBERS_SQL = """
    SELECT
        customer_id,
        max(if(offer_activated_flag = 'Y', 1, 0)) FILTER (control_group = 'N') AS activated,
        max(if(spend_or_not_flag = 'Y', 1, 0)) AS spent,
        CASE count(*) WHEN count_if(control_group = 'N') THEN 1 WHEN count_if(control_group = 'Y') THEN 0 END AS treated
    FROM campaign_attribute
    WHERE campaign_code = 'rate' AND NOT starts_with(customer_id, 'TEST')
    GROUP BY customer_id
"""


def index_by_first_column(table):
    return table.to_pandas().set_index(table.column_names[0]).sort_index()


def query_spend_classes(source, cutoff):
    return index_by_first_column(
        query_duckdb(
            source, SPEND_CLASSES_SQL.format(cut=cutoff, purchases=PURCHASES_SQL)
        )
    )["class"]


def test_propensity_log_loss_beats_class_prior_baseline_on_next_quarter(
    spark, sample, target
):
    scores = index_by_first_column(
        spend_propensity_model(spark, sample, target).toArrow()
    )
    labels = query_spend_classes(sample, "2023-10-01")
    assert scores.pop("actual_class").to_dict() == labels.to_dict()
    assert np.allclose(scores.sum(axis=1), 1)
    log_loss = -np.mean(
        [
            np.log(scores.at[account, f"y_sch_{label}"])
            for account, label in labels.items()
        ]
    )
    class_priors = query_spend_classes(sample, "2023-07-01").value_counts(
        normalize=True
    )
    assert log_loss < 0.8 * -np.log(labels.map(class_priors)).mean()
    table = output_table(spark, target, "spend_propensity_202310")
    assert set(sorted_tuples(table.read(), "year_month")) == {("2023Oct",)}
    assert LogisticRegressionModel.load(table.notes()["model"]).numClasses == len(
        CLASSES
    )


def test_activation_model_generalizes_to_held_out_campaign(spark, large_sample, target):
    members = index_by_first_column(
        offer_activation_model(spark, large_sample, target).toArrow()
    )
    expected = index_by_first_column(
        query_duckdb(large_sample, RATE_MEMBERS_SQL)
    ).activated.dropna()
    assert members.activated.to_dict() == expected.to_dict()
    positive_scores, negative_scores = (
        members.probability[members.activated == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert (
        auc >= 0.66
        and abs(members.probability.mean() - members.activated.mean()) <= 0.08
    )
    metrics = output_table(spark, target, "offer_activation_quality").read().first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_top_half_by_predicted_uplift_has_higher_observed_lift(
    spark, large_sample, target
):
    members = index_by_first_column(
        offer_uplift_model(spark, large_sample, target).toArrow()
    )
    expected = index_by_first_column(query_duckdb(large_sample, RATE_MEMBERS_SQL))[
        ["treated", "spent"]
    ].dropna()
    assert members[["treated", "spent"]].to_dict() == expected.to_dict()
    ranked = members.sort_values("uplift", ascending=False, kind="stable")
    midpoint = len(members) // 2
    halves = {"upper": ranked[:midpoint], "lower": ranked[midpoint:]}
    lifts = {
        name: half.groupby("treated").spent.mean().diff()[1]
        for name, half in halves.items()
    }
    assert lifts["upper"] - lifts["lower"] >= 0.1
    metrics_df = output_table(spark, target, "offer_uplift_halves").read()
    assert collect_as_map(metrics_df, "half", "observed_lift") == pytest.approx(lifts)


def test_future_purchases_do_not_leak_into_propensity_scores(spark, messy, warehouse):
    tables = messy_tables()
    pre_cutoff_txns = [
        row
        for row in tables["card_txn"]
        if row["trandate"] and row["trandate"] < date(2023, 10, 1)
    ]
    assert_same_predictions(
        spark,
        spend_propensity_model,
        messy,
        warehouse.add(**{**tables, "card_txn": pre_cutoff_txns}),
    )


@pytest.mark.parametrize("job", [offer_activation_model, offer_uplift_model])
def test_campaign_outcomes_do_not_leak_into_predictions(spark, messy, warehouse, job):
    tables = messy_tables()
    campaign_start = datetime(2024, 2, 26)
    outcome_overrides = {
        "offer_activated_flag": "Y",
        "spend_or_not_flag": "N",
        "spend_up_to_date": 1,
    }
    members = [
        row | outcome_overrides if row["campaign_code"] == "rate" else row
        for row in tables["campaign_attribute"]
    ]
    modified_source = warehouse.add(
        account_card=tables["account_card"],
        campaign_attribute=members,
        card_txn=[
            row
            for row in tables["card_txn"]
            if row["trandate"] and row["trandate"] < campaign_start.date()
        ],
        email_event=[
            *tables["email_event"],
            *[
                row | {"event_captured_dt": campaign_start}
                for row in tables["email_event"]
            ],
        ],
    )
    assert_same_predictions(spark, job, messy, modified_source)


def assert_same_predictions(spark, job, source, modified_source):
    results = run_concurrently(
        spark, lambda: job(spark, source), lambda: job(spark, modified_source)
    )
    expected, actual = (
        collect_as_map(df, df.columns[0], df.columns[-1]) for df in results
    )
    assert len(set(expected.values())) > 20 and actual == pytest.approx(
        expected, abs=1e-9
    )


def test_spender_segments_are_compact_and_assign_accounts_to_nearest_centroid(
    spark, sample, target
):
    purchases = query_duckdb(
        sample, f"SELECT {ACCOUNT_ID}, mcc_group FROM {PURCHASES_SQL}"
    ).to_pandas()
    counts = pd.crosstab(purchases[ACCOUNT_ID], purchases.mcc_group)
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    accounts = index_by_first_column(spender_segments(spark, sample, target).toArrow())
    assert accounts.purchases.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(accounts.segment).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        accounts.distance, squared_distances[np.arange(len(accounts)), accounts.segment]
    )
    assert (squared_distances.argmin(axis=1) == accounts.segment).mean() >= 0.99
    assert (
        accounts.distance.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    for segment, mcc_group, size, share in sorted_tuples(
        output_table(spark, target, "spender_segment_profiles").read()
    ):
        assert (size, share) == (
            (accounts.segment == segment).sum(),
            pytest.approx(centroids.at[segment, mcc_group]),
        )


def test_seeded_segmentation_is_independent_of_row_order(spark, messy, reordered):
    results = run_concurrently(
        spark,
        lambda: spender_segments(spark, messy),
        lambda: spender_segments(spark, reordered),
    )
    assert collect_as_map(results[0], ACCOUNT_ID, "segment") == collect_as_map(
        results[1], ACCOUNT_ID, "segment"
    )


@pytest.mark.parametrize(
    "baskets", [["a"] * 200 + ["b", "c", "d"], ["ab", "ab", "aaab"], ["ab", "ab"]]
)
def test_up_to_four_distinct_profiles_get_separate_segments_regardless_of_frequency(
    spark, warehouse, baskets
):
    purchases = [
        (str(account), mcc_group)
        for account, basket in enumerate(baskets)
        for mcc_group in basket
    ]
    transactions = [(txn_id, *purchase) for txn_id, purchase in enumerate(purchases)]
    warehouse.add(
        card_txn=make_records(
            f"txn_id {ACCOUNT_ID} mcc_group",
            *transactions,
            crm_tran_type="SCH",
            crm_amt_net=1,
        )
    )
    actual = set(
        sorted_tuples(
            spender_segments(spark, warehouse.path, min_purchases=1),
            "segment",
            "distance",
        )
    )
    assert [distance for _, distance in actual] == [0] * len(set(baskets))


def test_segmentation_handles_high_cardinality_merchant_groups(spark, warehouse):
    transactions = [
        (txn_id, str(txn_id % 8), f"group {txn_id // 2}") for txn_id in range(24_000)
    ]
    warehouse.add(
        card_txn=make_records(
            f"txn_id {ACCOUNT_ID} mcc_group",
            *transactions,
            crm_tran_type="SCH",
            crm_amt_net=1,
        )
    )
    segments = [
        segment
        for _, segment in sorted_tuples(
            spender_segments(spark, warehouse.path), ACCOUNT_ID, "segment"
        )
    ]
    assert segments[::2] == segments[1::2] and sorted(segments[::2]) == [0, 1, 2, 3]


def test_activation_model_scores_members_without_training_data(spark, warehouse):
    source = warehouse.add(
        campaign_attribute=[
            {CUSTOMER_ID: "a", "campaign_code": "rate", "control_group": "N"}
        ]
    )
    assert sorted_tuples(offer_activation_model(spark, source)) == [("a", 0, 0.5)]


@pytest.mark.parametrize("job", JOB_GROUPS["Models"])
def test_empty_warehouse_returns_no_scores(spark, empty, job):
    assert job(spark, empty).collect() == []
