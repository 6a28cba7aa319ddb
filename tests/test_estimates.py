"""Test sketches, bootstrap intervals and raking weights against exact or brute-force results."""

import bisect
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from offerloom.operators.raking import rake
from offerloom.plans.engagement.dashboards import approx_campaign_reach
from offerloom.plans.measurement.lift import (
    control_reweighting,
    lift_bootstrap_interval,
)
from offerloom.plans.spend.distributions import (
    approx_frequent_merchants,
    approx_spend_quantiles,
)
from offerloom.sources.schemas import CUSTOMER_ID
from tests.messy import messy_tables
from tests.support import (
    assert_same_rows,
    collect_as_map,
    make_records,
    query_duckdb,
    run_reference_sql,
    count_values,
    sorted_tuples,
)

# Capacity of the frequent-merchants sketch at the default min_share.
TRACKED_MERCHANTS = 10_000
FACTORS = ("crm_product", "crm_product_variant", "subseg")

EXACT_REACH_SQL = """
    SELECT event_type, campaign_id, strftime(event_captured_dt, '%Y%m') AS month, count(*), count(DISTINCT customer_id)
    FROM email_event
    WHERE campaign_id IS NOT NULL AND event_captured_dt IS NOT NULL AND NOT contains(customer_id, 'TEST')
    GROUP BY event_type, CUBE (campaign_id, month)
"""
ACCOUNT_TOTALS_SQL = """
    SELECT orgnbr, sum(crm_amt_net), count(DISTINCT month(trandate))
    FROM card_txn
    WHERE crm_tran_type = 'SCH' AND crm_amt_net > 0 AND trandate BETWEEN '2023-04-01' AND '2023-09-30'
        AND cust_acct_appl_id IS NOT NULL AND orgnbr IS NOT NULL
    GROUP BY orgnbr, cust_acct_appl_id
"""


@pytest.fixture(params=["large_sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_within_five_percent_for_all_grouping_sets(spark, source):
    exact = {
        row[:3]: row[3:] for row in sorted_tuples(query_duckdb(source, EXACT_REACH_SQL))
    }
    estimates = {
        row[:3]: row[3:] for row in sorted_tuples(approx_campaign_reach(spark, source))
    }
    assert estimates.keys() == exact.keys()
    for group_key, (event_count, customer_count) in exact.items():
        assert estimates[group_key] == (
            event_count,
            pytest.approx(customer_count, abs=0.05 * customer_count + 2),
        )


def test_approx_reach_ignores_duplicate_events(spark, warehouse):
    event = {"campaign_id": 1, "event_type": "sent", "event_captured_dt": "2024-01-01"}
    sends = [{CUSTOMER_ID: str(i), **event} for i in range(20_000)]
    expected = sorted_tuples(
        approx_campaign_reach(spark, warehouse.add(email_event=sends)).drop("events")
    )
    assert (
        sorted_tuples(
            approx_campaign_reach(spark, warehouse.add(email_event=sends[::-2])).drop(
                "events"
            )
        )
        == expected
    )


def test_approx_quantiles_are_observed_averages_within_rank_tolerance(spark, source):
    averages = defaultdict(list)
    for ledger, total, month_count in sorted_tuples(
        query_duckdb(source, ACCOUNT_TOTALS_SQL)
    ):
        bisect.insort(
            averages[ledger],
            (total / month_count).quantize(Decimal("0.01"), "ROUND_HALF_UP"),
        )
    quantiles = sorted_tuples(approx_spend_quantiles(spark, source))
    assert len(quantiles) == 6 * len(averages)
    for ledger, percentile, account_count, amount in quantiles:
        values = averages[ledger]
        tolerance = 1 + 0.005 * account_count
        min_rank = values.index(amount) + 1
        max_rank = bisect.bisect_right(values, amount)
        assert (
            account_count == len(values)
            and min_rank - tolerance
            <= account_count * percentile / 100
            <= max_rank + tolerance
        )


def test_finds_frequent_merchants_when_cardinality_exceeds_sketch_capacity(
    spark, warehouse
):
    total = 8 * TRACKED_MERCHANTS
    heavy_hitters = {
        "giant": total // 3,
        "Giant ": total // 50,
        "": total // 100,
        "just enough": total // 200,
    }
    names = [*Counter({**heavy_hitters, "too small": total // 251}).elements()]
    names += [f"stall {i}" for i in range(total - len(names))]
    random.Random(1).shuffle(names)
    for batch in (names[::2], [*names[1::2], None]):
        warehouse.add(
            card_txn=make_records(
                "crm_merchant", *zip(batch), crm_tran_type="SCH", crm_amt_net=1
            )
        )
    actual = collect_as_map(
        approx_frequent_merchants(spark, warehouse.path),
        "crm_merchant",
        "purchases",
        "total_purchases",
    )
    assert actual == {
        name: (pytest.approx(count, abs=total / 1000), total)
        for name, count in heavy_hitters.items()
    }


def test_bootstrap_interval_matches_numpy_resampling(spark, large_sample):
    rng = np.random.default_rng(1)
    amounts = defaultdict(list)
    for row in run_reference_sql(large_sample, "distinct_results"):
        if row["spending_post30days"] is not None:
            amounts[row["campaign_code"], row["control_group"]].append(
                float(row["spending_post30days"])
            )
    intervals = sorted_tuples(lift_bootstrap_interval(spark, large_sample))
    assert len(intervals) == 3
    for campaign, n_treated, n_control, lift, *bounds in intervals:
        treated, control = np.array(amounts[campaign, "N"]), np.array(
            amounts[campaign, "Y"]
        )
        lifts = [
            rng.choice(treated, n_treated).mean()
            - rng.choice(control, n_control).mean()
            for _ in range(5000)
        ]
        assert (n_treated, n_control) == (len(treated), len(control))
        assert lift == pytest.approx(treated.mean() - control.mean())
        assert bounds == pytest.approx(
            np.percentile(lifts, [2.5, 97.5]), abs=0.3 * np.std(lifts)
        )


def test_seeded_bootstrap_is_independent_of_row_order(spark, messy, reordered):
    assert_same_rows(
        lift_bootstrap_interval(spark, messy), lift_bootstrap_interval(spark, reordered)
    )


def reference_rake(sizes, targets, iterations):
    """Compute cell weights by iterative proportional fitting in plain Python."""
    weights = dict.fromkeys(sizes, 1.0)
    for factor in list(range(len(next(iter(sizes))))) * iterations:
        for level in {cell[factor] for cell in sizes}:
            cells = [cell for cell in sizes if cell[factor] == level]
            current_margin = sum(weights[cell] * sizes[cell] for cell in cells)
            target_margin = sum(
                target for cell, target in targets.items() if cell[factor] == level
            )
            weights.update(
                (
                    cell,
                    (
                        weights[cell] * target_margin / current_margin
                        if current_margin
                        else 0.0
                    ),
                )
                for cell in cells
            )
    return weights


def test_control_weights_match_reference_raking(spark, messy):
    contacts = messy_tables()["contact_history"]
    contacted_ids = {
        row[CUSTOMER_ID]
        for row in contacts
        if row["marketing_program"] == "Golden23" and row["sent_dt"]
    }
    members = [
        row
        for row in run_reference_sql(messy, "distinct_results")
        if row["campaign_code"] == "golden"
    ]
    control_counts = count_values(
        [row for row in members if row["control_group"] == "Y"], *FACTORS
    )
    contacted_counts = count_values(
        [
            row
            for row in members
            if row["control_group"] == "N" and row[CUSTOMER_ID] in contacted_ids
        ],
        *FACTORS,
    )
    weights = reference_rake(control_counts, contacted_counts, 50)
    expected = {
        cell: (size, contacted_counts[cell], pytest.approx(weights[cell]))
        for cell, size in control_counts.items()
    }
    assert {
        row[:3]: row[3:] for row in sorted_tuples(control_reweighting(spark, messy))
    } == expected


def test_raking_runs_all_iterations_when_margins_do_not_converge(spark):
    rows = [
        ("a", "x", 3, 0),
        ("a", None, 1, 7),
        (None, "x", 2, 1),
        ("b", "x", 4, 0),
        ("c", "y", 0, 5),
    ]
    cells_df = spark.createDataFrame(
        rows, "f string, g string, size bigint, goal bigint"
    )
    fitted_df = rake(cells_df, ["f", "g"], size="size", goal="goal", passes=50)
    sizes, targets = ({row[:2]: row[column] for row in rows} for column in (2, 3))
    weights = {
        (f, g): weight for f, g, weight in sorted_tuples(fitted_df, "f", "g", "weight")
    }
    assert (
        pytest.approx(reference_rake(sizes, targets, 49))
        != weights
        == pytest.approx(reference_rake(sizes, targets, 50))
    )


@pytest.mark.parametrize("min_share", [5e-5, 1e-6])
def test_low_min_share_returns_all_qualifying_merchants(spark, warehouse, min_share):
    purchases = [
        {"crm_merchant": str(i), "crm_tran_type": "SCH", "crm_amt_net": 1}
        for i in range(11_000)
    ]
    merchants_df = approx_frequent_merchants(
        spark, warehouse.add(card_txn=purchases), min_share=min_share
    )
    assert count_values(merchants_df, "purchases", "total_purchases") == {
        (1, 11_000): 11_000
    }


@pytest.mark.parametrize(
    "job",
    [
        approx_campaign_reach,
        approx_spend_quantiles,
        approx_frequent_merchants,
        lift_bootstrap_interval,
        control_reweighting,
    ],
)
def test_empty_warehouse_returns_no_estimates(spark, empty, job):
    assert job(spark, empty).collect() == []
