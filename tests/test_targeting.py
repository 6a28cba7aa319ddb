"""Boundary tests for eligibility rules (the wash), spend metrics and tiers, using hand-calculated expected values."""

from dataclasses import replace
from decimal import Decimal

import pytest

from offerloom.campaigns import (
    GOLDEN_AUDIENCE,
    HIGH,
    TIER_INACTIVE,
    LOW,
    TIER_MEDIUM,
    TRAVEL,
)
from offerloom.operators.offers import SCORE_COLUMNS, Tier, with_scores, with_tiers
from offerloom.plans.audiences.marketable import (
    golden_wash,
    rate_wash,
    waterfall_counts,
)
from offerloom.plans.audiences.publication import golden_audience
from offerloom.plans.spend.measures import quarterly_international_spend, trailing_spend
from offerloom.sources.schemas import ACCOUNT_ID
from tests.support import read_findings, collect_as_map, make_records, sorted_tuples

# A synthetic account that passes every eligibility rule.
DETAILS = {
    "crm_product": "SHOP",
    "crm_account_active_flag": 1,
    "first_name": "Sam",
    "emailaddress": "sam@example.invalid",
    "creditlimit_amt": 1000,
    "curr_bal_amt": 0,
}
CONSENT = {"marketable_cards_flag": "Y", "dns_digital_flag": "I", "email_optout": "I"}


def add_accounts(warehouse, overrides_by_account, **common_fields):
    """Add one account per ID, applying its overrides to the default eligible account."""
    details, consents = [], []
    for account_id, overrides in overrides_by_account.items():
        values = {**DETAILS, **CONSENT, **common_fields, **overrides}
        details.append(
            {
                ACCOUNT_ID: account_id,
                **{column: values.pop(column) for column in DETAILS},
            }
        )
        consents.append({ACCOUNT_ID: account_id, **values})
    return warehouse.add(account_details=details, account_eligibility=consents)


def test_account_is_excluded_by_first_rule_that_evaluates_to_true(spark, warehouse):
    cases = {
        "T clean": {},
        "1 closed": {"crm_account_active_flag": -1},
        "1 inactive without a name": {"crm_account_active_flag": 0, "first_name": None},
        "T activity unknown": {"crm_account_active_flag": None},
        "2 lower case": {"marketable_cards_flag": "y"},
        "2 one refusal": {"marketable_cards_flag": None, "dns_digital_flag": "O"},
        "T consent unknown": {"marketable_cards_flag": None},
        "3 no address": {"emailaddress": None},
        "T empty name": {"first_name": ""},
        "4 spam opt-in alone": {"spamhaus_optin": "I"},
        "T regulator opt-out": {"spamhaus_optin": "I", "acma_optin": "O"},
        "5 exactly 300 left": {"curr_bal_amt": 700},
        "T a cent more": {"curr_bal_amt": "699.99"},
        "T balance unknown": {"curr_bal_amt": None},
    }
    labels = collect_as_map(
        golden_wash(spark, add_accounts(warehouse, cases)), ACCOUNT_ID, "dropout_flag"
    )
    assert {name: label[0] for name, label in labels.items()} == {
        name: name[0] for name in cases
    }


def test_duplicate_eligible_account_is_retained_counted_and_reported(
    spark, warehouse, target
):
    add_accounts(
        warehouse, {"once": {}, "twice": {}, "inactive": {"crm_account_active_flag": 0}}
    )
    source = warehouse.add(
        account_eligibility=make_records(
            ACCOUNT_ID, ["twice"], ["inactive"], ["unknown"], **CONSENT
        ),
        account_details=[{ACCOUNT_ID: "never asked", **DETAILS}],
    )
    golden_wash(spark, source, target)
    assert read_findings(spark, target, "golden_wash", "repeated account") == {
        ("twice",): 2
    }
    assert collect_as_map(
        waterfall_counts(spark, source), "dropout_flag", "t_num", "running_total"
    ) == {
        "1.ACCT-NOT-ACTIVE-EXCL": (2, 2),
        "Total SHOP Passed Wash": (3, 5),
        "SHOP-Total": (5, 5),
    }


def test_any_purchase_in_year_marks_transactor_regardless_of_amount(spark, warehouse):
    transactions = make_records(
        f"{ACCOUNT_ID} crm_tran_type orgnbr trandate crm_amt_net",
        ("refund", "SCH", 330, "2023-12-31", -5),
        ("refund", "SCH", 330, "2023-01-01", None),
        ("interest", "INTEREST", 330, "2023-06-01", 5),
        ("too late", "SCH", 330, "2024-01-01", 5),
        ("other ledger", "SCH", 160, "2023-06-01", 5),
    )
    warehouse.add(card_txn=transactions)
    source = add_accounts(
        warehouse, {row[ACCOUNT_ID]: {} for row in transactions}, crm_product="ROAM"
    )
    flags = collect_as_map(rate_wash(spark, source), ACCOUNT_ID, "non_transactor")
    assert flags == {"refund": 0, "interest": 1, "too late": 1, "other ledger": 1}


def purchases(warehouse, columns, *rows, **common_fields):
    return warehouse.add(
        card_txn=make_records(
            columns, *rows, cust_acct_appl_id="a", crm_tran_type="SCH", **common_fields
        )
    )


def test_trailing_spend_averages_over_active_months(spark, warehouse):
    txns = [
        ("2023-03-31", 99),
        ("2023-04-01", 10),
        ("2023-04-01", 10),
        ("2023-06-01", -5),
        ("2023-09-30", "0.01"),
    ]
    source = purchases(warehouse, "trandate crm_amt_net", *txns, orgnbr=160)
    assert sorted_tuples(trailing_spend(spark, source)) == [
        ("a", 160, Decimal("20.01"), 3, 2, Decimal("10.01"))
    ]


def test_active_months_64_apart_are_counted_separately(spark, warehouse):
    source = purchases(
        warehouse,
        "trandate",
        ["2010-01-05"],
        ["2015-04-05"],
        ["2015-05-05"],
        crm_amt_net=1,
        orgnbr=160,
    )
    assert sorted_tuples(
        trailing_spend(spark, source, start="2010-01-01", end="2023-12-31"),
        "active_months",
    ) == [(3,)]


def test_quarter_without_international_spend_counts_as_zero(spark, warehouse):
    txns = [
        ("2022-04-01", 100, 1),
        ("2022-06-30", 301, 1),
        ("2022-08-01", 900, None),
        ("2023-03-30", 50, 1),
    ]
    source = purchases(
        warehouse,
        "trandate crm_amt_net crm_intl_flag",
        *txns,
        ("2023-03-31", 999, 1),
        orgnbr=330,
    )
    averages = map(Decimal, ["337.75", "150.33", "200.50", "0", "0", "50", "62.63"])
    assert sorted_tuples(quarterly_international_spend(spark, source)) == [
        ("a", *averages)
    ]


def tiers(spark, segments, spends, limit=None, **scores):
    """Map each spend amount to its tier, threshold and offer for the given propensity scores."""
    df = spark.createDataFrame(
        [(spend, Decimal(spend), limit) for spend in spends],
        f"{ACCOUNT_ID} string, spend decimal(28,2), creditlimit int",
    )
    scores_df = df.selectExpr(
        ACCOUNT_ID,
        *[f"double({scores.get(name, 'NULL')}) AS {name}" for name in SCORE_COLUMNS],
    )
    return collect_as_map(
        with_tiers(with_scores(df, scores_df), segments),
        ACCOUNT_ID,
        "subseg",
        "threshold",
        "offer",
    )


def test_shopping_card_tier_boundaries(spark):
    expected = {
        "4000.01": (HIGH, 6000, "100"),
        "2000": (HIGH, 4000, "100"),
        "1999.99": (TIER_MEDIUM, 3000, "100"),
        "1000.01": (TIER_MEDIUM, 2100, "100"),
        "1000": (LOW, 1500, "50"),
        "0.01": (LOW, 600, "50"),
        "0": (TIER_INACTIVE, None, None),
    }
    assert tiers(spark, GOLDEN_AUDIENCE.segments, expected) == expected


def test_travel_tiers_leave_a_gap_from_1000_to_1001(spark):
    expected = {
        "2000": (HIGH, 4000, "150"),
        "1001.01": (TIER_MEDIUM, 2600, "100"),
        "999.99": (LOW, 2200, "50"),
        "0": (TIER_INACTIVE, 1000, "50"),
    }
    assert tiers(spark, TRAVEL.segments, [*expected, "1000", "1001"]) == expected
    assert tiers(spark, TRAVEL.segments, ["1000"], y_sch_no=0.7) == {
        "1000": (TIER_INACTIVE, 1000, "50")
    }


@pytest.mark.parametrize(
    "score, tier", [(0.85, HIGH), (0.849, TIER_INACTIVE), ("'NaN'", TIER_INACTIVE)]
)
def test_score_at_cutoff_overrides_zero_spend(spark, score, tier):
    assert (
        tiers(spark, GOLDEN_AUDIENCE.segments, ["0"], y_sch_more_over_500=score)["0"][0]
        == tier
    )


def test_threshold_is_capped_at_credit_limit_only_when_enabled(spark):
    capped_segments = replace(GOLDEN_AUDIENCE.segments, cap_at_limit=True)
    assert tiers(spark, GOLDEN_AUDIENCE.segments, ["300"], limit=500)["300"][1] == 800
    assert tiers(spark, capped_segments, ["300"], limit=500)["300"][1] == 500
    assert tiers(spark, capped_segments, ["300"], limit=None)["300"][1] == 800


def test_campaign_can_be_rerun_with_later_spend_and_scores(spark, warehouse):
    purchases(
        warehouse,
        "trandate crm_amt_net",
        ("2023-05-01", 5000),
        ("2024-05-01", 250),
        orgnbr=160,
    )
    score = {
        ACCOUNT_ID: "b",
        "score_model": "shop",
        "crm_product": "SHOP",
        "y_sch_more_over_500": 0.9,
    }
    warehouse.add(propensity_score=[{**score, "year_month": "2024Jun"}])
    overrides = {
        "spend_start": "2024-01-01",
        "spend_end": "2024-06-30",
        "score_month": "2024Jun",
    }
    members_df = golden_audience(
        spark,
        add_accounts(warehouse, {"a": {}, "b": {}}),
        cap_at_limit=True,
        **overrides,
    )
    assert collect_as_map(members_df, "customer_id", "subseg", "threshold") == {
        "a": (LOW, 800),
        "b": (HIGH, 1000),
    }


def test_tier_with_offer_requires_threshold():
    with pytest.raises(ValueError, match="uplift or a flat"):
        Tier("top", "true", offer="100")
