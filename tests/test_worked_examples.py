"""Test measurement and analysis jobs on small datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from offerloom.campaigns import CAMPAIGN_PERIODS, HIGH, TIER_INACTIVE
from offerloom.jobs import JOBS
from offerloom.operators.spend import aggregate_campaign_spend
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.warehouse import read_table
from tests.support import Warehouse, make_records, sorted_tuples

ONBOARDING_LAUNCH = {
    "marketing_strategy": "Onboarding",
    "marketing_program": "Lifecycle",
    "launch_status": "C",
}


def assert_result(df, schema, *expected):
    """Assert types and values for the name:type pairs in `schema`. Floats are compared approximately."""
    dtypes = [tuple(field.split(":")) for field in schema.split()]
    actual_df = df.select(*dict(dtypes))
    assert actual_df.dtypes == dtypes
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert sorted_tuples(actual_df) == approx_rows


@pytest.fixture(scope="module")
def campaign(spark, tmp_path_factory):
    """Return a job runner over two treated members (spend 300 and 100) and two controls (spend 150 and 50)."""
    members = [
        ("a", "N", 300, "Y"),
        ("b", "N", 100, "N"),
        ("c", "Y", 150, "N"),
        ("d", "Y", 50, "N"),
    ]
    offer = {
        "campaign_code": "golden",
        "seg": "SCH",
        "subseg": "top",
        "threshold": 200,
        "offer": "50",
    }
    baseline_spend = [
        (customer_id, "2023-10-15", amount)
        for customer_id, amount in zip("abcd", (150, 50, 75, 25))
    ]
    campaign_spend = [
        (customer_id, "2023-11-10", amount) for customer_id, _, amount, _ in members
    ]
    txns = [
        (txn_id, *txn) for txn_id, txn in enumerate(baseline_spend + campaign_spend)
    ]
    contacts = [
        ("a", "2023-11-02", "2023-11-03"),
        ("b", "2023-12-05", None),
        ("c", None, None),
        ("c", None, None),
    ]
    contact_fields = {
        "channel": "email",
        "marketing_strategy": "SpendGet",
        "marketing_program": "Golden23",
    }
    events = [
        ("a", 1, "sent", "2023-11-06"),
        ("a", 2, "sent", "2023-11-12"),
        ("a", 1, "opt_out", "2023-11-09"),
    ]
    events += [
        ("b", 1, "sent", "2023-11-01"),
        ("a", 1, "click", "2023-11-07"),
        ("b", 1, "click", "2023-11-02"),
    ]
    attributes = make_records(
        f"{CUSTOMER_ID} control_group spend_up_to_date offer_qualified_flag",
        *members,
        **offer,
    )
    source = Warehouse(tmp_path_factory.mktemp("campaign")).add(
        campaign_attribute=attributes,
        card_txn=make_records(
            f"txn_id {ACCOUNT_ID} trandate crm_amt_net", *txns, crm_tran_type="SCH"
        ),
        contact_history=make_records(
            f"{CUSTOMER_ID} first_opened_dt first_activated_dt",
            *contacts,
            sent_dt="2023-11-01",
            **contact_fields,
        ),
        email_event=make_records(
            f"{CUSTOMER_ID} campaign_id event_type event_captured_dt", *events
        ),
    )
    return lambda job, **job_kwargs: JOBS[job](spark, source, **job_kwargs)


@pytest.mark.parametrize("job", ["campaign_lift", "arm_lift"])
def test_lift(campaign, job):
    schema = "n_treated:bigint lift:double incremental_spend:double std_error:double"
    expected = (2, 100.0, 200.0, math.sqrt(20_000 / 2 + 5_000 / 2))
    assert_result(campaign(job).filter("metric = 'spend_up_to_date'"), schema, expected)


def test_baseline_spend_fully_explains_raw_lift(campaign):
    assert_result(
        campaign("control_balance"),
        "mean_treated:double std_diff:double",
        (100.0, 50 / math.sqrt(3125)),
    )
    assert_result(
        campaign("baseline_adjusted_lift"),
        "raw_lift:double adjusted_lift:double",
        (100.0, 0.0),
    )


def test_reward_cost_return_and_threshold_attainment(campaign):
    cost_schema = "members:bigint max_cost:bigint rewarded:bigint cost:bigint"
    assert_result(campaign("reward_cost"), cost_schema, (2, 100, 1, 50))
    assert_result(
        campaign("reward_return"),
        "incremental_spend:double spend_per_cost:double",
        (200.0, 4.0),
    )
    attainment_schema = "threshold_range:string treated_rate:double control_rate:double"
    assert_result(
        campaign("threshold_attainment"), attainment_schema, ("$1000", 0.5, 0.0)
    )


def test_minimum_detectable_lift(campaign):
    # The variance is 35,000 / 3, and the minimum detectable lift is 1.959964 + 0.841621 standard errors.
    expected = [
        (25, 1, 2.801585 * math.sqrt(35_000 / 3 * (1 + 1 / 3))),
        (50, 2, 2.801585 * math.sqrt(35_000 / 3)),
    ]
    plan_df = campaign("control_size_plan", percents=[25, 50])
    assert_result(
        plan_df, "control_percent:int controls:bigint detectable_lift:double", *expected
    )


def test_member_outcomes_from_transactions_and_contact_history(campaign):
    flag_schema = "spend_qualified_flag:string email_opened_flag:string offer_qualified_flag:string"
    expected = [
        ("a", 300, *"YYY"),
        ("b", 100, *"NNN"),
        ("c", 150, *"NNN"),
        ("d", 50, *"NNN"),
    ]
    assert_result(
        campaign("member_outcomes"),
        f"{CUSTOMER_ID}:string spend_up_to_date:decimal(28,2) {flag_schema}",
        *expected,
    )
    control_spend_df = campaign("member_spend_windows").filter("arm = 'control'")
    assert_result(
        control_spend_df,
        "before_amt:decimal(28,2) during_amt:decimal(28,2)",
        (25, 50),
        (75, 150),
    )


def test_spend_windows_count_purchase_once_per_campaign_with_duplicates_and_nulls(
    spark, warehouse
):
    members = [("a", "golden", "N"), ("a", "travel", "Y"), ("b", "golden", "N")] * 2
    members += [
        ("b", "golden", None),
        (None, "golden", "N"),
        ("c", None, "N"),
        ("TEST1", "golden", "N"),
    ]
    txns = [
        (1, "a", "2023-11-10", 1),
        (2, "b", "2023-07-10", 2),
        (3, "c", "2023-11-10", 4),
    ] * 2
    txns += [(1, "a", "2023-09-30", 8), (4, None, "2023-11-10", 16), (5, "a", None, 32)]
    source = warehouse.add(
        campaign_attribute=make_records(
            f"{CUSTOMER_ID} campaign_code control_group", *members
        ),
        card_txn=make_records(
            f"txn_id {ACCOUNT_ID} trandate crm_amt_net", *txns, crm_tran_type="SCH"
        ),
    )
    assert sorted_tuples(JOBS["member_spend_windows"](spark, source)) == [
        ("golden", "a", "treated", 8, 1, 0, 0, 0),
        ("golden", "b", "unclear", 0, 0, 0, 0, 0),
        ("travel", "a", "control", 0, 8, 0, 1, 1),
    ]


def test_campaign_spend_covers_every_account_unless_members_are_given(spark, warehouse):
    purchase = {"crm_tran_type": "SCH", "trandate": "2023-11-10", "crm_amt_net": 5}
    source = warehouse.add(
        card_txn=make_records(f"txn_id {ACCOUNT_ID}", (1, "a"), (2, "b"), **purchase)
    )
    args = (
        read_table(spark, source, "card_txn"),
        {"golden": CAMPAIGN_PERIODS["golden"]},
        90,
        [30],
    )
    duplicate_members_df = spark.createDataFrame(
        [("golden", "a")] * 2, ["campaign_code", ACCOUNT_ID]
    )
    assert sorted_tuples(aggregate_campaign_spend(*args), ACCOUNT_ID, "during_amt") == [
        ("a", 5),
        ("b", 5),
    ]
    assert sorted_tuples(
        aggregate_campaign_spend(*args, members=duplicate_members_df),
        ACCOUNT_ID,
        "during_amt",
    ) == [("a", 5)]


def test_control_contamination_sends_after_optout_and_contact_pressure(campaign):
    contamination_schema = f"{CUSTOMER_ID}:string sends:bigint first_sent_dt:timestamp_ntz activated:boolean"
    assert_result(
        campaign("control_contamination"),
        contamination_schema,
        ("c", 1, datetime(2023, 11, 1), False),
    )
    assert_result(
        campaign("sends_after_optout"),
        f"{CUSTOMER_ID}:string campaign_id:bigint days_after:int",
        ("a", 2, 3),
    )
    pressure_schema = "campaigns:bigint customer_weeks:bigint opt_out_rate:double"
    assert_result(
        campaign("contact_pressure"), pressure_schema, (1, 1, 0.0), (2, 1, 1.0)
    )


def test_attributes_purchases_within_seven_days_of_click(campaign):
    schema = "campaign_id:bigint purchases:bigint amount:decimal(28,2) customers:bigint"
    assert_result(
        campaign("click_purchase_attribution"),
        schema,
        (1, 1, 300, 1),
        (None, 7, 600, 4),
    )


def test_last_click_attribution_with_duplicates_and_nulls(spark, warehouse):
    clicks = [
        ("a", 1, "2024-01-01 09:00"),
        ("a", 5, "2024-01-01 10:00"),
        ("a", 4, "2024-01-01 10:00"),
    ] * 2
    clicks += [
        ("a", 6, "2024-01-04 23:59"),
        ("a", None, "2024-01-05"),
        ("a", 7, None),
        (None, 8, "2024-01-01"),
    ]
    clicks += [("b", 9, "0001-01-01"), ("b", 9, "9999-12-31"), ("c", 10, "2024-01-01")]
    txns = [
        (1, "a", "2023-12-31", 1),
        (2, "a", "2024-01-03", 2),
        (3, "a", "2024-01-04", 4),
    ] * 2
    txns += [
        (3, "a", "2024-01-11", 8),
        (4, "a", "2024-01-12", 16),
        (5, None, "2024-01-02", 32),
        (6, "a", None, 64),
    ]
    txns += [
        (7, "a", "2024-01-02", None),
        (8, "b", "0001-01-02", 128),
        (9, "b", "9999-12-31", 256),
    ]
    source = warehouse.add(
        card_txn=make_records(
            f"txn_id {ACCOUNT_ID} trandate crm_amt_net", *txns, crm_tran_type="SCH"
        ),
        email_event=make_records(
            f"{CUSTOMER_ID} campaign_id event_captured_dt", *clicks, event_type="click"
        ),
    )
    expected = [(4, 1, 2, 1), (6, 2, 12, 1), (9, 2, 384, 1), (None, 2, 17, 1)]
    assert sorted_tuples(JOBS["click_purchase_attribution"](spark, source)) == expected


@pytest.mark.parametrize("days", [-1, 0, 7, 365, 800, 2**31 - 1])
def test_attribution_window_length_is_independent_of_click_date(spark, warehouse, days):
    clicks = [(str(i), date(2021, 1, 1) + timedelta(days=i)) for i in range(800)]
    day_offsets = (-1, 0, 1, 7, 8, 365, 366, 800, 801)
    purchases = [
        (account_id, day + timedelta(days=offset))
        for account_id, day in clicks
        for offset in day_offsets
    ]
    txns = [(txn_id, *purchase) for txn_id, purchase in enumerate(purchases)]
    source = warehouse.add(
        card_txn=make_records(
            f"txn_id {ACCOUNT_ID} trandate", *txns, crm_tran_type="SCH", crm_amt_net=1
        ),
        email_event=make_records(
            f"{CUSTOMER_ID} event_captured_dt",
            *clicks,
            campaign_id=1,
            event_type="click",
        ),
    )
    counts = dict(
        sorted_tuples(
            JOBS["click_purchase_attribution"](spark, source, days=days),
            "campaign_id",
            "purchases",
        )
    )
    expected_attributed = len(clicks) * sum(
        0 <= offset <= days for offset in day_offsets
    )
    assert (counts.get(1, 0), counts[None]) == (
        expected_attributed,
        len(txns) - expected_attributed,
    )


def test_seed_records_cover_every_content_variant(campaign):
    count_schema = "spend_qualified_flag_n:bigint spend_qualified_flag_y:bigint"
    expected = [("N", "N", 1, 1), ("N", "Y", 1, 1), ("Y", "N", 1, 0), ("Y", "Y", 0, 0)]
    assert_result(
        campaign("seed_coverage"),
        f"control_group:string offer_activated_flag:string {count_schema}",
        *expected,
    )


@pytest.fixture(scope="module")
def accounts(spark, tmp_path_factory):
    """Return a job runner over two shopping and three travel cards: one of each inactive, one with high overseas spend."""
    details = [
        ("s1", "SHOP", 1),
        ("s2", "SHOP", 0),
        ("r1", "ROAM", 1),
        ("r2", "ROAM", 1),
        ("r3", "ROAM", 0),
    ]
    # The name and email address are synthetic test data.
    cardholder = {
        "first_name": "A",
        "emailaddress": "a@example.com",
        "creditlimit_amt": 3000,
        "curr_bal_amt": 0,
    }
    consent = dict.fromkeys(
        ["dns_digital_flag", "email_optout", "acma_optin", "spamhaus_optin"], "I"
    )
    purchase = {
        ACCOUNT_ID: "r1",
        "orgnbr": 330,
        "crm_tran_type": "SCH",
        "crm_amt_net": 8000,
        "crm_intl_flag": 1,
    }
    source = Warehouse(tmp_path_factory.mktemp("accounts")).add(
        account_details=make_records(
            f"{ACCOUNT_ID} crm_product crm_account_active_flag", *details, **cardholder
        ),
        account_eligibility=[
            {ACCOUNT_ID: row[0], "marketable_cards_flag": "Y", **consent}
            for row in details
        ],
        account_card=[{ACCOUNT_ID: "r1", "crm_otb_amt": 1000}],
        card_txn=[{**purchase, "trandate": "2023-02-01"}],
    )
    return lambda job: JOBS[job](spark, source)


def test_wash_flags_marketable_base_and_consent_check(accounts):
    assert_result(
        accounts("wash_flags"),
        f"{ACCOUNT_ID}:string inactive:int low_otb:int",
        ("s1", 0, 0),
        ("s2", 1, 0),
    )
    assert_result(
        accounts("marketable_base"),
        f"{ACCOUNT_ID}:string acma_optin:string",
        ("s1", "I"),
    )
    assert_result(
        accounts("consent_flag_check"),
        "not_marketable:int optin_eligible:int n:bigint",
        (0, 1, 5),
    )


def test_waterfall_counts(accounts):
    schema = "dropout_flag:string t_num:bigint running_total:bigint"
    inactive_row = ("1.ACCT-NOT-ACTIVE-EXCL", 1, 1)
    total_row = ("ROAM-Total", 3, 3)
    no_txn_row = ("4.NON-TRANSACTORS", 1, 2)
    assert_result(
        accounts("travel_waterfall_counts"),
        schema,
        inactive_row,
        total_row,
        ("Total Passed Wash", 2, 3),
    )
    assert_result(
        accounts("rate_waterfall_counts"),
        schema,
        inactive_row,
        no_txn_row,
        total_row,
        ("Total Passed Wash", 1, 3),
    )


def test_threshold_exceeds_credit_limit_for_quarterly_average_of_2000(accounts):
    tier_schema = "subseg:string accounts:bigint with_headroom:bigint max_threshold:int"
    assert_result(
        accounts("travel_tier_profile"),
        tier_schema,
        (HIGH, 1, 1, 4000),
        (TIER_INACTIVE, 1, 0, 1000),
    )
    expected = [(HIGH, "threshold > Cl", 1), (TIER_INACTIVE, "threshold > Cl", 0)]
    assert_result(
        accounts("travel_limit_audit"),
        "subseg:string creditlimit_flag:string n:bigint",
        *expected,
    )


def test_funnel_counts_events_without_send_separately(spark, warehouse):
    events = [
        ("a", "sent"),
        ("b", "sent"),
        ("a", "open"),
        ("a", "open"),
        ("stranger", "open"),
        ("left out", "skipped"),
    ]
    source = warehouse.add(
        launch_state=[
            {
                "campaign_id": 1,
                "campaign_name": "a_b_01_Hello",
                "launch_type": "S",
                **ONBOARDING_LAUNCH,
            }
        ],
        email_event=make_records(
            f"{CUSTOMER_ID} event_type",
            *events,
            campaign_id=1,
            event_captured_dt="2024-01-01",
        ),
    )
    assert_result(
        JOBS["onboarding_campaigns"](spark, source),
        "campaign_group:string",
        ("01_Hello",),
    )
    assert_result(
        JOBS["onboarding_email_funnel"](spark, source),
        "table_from:string customers:bigint without_send:bigint sent:bigint rate:double",
        ("1. Email Sent", 2, 0, 2, 1.0),
        ("2. Email Unique Open", 1, 1, 2, 0.5),
        ("7. Email Skipped", 0, 1, 2, 0.0),
    )


def test_holdout_lift_is_null_when_all_controls_were_mailed(spark, warehouse):
    def add_contacts_and_get_link_lift(*contacts):
        source = warehouse.add(
            onboarding_contact=make_records(
                f"{CUSTOMER_ID} control_group sent_dt", *contacts
            )
        )
        return JOBS["onboarding_holdout_lift"](spark, source).filter(
            "milestone = 'link'"
        )

    warehouse.add(
        account_card=make_records(
            ACCOUNT_ID, *"abcde", open_dt="2024-01-01", crm_product="SHOP"
        ),
        account_link=make_records(
            "account_number", *"ae", event_date="2024-01-20", linking_type="LINKED"
        ),
    )
    schema = (
        "n_treated:bigint n_control:bigint mailed_treated:bigint mailed_control:bigint"
    )
    day = "2024-01-04"
    contaminated_df = add_contacts_and_get_link_lift(
        ("a", "N", day),
        ("b", "N", None),
        ("c", "Y", day),
        ("e", "N", day),
        ("e", "Y", None),
    )
    assert_result(contaminated_df, f"{schema} lift:double", (2, 1, 1, 1, None))
    assert_result(
        add_contacts_and_get_link_lift(("d", "Y", None)),
        f"{schema} lift:double",
        (2, 2, 1, 1, 0.5),
    )


def test_email_rates_count_only_recipients_and_use_latest_campaign_name(
    spark, warehouse
):
    events = [
        ("a", "sent"),
        ("b", "sent"),
        ("a", "open"),
        ("a", "open"),
        ("stranger", "click"),
        ("TEST1", "sent"),
    ]
    launches = [("old", "2024-01-01"), ("new", "2024-02-01"), ("undated", None)]
    source = warehouse.add(
        launch_state=make_records(
            "campaign_name launch_completed_dt", *launches, campaign_id=1
        ),
        email_event=make_records(f"{CUSTOMER_ID} event_type", *events, campaign_id=1),
    )
    schema = (
        "campaign_name:string sent:bigint opened:bigint clicked:bigint open_rate:double"
    )
    assert_result(
        JOBS["email_campaign_rates"](spark, source), schema, ("new", 2, 1, 0, 0.5)
    )


def test_overlap_and_control_share_when_control_is_treated_in_another_campaign(
    spark, warehouse
):
    members = [
        ("golden", "a", "Y"),
        ("golden", "b", "N"),
        ("golden", "TEST1", "N"),
        ("travel", "d", None),
    ]
    members += [
        ("travel", "a", "N"),
        ("travel", "a", "N"),
        ("travel", "c", "N"),
        ("travel", "TEST1", "N"),
    ]
    source = warehouse.add(
        campaign_attribute=make_records(
            f"campaign_code {CUSTOMER_ID} control_group", *members
        )
    )
    overlap_schema = "control_a:string control_b:string size_a:bigint size_b:bigint shared:bigint jaccard:double"
    assert_result(
        JOBS["audience_overlap"](spark, source),
        overlap_schema,
        ("N", "N", 1, 2, 0, 0.0),
        ("Y", "N", 1, 2, 1, 0.5),
    )
    share_schema = (
        "campaign_code:string n:bigint controls:bigint invalid:bigint gap:bigint"
    )
    assert_result(
        JOBS["control_share_check"](spark, source),
        share_schema,
        ("golden", 2, 1, 0, 1),
        ("travel", 4, 0, 1, -1),
    )


def test_excludes_campaigns_with_non_test_relaunch_after_quarter_end(spark, warehouse):
    launches = [
        (1, "S", "2023-07-04"),
        (1, "T", "2023-10-01"),
        (2, "S", "2023-07-04"),
        (2, "S", "2023-10-01"),
    ]
    program = {
        "marketing_strategy": "SpendGet",
        "marketing_program": "Travel23",
        "launch_status": "C",
    }
    records = make_records(
        "campaign_id launch_type launch_completed_dt",
        *launches,
        campaign_name="SG_ROAM23_Offer",
        **program,
    )
    launches_df = JOBS["travel_launches"](spark, warehouse.add(launch_state=records))
    assert_result(
        launches_df,
        "campaign_id:bigint campaign_type:string campaign_group:string",
        (1, "offer", "SG-ROAM23"),
    )
