"""Tests for the daily tables: business rules on handwritten records, and the daily rebuild."""

from datetime import date

import pytest

from offerloom.campaigns import HIGH, LOW
from offerloom.plans.engagement.reports import (
    campaign_report,
    golden_campaign_report,
    travel_campaign_report,
)
from offerloom.plans.onboarding.daily import (
    onboarding_audience,
    onboarding_email_log,
    onboarding_flag_changes,
    onboarding_milestones,
)
from offerloom.plans.operations.daily_run import (
    DAILY_MODELS,
    Model,
    daily_model_run,
    run_models,
)
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.tables import PartitionedTable, output_table
from tests.support import (
    read_findings,
    collect_as_map,
    make_records,
    stopping_at,
    count_values,
    sorted_tuples,
)

NEW_CARD = {ACCOUNT_ID: "a", "open_dt": "2024-05-01", "crm_product": "SHOP"}
REAL_LAUNCH = {"launch_status": "C", "launch_type": "S"}


def test_application_channel_is_preserved_only_for_approved_merchants(spark, warehouse):
    dealers = [("a", "NZ Corner Shop"), ("b", "Brindlewick"), ("c", None)]
    cards = make_records(
        f"{ACCOUNT_ID} top_dealer_name",
        *dealers,
        **NEW_CARD,
        application_channel="Phone",
    )
    audience_df = onboarding_audience(
        spark,
        warehouse.add(account_card=cards),
        run_date="2024-04-30",
        approved_merchants=["Corner Shop"],
    )
    assert collect_as_map(
        audience_df,
        ACCOUNT_ID,
        "application_channel",
        "days_on_book",
        "task_done",
        "serviceable_flag",
    ) == {
        "a": ("Phone", -1, 0, "N"),
        "b": ("Internet", -1, 0, "N"),
        "c": ("Internet", -1, 0, "N"),
    }


def test_keeps_one_row_per_card_system_and_counts_refunds_unless_overridden(
    spark, warehouse, target
):
    wallet = {ACCOUNT_ID: "a", "active_status": "Y", "wallet_type": "WalletA"}
    source = warehouse.add(
        account_card=[NEW_CARD],
        mobile_wallet=make_records(
            "source_system provision_date",
            ("A", "2024-05-09"),
            ("A", "2024-05-03"),
            ("B", "2024-04-30"),
            **wallet,
        ),
        card_txn=make_records(
            "crm_amt_net", [10], [-4], [0], cust_acct_appl_id="a", crm_tran_type="SCH"
        ),
    )
    assert onboarding_audience(spark, source, target, merge_systems=True).count() == 1
    assert onboarding_audience(spark, source, target).count() == 2
    columns = (
        "mobile_provision_day",
        "freq_sch",
        "amount_sch",
        "freq_rf",
        "current_program",
    )
    assert sorted_tuples(onboarding_milestones(spark, source, target), *columns) == [
        (day, 3, 6, None, "Y") for day in (-1, 2)
    ]
    merged_df = onboarding_milestones(
        spark,
        source,
        target,
        run_date="2024-07-01",
        merge_systems=True,
        count_refunds=False,
    )
    assert sorted_tuples(merged_df, *columns) == [(-1, 1, 6, None, "N")]


def test_milestones_exclude_accounts_added_after_audience_is_written(
    spark, warehouse, target
):
    onboarding_audience(spark, warehouse.add(account_card=[NEW_CARD]), target)
    source = warehouse.add(account_card=[{**NEW_CARD, ACCOUNT_ID: "later"}])
    assert sorted_tuples(onboarding_milestones(spark, source, target), ACCOUNT_ID) == [
        ("a",)
    ]


def test_click_is_logged_once_per_link_type_and_campaign_name(spark, warehouse, target):
    onboarding_launch = {
        "marketing_strategy": "Onboarding",
        "marketing_program": "Lifecycle",
        **REAL_LAUNCH,
    }
    clicks = [
        ("a", "2023-08-12"),
        ("a", "2023-08-10"),
        ("trial", "2023-08-09"),
        ("trial", "2023-08-12"),
    ]
    click_fields = {
        "event_type": "click",
        "offer_name": "Get the-app now",
        "offer_category": "Survey",
    }
    source = warehouse.add(
        launch_state=make_records(
            "campaign_name",
            ["a_b_01_Hello"],
            ["a_b_01_Welcome_x"],
            campaign_id=1,
            **onboarding_launch,
        ),
        email_event=make_records(
            f"{CUSTOMER_ID} event_captured_dt",
            *clicks,
            ("aTEST", "2023-08-12"),
            campaign_id=1,
            **click_fields,
        ),
    )
    email_log_df = onboarding_email_log(spark, source, target)
    assert sorted_tuples(
        email_log_df, CUSTOMER_ID, "event_captured_dt", "campaign_group", "table_from"
    ) == [
        ("a", date(2023, 8, 10), campaign_group, action)
        for campaign_group in ("01_Hello", "01_Welcome x")
        for action in ("30. Unique Click", "31. Get the App Click", "36. Survey click")
    ]
    assert read_findings(
        spark, target, "onboarding_email_log", "campaign with several names"
    ) == {(1,): 2}


def test_report_keeps_in_window_actions_and_control_members_without_actions(
    spark, warehouse, target
):
    members = make_records(
        f"{CUSTOMER_ID} control_group subseg offer campaign_end_date",
        ("in window", "N", HIGH, "100", "2023-11-20"),
        ("too late", "N", HIGH, "100", "2023-11-19"),
        ("contacted control", "Y", HIGH, "100", "2023-11-19"),
        ("reversed", "N", HIGH, "100", "2023-10-01"),
        ("TEST_1", "Y", HIGH, "100", "2023-11-20"),
        ("two offers", "N", LOW, "50", "2023-11-20"),
        ("never mailed", "N", LOW, "75", "2023-11-20"),
        ("untouched control", "Y", None, "50", "soon"),
        campaign_code="golden",
        campaign_start_date="2023-11-01",
    )
    contact = {
        "channel": "sms",
        "sent_dt": "2023-11-20 23:59",
        "marketing_strategy": "S",
        "marketing_program": "P",
    }
    contacts = [{CUSTOMER_ID: member[CUSTOMER_ID], **contact} for member in members[:6]]
    source = warehouse.add(campaign_attribute=members, contact_history=contacts)
    report_df = golden_campaign_report(spark, source, target, strategy="S", program="P")
    assert count_values(report_df, CUSTOMER_ID, "table_from", "days_to_action") == {
        ("in window", "4. sms sent", 19): 1,
        ("two offers", "4. sms sent", 19): 2,
        ("untouched control", None, None): 1,
    }
    assert read_findings(
        spark, target, "golden_campaign_report", "sub-segment with several offers"
    ) == {(LOW,): 2}
    reversed_windows = read_findings(
        spark, target, "golden_campaign_report", "member whose end precedes the start"
    )
    assert reversed_windows == {("reversed", "2023-11-01", "2023-10-01"): 1}


def test_travel_report_filters_by_launch_and_includes_skipped_contacts(
    spark, warehouse, target
):
    travel_launch = {
        "marketing_strategy": "SpendGet",
        "marketing_program": "Travel23",
        **REAL_LAUNCH,
    }
    renamed_rows = [
        (1, "SG_ROAM23_Launch", "2023-07-04"),
        (1, "SG_ROAM23_Retry", "2023-09-30 23:00"),
    ]
    relaunched_rows = [
        (2, "SG_ROAM23_Late", "2023-07-04"),
        (2, "SG_ROAM23_Late", "2023-10-01"),
    ]
    campaign_dates = {
        "campaign_start_date": "2023-07-04",
        "campaign_end_date": "2023-09-30",
    }
    source = warehouse.add(
        launch_state=make_records(
            "campaign_id campaign_name launch_completed_dt",
            *renamed_rows,
            *relaunched_rows,
            **travel_launch,
        ),
        campaign_attribute=[
            {CUSTOMER_ID: "a", "campaign_code": "travel", **campaign_dates}
        ],
        contact_history=make_records(
            "campaign_id",
            [1],
            [2],
            customer_id="a",
            channel="email",
            skipped_dt="2023-07-05",
        ),
    )
    rows = sorted_tuples(
        travel_campaign_report(spark, source, target), "table_from", "campaign_type"
    )
    assert rows == [("00. email skipped", "launch"), ("00. email skipped", "retry")]
    assert read_findings(
        spark, target, "travel_campaign_report", "campaign with several names"
    ) == {(1,): 2}


def test_builds_new_campaign_report_from_settings_alone(spark, warehouse, target):
    campaign_dates = {
        "campaign_start_date": "2024-07-15",
        "campaign_end_date": "2024-08-31",
    }
    program = {"marketing_strategy": "SpendGet", "marketing_program": "Winter24"}
    source = warehouse.add(
        campaign_attribute=[
            {
                CUSTOMER_ID: "a",
                "campaign_code": "winter",
                "seg": "POINTS",
                **campaign_dates,
            }
        ],
        contact_history=[
            {CUSTOMER_ID: "a", "channel": "email", "sent_dt": "2024-07-17", **program}
        ],
    )
    settings = {
        "strategy": "SpendGet",
        "program": "Winter24",
        "start": "2024-07-15",
        "end": "2024-07-31",
    }
    labels = {"subsegment": "seg", "threshold_names": {"POINTS": "Double points"}}
    campaign_report(spark, source, target, campaign="winter", **settings, **labels)
    report_df = output_table(spark, target, "winter_campaign_report").read()
    assert sorted_tuples(report_df, "days_to_action", "threshold_name") == [
        (2, "Double points")
    ]


def test_archived_model_table_is_preserved(spark, empty, target):
    for name in ("golden_campaign_report", "onboarding_email_log"):
        output_table(spark, target, name).replace(spark.range(3).toDF(CUSTOMER_ID))
    archived_models = [
        model.name for model in DAILY_MODELS if model.name != "onboarding_email_log"
    ]
    summary_df = daily_model_run(spark, empty, target, archive=archived_models)
    assert sorted_tuples(summary_df) == [
        ("golden_campaign_report", 3, 3),
        ("onboarding_email_log", 0, 0),
    ]


def test_rejects_unknown_models_before_running(spark, empty, target):
    with pytest.raises(ValueError, match="no such models"):
        daily_model_run(spark, empty, target, archive=["golden"])
    with pytest.raises(ValueError, match="unknown models"):
        run_models(
            spark,
            empty,
            target,
            [Model(onboarding_milestones, needs=("nothing",))],
            "2024-06-30",
        )


def test_flag_changes_are_idempotent_after_failure_and_persist_latest_state(
    spark, warehouse, target
):
    accounts = [
        ("same", "2024-05-01"),
        ("buyer", "2024-05-31"),
        ("new", "2024-06-30"),
        ("future", "2024-07-01"),
    ]
    transactions = [
        ("same", "CASH", "2024-05-31 23:59"),
        ("same", "RF", "2024-06-05"),
        ("buyer", "SCH", "2024-06-01"),
    ]
    source = warehouse.add(
        account_card=make_records(
            f"{ACCOUNT_ID} open_dt", *accounts, crm_product="SHOP"
        ),
        card_txn=make_records(f"{ACCOUNT_ID} crm_tran_type load_dt", *transactions),
    )
    with stopping_at(PartitionedTable, "upsert"):
        onboarding_flag_changes(spark, source, target)
    for _ in range(2):
        changes = sorted_tuples(onboarding_flag_changes(spark, source, target))
        assert changes == [
            ("buyer", "update", "Y", "Y", "N"),
            ("new", "insert", "N", "N", "N"),
        ]
    state_df = output_table(spark, target, "onboarding_state").read()
    assert collect_as_map(state_df, ACCOUNT_ID, "card_used_flag") == {
        "same": "Y",
        "buyer": "Y",
        "new": "N",
    }
    assert sorted_tuples(
        onboarding_flag_changes(spark, source, target, run_date="2024-07-01"),
        ACCOUNT_ID,
    ) == [("future",)]
    with pytest.raises(ValueError, match="cannot go back"):
        onboarding_flag_changes(spark, source, target)
