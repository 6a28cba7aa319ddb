"""Tests for signing off newly published audiences and adding their reports to the daily run."""

import itertools
import json
from decimal import Decimal

import pytest

from offerloom.plans.audiences.specification import InvalidSpecificationError
from offerloom.plans.operations.daily_run import (
    DAILY_MODELS,
    configured_campaign_report,
    daily_model_run,
)
from offerloom.plans.signoff import integrity, volumes
from offerloom.plans.signoff.launch import audience_signoff, dealer_arm_check
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.tables import output_table
from tests.messy import messy_tables
from tests.support import (
    Warehouse,
    read_findings,
    collect_as_map,
    make_records,
    run_reference_sql,
    count_values,
    sorted_tuples,
)

REPORT = {
    "name": "spring_report",
    "audience": "spring_audience",
    "strategy": "S",
    "program": "P",
    "start": "2024-04-01",
    "end": "2024-04-10",
    "labels": {"HIGH": "Big spenders"},
}


@pytest.fixture(scope="module")
def signed_off(spark, tmp_path_factory):
    """Run sign-off on a warehouse with no reported campaigns and return the source, target and result rows."""
    tables = {
        name: rows
        for name, rows in messy_tables().items()
        if name != "campaign_attribute"
    }
    source = Warehouse(tmp_path_factory.mktemp("unreported")).add(**tables)
    target = str(tmp_path_factory.mktemp("signed") / "target")
    return source, target, audience_signoff(spark, source, target).toArrow().to_pylist()


def test_all_four_audiences_are_published_and_signed_off(spark, signed_off):
    _, target, metrics = signed_off
    for campaign in ("golden", "travel", "rate", "boost"):
        members_df = spark.read.parquet(f"{target}/{campaign}_audience").filter(
            "NOT contains(customer_id, '_SEED_')"
        )
        cells = [row for row in metrics if row["campaign_id"] == campaign]
        levels = [
            set(count_values(cells, column)) for column in ("subseg", "threshold_range")
        ]
        assert set(count_values(cells, "subseg", "threshold_range")) == set(
            itertools.product(*levels)
        )
        assert sum(row["num"] for row in cells) == members_df.count() > 0
    audit = count_values(
        spark.read.parquet(f"{target}/audience_signoff_test_rows"),
        "campaign_id",
        "passed",
    )
    assert set(audit) == {
        (campaign, True) for campaign in ("golden", "travel", "rate", "boost")
    }


def test_standalone_checks_read_published_audiences(spark, signed_off):
    source, target, metrics = signed_off
    total = sum(row["num"] for row in metrics)
    count_columns = {
        volumes.audience_contingency: "n",
        volumes.lead_counts: "num",
        volumes.threshold_band_shares: "num",
        integrity.audience_value_checks: "row_count",
    }
    for job, column in count_columns.items():
        assert (
            sum(
                count
                for (count,) in sorted_tuples(
                    job(spark, source, published=target), column
                )
            )
            == total
        )
    duplicates_df = integrity.duplicate_customers(spark, source, published=target)
    assert duplicates_df.count() == sum(row["repeated_rows"] for row in metrics)


def test_signoff_reports_metrics_and_invalid_seed_rows_for_given_audience(
    spark, warehouse, target, tmp_path
):
    rows = [
        ("a", "top", 1000, "N", "", ""),
        ("a", "top", 900, "Y", "", ""),
        ("b", "low", 2000, "N", "", ""),
    ]
    rows += [
        ("TEST_ROAM_SEED_1", "top", 900, "Y", "N", "N"),
        ("TEST_ROAM_SEED_2", "low", 2000, "N", "Y", "Y"),
    ]
    columns = [
        CUSTOMER_ID,
        "subseg",
        "threshold",
        "control_group",
        "offer_activated_flag",
        "spend_qualified_flag",
    ]
    spark.createDataFrame(rows, columns).write.parquet(
        path := str(tmp_path / "travel_audience")
    )
    source = warehouse.add(account_card=[{ACCOUNT_ID: "a", "crm_otb_amt": "12.50"}])
    metrics_df = audience_signoff(spark, source, target, audiences=[path])
    otb = Decimal("12.50")
    assert sorted_tuples(metrics_df) == [
        ("travel", "low", "$1000", 0, 0.0, 0, None, None, None, None, 0, 0, 0, "0"),
        (
            "travel",
            "low",
            "$2001-$3000",
            1,
            1.0,
            0,
            2000,
            2000,
            None,
            None,
            1,
            1,
            0,
            "1",
        ),
        ("travel", "top", "$1000", 2, 1.0, 2, 900, 1000, otb, otb, 0, 1, 1, "1"),
        (
            "travel",
            "top",
            "$2001-$3000",
            0,
            0.0,
            0,
            None,
            None,
            None,
            None,
            0,
            0,
            0,
            "0",
        ),
    ]
    assert " ".join(map(":".join, metrics_df.dtypes)) == (
        "campaign_id:string subseg:string threshold_range:string num:bigint share:double repeated_rows:bigint "
        "min_threshold:int max_threshold:int min_otb:decimal(18,2) max_otb:decimal(18,2) no_otb:bigint "
        "treated_num:bigint control_num:bigint num_leads:string"
    )
    audit = collect_as_map(
        spark.read.parquet(f"{target}/audience_signoff_test_rows"),
        "cell",
        "due",
        "found",
    )
    audit = {
        " ".join(json.loads(cell).values()): counts for cell, counts in audit.items()
    }
    missing = {
        f"{tier} N {flags}": (1, 0)
        for tier in ("top", "low")
        for flags in ("Y N", "N Y", "N N")
    }
    assert audit == {"top Y N N": (1, 1), "low N Y Y": (0, 1), **missing}


def test_reported_arms_are_validated_against_dealer(spark, warehouse, target):
    assignments = [
        ("lead", "RP_NZ_LEAD"),
        ("lead", "RP_NZ_OTHER"),
        ("lead", "SCH"),
        ("padded", "RP_NZ_LEAD"),
    ]
    assignments += [
        ("no card", None),
        ("no card", "RP_NZ_OTHER"),
        ("TEST_1", "SCH"),
        (None, "SCH"),
    ]
    source = warehouse.add(
        account_card=make_records(
            f"{ACCOUNT_ID} top_dealer_name",
            ("lead", "NZ Brindlewick"),
            ("padded", "Brindlewick "),
        ),
        campaign_attribute=make_records(
            f"{CUSTOMER_ID} seg",
            *assignments,
            campaign_code="golden",
            crm_product="FLEXNZ",
        ),
    )
    counts_df = dealer_arm_check(spark, source, target)
    assert (
        " ".join(counts_df.columns)
        == "source dealer_group marketable num right_arm wrong_arm no_arm sch_num"
    )
    assert sorted_tuples(counts_df) == [
        ("drawn", "LEAD", 0, 0, 0, 0, 0, 0),
        ("drawn", "OTHER", 0, 0, 0, 0, 0, 0),
        ("reported", "LEAD", 0, 3, 2, 1, 0, 1),
        ("reported", "OTHER", 0, 3, 1, 1, 1, 0),
    ]
    assert read_findings(
        spark, target, "dealer_arm_check", "dealer without its arm"
    ) == {
        ("reported", "wrong_arm", "NZ Brindlewick", "RP_NZ_OTHER"): 1,
        ("reported", "wrong_arm", "Brindlewick ", "RP_NZ_LEAD"): 1,
        ("reported", "no_arm", None, None): 1,
    }


def test_sampled_arms_are_all_correct_and_half_are_general(spark, messy):
    sampled_df = dealer_arm_check(spark, messy).filter("source = 'drawn'")
    marketable, total, correct, general = map(
        sum,
        zip(*sorted_tuples(sampled_df, "marketable", "num", "right_arm", "sch_num")),
    )
    assert (
        marketable
        == count_values(run_reference_sql(messy, "golden_wash"), "dropout_flag")[
            "Total FLEXNZ Passed Wash"
        ]
    )
    assert (
        total
        == correct
        == count_values(run_reference_sql(messy, "golden_offers"), "crm_product")[
            "FLEXNZ"
        ]
        and general == total // 2
    )


def test_daily_run_includes_registered_report(spark, warehouse, target):
    members = [
        ("a", "HIGH", "N"),
        ("a", "LOW", "Y"),
        ("idle", "HIGH", "Y"),
        ("lost", "HIGH", "N"),
        ("TEST_1", "", "N"),
    ]
    date_exprs = [
        "'2024-04-02' AS campaign_start_date",
        "'2024-04-20' AS campaign_end_date",
    ]
    audience_df = spark.createDataFrame(
        members, [CUSTOMER_ID, "subseg", "control_group"]
    ).selectExpr("*", *date_exprs)
    output_table(spark, target, "spring_audience").replace(audience_df)
    contacts = [
        ("a", "2024-04-01", "2024-04-20 23:59"),
        ("a", "2024-04-11", None),
        ("TEST_1", "2024-04-05", None),
    ]
    program = {"channel": "email", "marketing_strategy": "S", "marketing_program": "P"}
    source = warehouse.add(
        contact_history=make_records(
            f"{CUSTOMER_ID} sent_dt first_opened_dt", *contacts, **program
        )
    )
    columns = (CUSTOMER_ID, "table_from", "days_to_action", "threshold_name")
    expected = [
        ("a", "2. email open", 18, "Big spenders"),
        ("a", "2. email open", 18, None),
    ]
    assert (
        sorted_tuples(
            configured_campaign_report(spark, source, target, report=REPORT), *columns
        )
        == expected
    )
    expected.append(("idle", None, None, "Big spenders"))
    output_table(spark, target, "spring_audience").replace(audience_df.limit(0))
    builtin_models = [model.name for model in DAILY_MODELS]
    archived_report = {**REPORT, "tags": ["archive"]}
    summary_df = daily_model_run(
        spark, source, target, archive=builtin_models, reports=[archived_report]
    )
    assert sorted_tuples(summary_df) == [("spring_report", 3, 2)]
    assert (
        sorted_tuples(spark.read.parquet(f"{target}/spring_report"), *columns)
        == expected
    )


def test_example_report_reads_published_audience_without_rebuilding_it(
    spark, signed_off
):
    source, target, _ = signed_off
    files_before = spark.read.parquet(f"{target}/boost_audience").inputFiles()
    assert " ".join(
        map(":".join, configured_campaign_report(spark, source, target).dtypes)
    ) == (
        "customer_id:string event_captured_dt:date table_from:string campaign_id:bigint campaign_name:string "
        "campaign_type:string campaign_group:string subsegment:string offer:string crm_product:string "
        "crm_product_variant:string campaign_start_date:date campaign_end_date:date seg:string control_group:string "
        "days_to_action:int threshold_name:string"
    )
    assert spark.read.parquet(f"{target}/boost_audience").inputFiles() == files_before


@pytest.mark.parametrize(
    "report, refusal",
    [
        (REPORT, FileNotFoundError),
        ({**REPORT, "program": ""}, InvalidSpecificationError),
        ({**REPORT, "end": "2024-03-01"}, InvalidSpecificationError),
        (
            {key: value for key, value in REPORT.items() if key != "labels"},
            InvalidSpecificationError,
        ),
        ({**REPORT, "name": "rate_campaign_report"}, ValueError),
    ],
)
def test_invalid_report_fails_run_before_any_table_is_replaced(
    spark, empty, target, report, refusal
):
    with pytest.raises(refusal):
        daily_model_run(spark, empty, target, reports=[report])
    assert not any(
        output_table(spark, target, model.name).exists() for model in DAILY_MODELS
    )
