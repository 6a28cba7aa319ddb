"""Tests for published audiences: membership matches the reference SQL and random samples have exact sizes."""

import functools
from collections import Counter
from importlib import resources

import pyarrow.parquet as pq
import pytest

from offerloom.campaigns import TIER_INACTIVE
from offerloom.jobs import JOBS
from offerloom.operators.audience import CELL_COLUMNS, published_rows
from offerloom.operators.summaries import RowCountMismatchError
from offerloom.plans.audiences import marketable, publication, targeting
from offerloom.plans.audiences.publication import (
    configured_campaign_audience,
    golden_audience,
    rate_audience,
    travel_audience,
)
from offerloom.plans.audiences.specification import (
    InvalidSpecificationError,
    parse_audience,
)
from offerloom.plans.audiences.splits import audience_top_up, seed_rows
from offerloom.plans.measurement.outcomes import member_outcomes
from offerloom.session import run_concurrently
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.tables import PartitionedTable, output_table
from offerloom.sources.warehouse import SchemaMismatchError, read_table
from tests.messy import ACCOUNTS, messy_tables
from tests.support import (
    read_findings,
    make_records,
    query_duckdb,
    run_reference_sql,
    stopping_at,
    count_values,
    sorted_tuples,
)

FLAG_COLUMNS = ("offer_activated_flag", "spend_qualified_flag")
DATE_COLUMNS = ("expiry_date", "campaign_start_date", "campaign_end_date")
OFFER_COLUMNS = ("subseg", "threshold", "offer")
WINTER_SPEC_PATH = resources.files("offerloom.plans.audiences") / "winter_campaign.toml"
WINTER_SPEC_TEXT = WINTER_SPEC_PATH.read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def published(spark, messy, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("published"))
    winter_audience = functools.partial(
        configured_campaign_audience, specification=str(WINTER_SPEC_PATH)
    )
    jobs = (golden_audience, travel_audience, rate_audience, winter_audience)
    run_concurrently(
        spark, *[lambda job=job: job(spark, messy, target) for job in jobs]
    )
    return target


def read_members_and_seeds(spark, target, campaign):
    """Read a published audience and split it into member rows and seed (test) rows."""
    rows = (
        output_table(spark, target, f"{campaign}_audience").read().toArrow().to_pylist()
    )
    return [
        [row for row in rows if ("_SEED_" in row[CUSTOMER_ID]) == is_seed]
        for is_seed in (False, True)
    ]


def assert_share(rows, strata, column, label, numerator, denominator):
    stratum_sizes = count_values(rows, *strata)
    sample_sizes = count_values([row for row in rows if row[column] == label], *strata)
    assert sample_sizes and sample_sizes == Counter(
        {
            stratum: size * numerator // denominator
            for stratum, size in stratum_sizes.items()
        }
    )


def get_rate_candidates(source):
    eligible_rows = [
        row
        for row in run_reference_sql(source, "rate_wash")
        if row["dropout_flag"] == "Total Passed Wash"
    ]
    return [
        row for row in eligible_rows if row["beco_grade"] not in (None, "CR4", "CR5")
    ]


def assert_spend_offer_seeds(members, seeds, cell_columns):
    """Assert that each seed set has the right flags and copies an eligible member per cell, with sequential IDs across sets."""
    members_by_group, expected = {}, []
    for row in members:
        members_by_group.setdefault(
            tuple(row[column] for column in (*cell_columns, "control_group")), []
        ).append(row)
    for flags, min_group_size in [("YN", 1), ("YY", 2), ("NY", 1), ("NN", 1)]:
        for group_key in sorted(
            members_by_group,
            key=lambda values: [(value is None, value or "") for value in values],
        ):
            rows, is_treated = members_by_group[group_key], group_key[-1] == "N"
            if flags == "YN":
                max_threshold = max(
                    (row["threshold"] for row in rows if row["threshold"] is not None),
                    default=None,
                )
                expected.append(
                    (
                        flags if is_treated else "NN",
                        [row for row in rows if row["threshold"] == max_threshold],
                    )
                )
            elif is_treated and len(rows) >= min_group_size:
                expected.append((flags, rows))
    seeds_by_id = {row[CUSTOMER_ID]: row for row in seeds}
    copied_columns = (*CELL_COLUMNS, "control_group", "threshold", "offer")
    assert len(seeds) == len(expected)
    for seed_number, (flags, candidates) in enumerate(expected, 1):
        product = candidates[0]["crm_product"]
        row = seeds_by_id[
            f"TEST_{'NA' if product is None else product}_SEED_{seed_number}"
        ]
        assert "".join(row[flag] for flag in FLAG_COLUMNS) == flags
        assert sorted_tuples([row], *copied_columns)[0] in sorted_tuples(
            candidates, *copied_columns
        )


def test_golden_audience_contains_all_accounts_with_an_offer(spark, messy, published):
    members, seeds = read_members_and_seeds(spark, published, "golden")
    expected_offers = [
        row
        for row in run_reference_sql(messy, "golden_offers")
        if row["subseg"] != TIER_INACTIVE
    ]
    assert sorted_tuples(
        members, CUSTOMER_ID, *CELL_COLUMNS[:2], *OFFER_COLUMNS
    ) == sorted_tuples(expected_offers, ACCOUNT_ID, *CELL_COLUMNS[:2], *OFFER_COLUMNS)
    expected_constants = ("golden", "2023-11-02", "2023-11-01", "2023-11-30", "", "")
    assert set(sorted_tuples(members, "campaign_id", *DATE_COLUMNS, *FLAG_COLUMNS)) == {
        expected_constants
    }
    assert_share(members, ["subseg"], "control_group", "Y", 1, 10)
    assert_spend_offer_seeds(members, seeds, CELL_COLUMNS)


def test_samples_half_of_each_product_before_dropping_inactive_accounts(
    spark, messy, published
):
    members, _ = read_members_and_seeds(spark, published, "golden")
    offers = run_reference_sql(messy, "golden_offers")
    arm_counts = count_values(members, "crm_product", "seg")
    tier_counts = count_values(offers, "crm_product", "subseg")
    for product, size in count_values(offers, "crm_product").items():
        assert (
            size // 2 - tier_counts[product, TIER_INACTIVE]
            <= arm_counts[product, "SCH"]
            <= size // 2
        )
    lead_partner_accounts = {
        row[ACCOUNT_ID]
        for row in offers
        if row["top_dealer_name"] in ("Brindlewick", "NZ Brindlewick")
    }
    for row in members:
        partner = "NZ_LEAD" if row[CUSTOMER_ID] in lead_partner_accounts else "NZ_OTHER"
        assert row["seg"] in (
            "SCH",
            f"RP_{row['crm_product'].replace('FLEXNZ', partner)}",
        )
    assert len(count_values(members, "seg")) == 5


def test_exactly_half_of_each_product_gets_general_offer_when_all_accounts_are_active(
    spark, warehouse
):
    tables = {
        name: messy_tables()[name]
        for name in ("account_details", "account_eligibility", "account_card")
    }
    purchase = {
        "crm_tran_type": "SCH",
        "crm_amt_net": 1,
        "orgnbr": 160,
        "trandate": "2023-05-01",
    }
    source = warehouse.add(
        **tables, card_txn=[{ACCOUNT_ID: account, **purchase} for account in ACCOUNTS]
    )
    assert_share(
        golden_audience(spark, source).toArrow().to_pylist(),
        ["crm_product"],
        "seg",
        "SCH",
        1,
        2,
    )


def test_travel_audience_holds_out_40_percent_of_each_tier(spark, messy, published):
    members, seeds = read_members_and_seeds(spark, published, "travel")
    assert sorted_tuples(members, CUSTOMER_ID, *OFFER_COLUMNS) == sorted_tuples(
        run_reference_sql(messy, "travel_offers"), ACCOUNT_ID, *OFFER_COLUMNS
    )
    expected_constants = (
        "ROAM",
        "",
        "Scheme",
        "travel",
        "2023-07-05",
        "2023-07-04",
        "2023-09-30",
        "",
        "",
    )
    assert set(
        sorted_tuples(
            members, *CELL_COLUMNS[:3], "campaign_id", *DATE_COLUMNS, *FLAG_COLUMNS
        )
    ) == {expected_constants}
    assert_share(members, ["subseg"], "control_group", "Y", 4, 10)
    assert_spend_offer_seeds(members, seeds, ["subseg"])


def test_rate_audience_has_three_arms_each_with_a_control_group(
    spark, messy, published
):
    members, seeds = read_members_and_seeds(spark, published, "rate")
    assert sorted_tuples(members, CUSTOMER_ID, "subseg") == sorted_tuples(
        get_rate_candidates(messy), ACCOUNT_ID, "beco_grade"
    )
    expected_constants = (
        "ROAM",
        "",
        "",
        "",
        "EDM",
        "2024-02-27",
        "2024-02-26",
        "2024-03-25",
        "",
    )
    assert set(
        sorted_tuples(
            members,
            *CELL_COLUMNS[:2],
            "threshold",
            "offer",
            "channel",
            *DATE_COLUMNS,
            FLAG_COLUMNS[0],
        )
    ) == {expected_constants}
    arm_counts = count_values(members, "seg")
    assert (
        arm_counts["IR"] == len(members) // 2
        and min(arm_counts["IF3"], arm_counts["IF6"]) > len(members) / 8
    )
    assert_share(members, ["seg"], "control_group", "Y", 1, 10)
    groups = set(sorted_tuples(members, "seg", "control_group"))
    expected_seeds = [
        (seg, control_flag, flag)
        for seg, control_flag in groups
        for flag in ("YN" if control_flag == "N" else "NN")
    ]
    assert count_values(seeds, "seg", "control_group", FLAG_COLUMNS[0]) == Counter(
        expected_seeds
    )
    assert {row[CUSTOMER_ID] for row in seeds} == {
        f"TEST_ROAM_SEED_{index + 1}" for index in range(len(expected_seeds))
    }


def test_findings_match_published_audience(spark, messy, published):
    def get_findings(check, campaign="golden"):
        return read_findings(spark, published, f"{campaign}_audience", check)

    members, _ = read_members_and_seeds(spark, published, "golden")
    assert get_findings("waterfall") == {
        row[:2]: row[2]
        for row in sorted_tuples(run_reference_sql(messy, "waterfall_counts"))
    }
    audit_rows = sorted_tuples(run_reference_sql(messy, "threshold_limit_audit"))
    assert get_findings("threshold too high") == {
        (tier, flag): n for tier, flag, n in audit_rows if n
    }
    assert get_findings("members") == count_values(
        members, "crm_product", "subseg", "seg", "control_group"
    )
    assert get_findings("repeated customer") == {
        (customer_id,): n
        for customer_id, n in count_values(members, CUSTOMER_ID).items()
        if n > 1
    }
    travel_members, _ = read_members_and_seeds(spark, published, "travel")
    assert (
        sum(get_findings("treated by opt-in", "travel").values())
        == count_values(travel_members, "control_group")["N"]
    )


def test_same_random_seed_gives_same_audience_regardless_of_input_order(
    spark, published, reordered, target
):
    result_df = golden_audience(spark, reordered, target)
    members, seeds = read_members_and_seeds(spark, published, "golden")
    assert sorted_tuples(result_df) == sorted_tuples(members)
    assert sorted_tuples(
        read_members_and_seeds(spark, target, "golden")[1]
    ) == sorted_tuples(seeds)


def test_rerun_overwrites_audience_unless_row_count_check_fails(
    spark, messy, published, target, monkeypatch
):
    output_table(spark, target, "travel_audience").replace(spark.range(3))
    rerun_rows = (
        travel_audience(
            spark, messy, target, control_share="1/3", end="2023-08-31", seed=5
        )
        .toArrow()
        .to_pylist()
    )
    assert sorted_tuples(rerun_rows, CUSTOMER_ID) == sorted_tuples(
        read_members_and_seeds(spark, published, "travel")[0], CUSTOMER_ID
    )
    assert {row["campaign_end_date"] for row in rerun_rows} == {"2023-08-31"}
    assert_share(rerun_rows, ["subseg"], "control_group", "Y", 1, 3)
    monkeypatch.setattr(
        publication,
        "published_rows",
        lambda df, audience: published_rows(df.limit(5), audience),
    )
    with pytest.raises(RowCountMismatchError):
        travel_audience(spark, messy, target)
    assert sorted_tuples(
        read_members_and_seeds(spark, target, "travel")[0]
    ) == sorted_tuples(rerun_rows)


def test_empty_warehouse_produces_empty_audience(spark, empty):
    assert golden_audience(spark, empty).isEmpty()


@pytest.mark.parametrize(
    "table, column",
    [
        ("account_eligibility", "marketable_cards_flag"),
        ("account_eligibility", "dns_digital_flag"),
        ("account_details", "crm_account_active_flag"),
        ("account_card", "beco_grade"),
    ],
)
def test_missing_exclusion_column_fails_all_dependent_jobs(
    spark, warehouse, messy, target, table, column
):
    incomplete_table = pq.read_table(f"{messy}/{table}.parquet").drop_columns(column)
    pq.write_table(incomplete_table, f"{warehouse.path}/{table}.parquet/rows.parquet")
    output_table(spark, target, "rate_audience").replace(spark.range(3))
    jobs = [
        functools.partial(job, target=target)
        for job in (marketable.golden_wash, golden_audience, rate_audience)
    ]
    for job in [
        *jobs,
        marketable.marketable_base,
        audience_top_up,
        JOBS["onboarding_audience"],
    ]:
        with pytest.raises(SchemaMismatchError, match=f"{column} is missing"):
            job(spark, warehouse.path)
    assert spark.read.parquet(f"{target}/rate_audience").count() == 3


@pytest.mark.parametrize(
    "job, settings, reason",
    [
        (rate_audience, {"end": "2023-03-25"}, "end date .* precedes"),
        (golden_audience, {"expiry": "2023-10-31"}, "expiry date .* precedes"),
        (golden_audience, {"products": ["SHOP", "STORE"]}, "have a score model"),
        (golden_audience, {"products": []}, "have ledgers"),
        (travel_audience, {"product": "STORE"}, "have a score model"),
        (rate_audience, {"product": "shop"}, "have ledgers"),
    ],
)
def test_rejects_invalid_settings_before_reading_sources(spark, job, settings, reason):
    with pytest.raises(ValueError, match=reason):
        job(spark, "no such warehouse", **settings)


def test_derives_ledgers_scores_arms_and_expiry_from_product_and_dates(
    spark, warehouse
):
    accounts = [
        ("shopper", "SHOP"),
        ("scored shopper", "SHOP"),
        ("roamer", "ROAM"),
        ("scored roamer", "ROAM"),
    ]
    account_ids = [account[:1] for account in accounts]
    dates = {"start": "2024-11-01", "end": "2024-11-30"}
    international_txn = {
        "crm_tran_type": "SCH",
        "crm_amt_net": 1600,
        "crm_intl_flag": 1,
        "trandate": "2024-05-05",
    }
    scores = [("scored shopper", "SHOP", "shop"), ("scored roamer", "ROAM", "roam")]
    source = warehouse.add(
        account_details=make_records(
            f"{ACCOUNT_ID} crm_product",
            *accounts,
            first_name="A",
            emailaddress="a@example.com",
        ),
        account_eligibility=make_records(
            ACCOUNT_ID, *account_ids, dns_digital_flag="I", email_optout="I"
        ),
        account_card=make_records(ACCOUNT_ID, *account_ids, beco_grade="CR1"),
        card_txn=make_records(
            f"{ACCOUNT_ID} orgnbr",
            ("shopper", 161),
            ("roamer", 330),
            **international_txn,
        ),
        propensity_score=make_records(
            f"{ACCOUNT_ID} crm_product score_model",
            *scores,
            year_month="2022Nov",
            y_sch_more_over_500=0.9,
        ),
    )
    dates.update(spend_start="2024-04-01", spend_end="2024-06-30")
    golden_df, travel_df, rate_df = run_concurrently(
        spark,
        lambda: golden_audience(
            spark, source, products=["SHOP", "ROAM"], arm_share=0, **dates
        ),
        lambda: travel_audience(spark, source, product="SHOP", **dates),
        lambda: rate_audience(spark, source, product="SHOP", **dates),
    )
    assert sorted_tuples(golden_df, CUSTOMER_ID, "seg", "threshold") == [
        ("roamer", "RP_ROAM", 2600),
        ("scored roamer", "RP_ROAM", 2000),
        ("scored shopper", "RP_SHOP", 2000),
        ("shopper", "RP_SHOP", 2600),
    ]
    assert sorted_tuples(travel_df, CUSTOMER_ID, "threshold") == [
        ("scored shopper", 2000),
        ("shopper", 3100),
    ]
    assert sorted_tuples(rate_df, CUSTOMER_ID, "crm_product") == [("shopper", "SHOP")]
    for members_df in (golden_df, travel_df, rate_df):
        assert set(sorted_tuples(members_df, *DATE_COLUMNS)) == {
            ("2024-11-02", "2024-11-01", "2024-11-30")
        }


@pytest.mark.parametrize("job", [golden_audience, rate_audience])
def test_audience_job_scans_each_source_table_once(spark, messy, monkeypatch, job):
    rows_scanned = {
        table: spark.sparkContext.accumulator(0) for table in messy_tables()
    }

    def read_table_with_counter(session, source, table):
        def count_rows(batches):
            for batch in batches:
                rows_scanned[table].add(len(batch))
                yield batch

        df = read_table(session, source, table)
        return df.mapInArrow(count_rows, df.schema)

    for module in (marketable, targeting):
        monkeypatch.setattr(module, "read_table", read_table_with_counter)
    monkeypatch.setattr(
        "offerloom.sources.warehouse.read_table", read_table_with_counter
    )
    job(spark, messy)
    for table in ("card_txn", "account_details", "account_eligibility", "account_card"):
        assert rows_scanned[table].value == len(messy_tables()[table])


def test_rejects_unknown_layout_column(spark, empty, target, tmp_path):
    (tmp_path / "typo.toml").write_text(
        f'layout = ["customer_id", "treshold"]\n{WINTER_SPEC_TEXT}'
    )
    with pytest.raises(ValueError, match="treshold"):
        configured_campaign_audience(
            spark, empty, target, specification=str(tmp_path / "typo.toml")
        )
    assert not output_table(spark, target, "winter_audience").exists()


def test_seed_rows_are_campaign_specific(spark, warehouse):
    cells = [
        (code, arm, grade)
        for code in ("rate", "travel")
        for arm in ("IR", "IF3")
        for grade in ("a", "b", "c")
    ]
    rows = make_records(
        "campaign_code seg subseg", *cells, customer_id="1", control_group="N"
    )
    source = warehouse.add(campaign_attribute=rows)
    expected = [("IF3", "N"), ("IF3", "Y"), ("IR", "N"), ("IR", "Y")]
    assert (
        sorted_tuples(seed_rows(spark, source, campaign="rate"), "seg", FLAG_COLUMNS[0])
        == expected
    )
    assert count_values(seed_rows(spark, source, campaign="travel"), "subseg") == {
        "a": 4,
        "b": 4,
        "c": 4,
    }


def test_builds_campaign_from_specification_alone(spark, published):
    members, seeds = read_members_and_seeds(spark, published, "winter")
    cards_by_id, details_by_id = (
        {row[ACCOUNT_ID]: row for row in messy_tables()[f"account_{name}"]}
        for name in ("card", "details")
    )
    assert set(sorted_tuples(members, "subseg", "offer")) <= {
        ("1.HEAVY", "120"),
        ("2.REGULAR", "60"),
        ("3.LIGHT", "25"),
    }
    assert set(count_values(members, "seg")) == {
        "CASHBACK",
        "POINTS",
        "WELCOME_VOUCHER",
        "VOUCHER",
    }
    for row in members:
        card = cards_by_id.get(row[CUSTOMER_ID], {})
        credit_limit = details_by_id[row[CUSTOMER_ID]]["creditlimit_amt"]
        assert (
            row["crm_product"] in ("SHOP", "FLEX", "ROAM")
            and card.get("statuscurr") != "ARREARS"
        )
        assert row["threshold"] <= min(5000, float(credit_limit or "inf") + 0.5)
        assert row["seg"] != "WELCOME_VOUCHER" or card["crm_mob"] < 12
    assert_share(members, ["seg", "subseg"], "control_group", "Y", 15, 100)
    assert_spend_offer_seeds(members, seeds, CELL_COLUMNS)


def test_specification_supports_segment_column_and_custom_layout(
    spark, messy, target, tmp_path
):
    layout = [
        CUSTOMER_ID,
        "first_name",
        "crm_product",
        "seg",
        "subseg",
        "control_group",
        "channel",
    ]
    spec_path = tmp_path / "spring.toml"
    spec_path.write_text(f"""
        campaign_id = "spring"
        period = {{ start = 2024-09-01, end = 2024-09-30 }}
        expiry = 2024-09-02
        control_share = 0.5
        layout = {layout}
        fixed = {{ channel = "SMS" }}
        seed_cell = ["seg"]
        seed_sets = [{{ draw = "any", flags = {{ offer_activated_flag = "Y" }} }}]
        wash = {{ products = ["ROAM"], exclusions = [], card_columns = ["beco_grade"] }}
        segments = {{ column = "beco_grade" }}
        arms = {{ otherwise = "ALL" }}
    """)
    assert (
        configured_campaign_audience(
            spark, messy, target, specification=str(spec_path)
        ).columns
        == layout
    )
    members, seeds = read_members_and_seeds(spark, target, "spring")
    expected = query_duckdb(
        messy,
        f"""
        SELECT {ACCOUNT_ID}, first_name, beco_grade, 'SMS'
        FROM account_details d JOIN account_eligibility USING ({ACCOUNT_ID}) JOIN account_card USING ({ACCOUNT_ID})
        WHERE d.crm_product = 'ROAM' AND beco_grade IS NOT NULL
        """,
    )
    assert sorted_tuples(
        members, CUSTOMER_ID, "first_name", "subseg", "channel"
    ) == sorted_tuples(expected)
    assert_share(members, ["subseg"], "control_group", "Y", 1, 2)
    assert sorted_tuples(seeds, CUSTOMER_ID, "control_group") == [
        ("TEST_ROAM_SEED_1", "N")
    ]


@pytest.mark.parametrize(
    "old, new",
    [
        ("control_share = 0.15", ""),
        ("control_share = 0.15", "control_share = 15"),
        ("min_open_to_buy", "min_open_to_by"),
        ("end = 2024-08-31", "end = 2023-08-31"),
        (", uplift = 600", ""),
        ("cap = 5000", "measure = 'weekly'"),
        ("[arms]", "[arms"),
    ],
)
def test_rejects_invalid_specification(old, new):
    with pytest.raises(InvalidSpecificationError):
        parse_audience(WINTER_SPEC_TEXT.replace(old, new))


def test_seeds_cover_every_cell_of_reported_audience(spark, messy, reordered):
    members = [
        row
        for row in messy_tables()["campaign_attribute"]
        if row["campaign_code"] == "golden" and row["control_group"] in ("Y", "N")
        if row[CUSTOMER_ID] is not None and not row[CUSTOMER_ID].startswith("TEST")
    ]
    seeds = seed_rows(spark, messy).toArrow().to_pylist()
    assert_spend_offer_seeds(members, seeds, CELL_COLUMNS)
    assert sorted_tuples(seed_rows(spark, reordered)) == sorted_tuples(seeds)


def test_top_up_adds_new_members_once_and_preserves_existing_assignments(
    spark, messy, reordered, target
):
    with stopping_at(PartitionedTable, "write", call=2):
        audience_top_up(spark, messy, target)
    rows = audience_top_up(spark, messy, target).toArrow().to_pylist()
    existing_rows, added_rows = (
        [row for row in rows if row["origin"] == origin] for origin in ("kept", "added")
    )
    campaign_rows = [
        row
        for row in messy_tables()["campaign_attribute"]
        if row["campaign_code"] == "rate"
    ]
    prior_assignments = {
        row
        for row in sorted_tuples(campaign_rows, CUSTOMER_ID, "seg", "control_group")
        if row[0] is not None
    }
    assert count_values(existing_rows, CUSTOMER_ID, "seg", "control_group") == Counter(
        prior_assignments
    )
    new_member_ids = {row[ACCOUNT_ID] for row in get_rate_candidates(messy)} - {
        row[0] for row in prior_assignments
    }
    assert count_values(added_rows, CUSTOMER_ID) == Counter(new_member_ids)
    half = len(added_rows) // 2
    quarter = len(added_rows) // 4
    assert count_values(added_rows, "seg") == {
        "IR": half,
        "IF3": quarter,
        "IF6": len(added_rows) - half - quarter,
    }
    assert sorted_tuples(
        audience_top_up(spark, messy, target, seed=9)
    ) == sorted_tuples(rows)
    assert sorted_tuples(audience_top_up(spark, reordered)) == sorted_tuples(rows)


def test_top_up_holds_out_10_percent_of_new_members_per_arm(spark, sample):
    added_rows = (
        audience_top_up(spark, sample).filter("origin = 'added'").toArrow().to_pylist()
    )
    assert_share(added_rows, ["seg"], "control_group", "Y", 1, 10)


def test_member_outcomes_cover_published_members(spark, messy, published):
    members = [
        row
        for campaign in ("golden", "travel", "rate")
        for row in read_members_and_seeds(spark, published, campaign)[0]
    ]
    expected = {
        row
        for row in sorted_tuples(members, "campaign_id", CUSTOMER_ID)
        if not row[1].startswith("TEST")
    }
    assert count_values(
        member_outcomes(spark, messy, published=published), "campaign_code", CUSTOMER_ID
    ) == Counter(expected)
