from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from offerloom.functions.dates import (
    Period,
    add_months,
    month_key,
    month_label,
    seconds_between,
    parse_date_strict,
)
from offerloom.functions.money import safe_average, ceil_to_multiple
from offerloom.functions.rules import first_match, flag, is_true, translate
from offerloom.functions.text import (
    extract_account_id,
    campaign_group,
    campaign_type,
    is_valid_member_id,
    is_valid_recipient_id,
    format_name_parts,
    format_thousands,
    strip_country_markers,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each value of column `x` to its expected output."""

    def assert_expression(expression, expected, data_type="string"):
        df = spark.createDataFrame([(value,) for value in expected], f"x {data_type}")
        assert dict(df.select("x", expression).collect()) == expected

    return assert_expression


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="precedes"):
        Period("2024-02-26", "2023-03-25")


def test_date_helpers_handle_month_and_year_boundaries():
    assert Period.of_months(date(2023, 12, 15), 1, 2) == Period(
        "2024-01-01", "2024-02-29"
    )
    assert Period("2023-12-31", "2024-01-01").months == [(2023, 12), (2024, 1)]
    assert Period("2023-11-01", "2023-11-30").days_before(90) == Period(
        "2023-08-03", "2023-10-31"
    )
    assert add_months(date(2023, 1, 31), -2) == date(2022, 11, 1)
    assert month_label(date(2022, 11, 5)) == "2022Nov"


def test_period_includes_entire_end_date(check):
    expected = {
        datetime(2023, 10, 31, 23, 59, 59, 999999): False,
        datetime(2023, 11, 1): True,
        datetime(2023, 11, 30, 23, 59, 59, 999999): True,
        datetime(2023, 12, 1): False,
    }
    check(Period("2023-11-01", "2023-11-30").has_time("x"), expected, "timestamp_ntz")


def test_parse_date_strict_accepts_only_valid_full_iso_dates(check):
    invalid_dates = [
        "2023-02-29",
        "2023-7-4",
        "2023-07",
        " 2023-07-04",
        "2023-07-04\n",
        "2023-07-04T10",
        "",
        None,
    ]
    check(
        parse_date_strict("x"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)},
    )


def test_month_keys_have_six_digits(check):
    check(
        month_key("x"),
        {date(2023, 4, 30): "202304", date(999, 12, 1): "099912", None: None},
        "date",
    )


def test_seconds_between_ignores_dst_and_rounds_down(check):
    before_dst_start = F.expr("TIMESTAMP_NTZ '2023-10-01 01:00:00.9'")
    check(
        seconds_between(before_dst_start, F.col("x")),
        {datetime(2023, 10, 1, 4): 3 * 3600 - 1},
        "timestamp_ntz",
    )


def test_safe_average_rounds_half_up_and_defaults_to_zero(check):
    expected = {
        Decimal("0.05"): Decimal("0.03"),
        Decimal("0.03"): Decimal("0.02"),
        None: 0,
    }
    check(safe_average("x", F.lit(2)), expected, "decimal(18,2)")
    check(safe_average("x", F.lit(0)), {Decimal(5): 0}, "decimal(18,2)")


def test_ceil_to_multiple_rounds_up_and_preserves_exact_multiples(check):
    check(
        ceil_to_multiple(F.col("x"), 100),
        {Decimal(2100): 2100, Decimal("2100.01"): 2200},
        "decimal(28,2)",
    )


def test_rules_use_first_match_and_treat_null_as_false(check):
    check(
        first_match([("big", "x > 9"), ("some", "x > 0")], "none"),
        {10: "big", 1: "some", None: "none"},
        "int",
    )
    check(first_match([], "none"), {1: "none"}, "int")
    check(translate("x", {1: "one"}), {1: "one", 2: None, None: None}, "int")
    check(~is_true("x > 0"), {1: False, None: True}, "int")
    check(flag("x > 0"), {1: 1, 0: 0, None: 0}, "int")


def test_country_markers_are_removed_anywhere_in_a_name(check):
    check(
        strip_country_markers("x"),
        {"NZ A": "A", "A NZ": "A", "HNZ ABC": "HABC", "nz A ": "nz A ", None: None},
    )


def test_missing_campaign_name_parts_default_to_empty_strings(check):
    check(
        campaign_group("x"), {"SG_Nov_EDM": "SG-Nov", "AB": "AB-", "": "-", None: None}
    )
    check(campaign_type("x"), {"SG_Nov_EDM": "edm", "AB": "ab", "A_": "", None: None})
    check(format_name_parts("3_4 5", "x"), {"a_b_c_d_e_f": "c_d e", "a_b_c": "c_ "})


def test_member_ids_reject_test_prefix_and_recipient_ids_reject_test_substring(check):
    check(
        is_valid_member_id("x"),
        {"TEST_1": False, "1TEST": True, "test": True, None: None},
    )
    check(
        is_valid_recipient_id("x"),
        {"TEST_1": False, "1TEST": False, "test": True, None: None},
    )


def test_extract_account_id_returns_last_sixteen_characters(check):
    check(
        extract_account_id("x"),
        {"SYS" + "1" * 16: "1" * 16, "1" * 16 + " ": "1" * 15 + " ", "12": "12"},
    )


def test_format_thousands_adds_comma_separators(check):
    check(format_thousands("x"), {0: "0", 999: "999", 1234567: "1,234,567"}, "bigint")
