import csv
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from offerloom.plans.operations.outbox import (
    Outbox,
    UnregisteredTableError,
    dated_csv_extract,
    resend_extract,
)
from offerloom.sources import extracts
from offerloom.sources.csv import read_csv, write_csv
from offerloom.sources.extracts import ExtractMismatchError, write_extract
from offerloom.sources.files import Files
from offerloom.sources.schemas import ACCOUNT_ID, SCHEMAS
from offerloom.sources.tables import output_table
from offerloom.sources.warehouse import read_table
from tests.messy import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_records, stopping_at, sorted_tuples


def read_outbox_contents(outbox_path):
    """Return the file contents, as bytes, of each extract visible to the mailing platform."""
    extract_dirs = Path(outbox_path, "campaign").iterdir()
    return {
        directory.name: {file.name: file.read_bytes() for file in directory.iterdir()}
        for directory in extract_dirs
    }


def test_csv_round_trip_preserves_arbitrary_strings_in_any_column(spark, target):
    # Fuzz with random combinations of every character that is special to a CSV parser.
    rng, chars = random.Random(1), [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "﻿",
        "a",
        "é",
    ]
    fuzzed_texts = ["".join(rng.choices(chars, k=rng.randrange(5))) for _ in range(500)]
    texts = [None, "null", "NaN", "x" * 100_000, *EDGE_CASE_TEXTS, *fuzzed_texts]
    rows = [
        (None, None, None),
        *[(text, rng.choice(texts), rng.choice(texts)) for text in texts],
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df, target)
    assert_same_rows(read_csv(spark, target, df.schema), df)


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, target):
    rows = [
        (Decimal("9999999999999999.99"), 0.1 + 0.2, datetime(2023, 10, 1, 2, 30, 0, 1)),
        (Decimal("-0.10"), float("nan"), datetime(1999, 12, 31)),
        (None, float("-inf"), None),
    ]
    df = spark.createDataFrame(
        rows, "amount decimal(18,2), score double, at timestamp_ntz"
    )
    write_csv(df, target)
    assert repr(sorted_tuples(read_csv(spark, target, df.schema))) == repr(
        sorted_tuples(df)
    )


def test_extract_is_compatible_with_python_csv_reader(spark, messy, target):
    dated_csv_extract(spark, messy, target)
    assert sorted(read_outbox_contents(target)) == [
        "cards_customer_20240630.csv",
        "prediction_20240630.csv",
    ]
    actual_rows = []
    for file in Path(target, "campaign/cards_customer_20240630.csv").glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as handle:
            actual_rows += csv.DictReader(handle)
    expected_df = read_table(spark, messy, "account_details").fillna("")
    assert sorted_tuples(actual_rows, ACCOUNT_ID, "first_name") == sorted_tuples(
        expected_df, ACCOUNT_ID, "first_name"
    )
    scores_df = read_csv(
        spark, f"{target}/campaign/prediction_20240630.csv", SCHEMAS["propensity_score"]
    )
    assert_same_rows(scores_df, read_table(spark, messy, "propensity_score"))


def test_resend_overwrites_only_the_requested_extract(spark, warehouse, target):
    source = warehouse.add(account_details=make_records(ACCOUNT_ID, ["007"]))
    for run_date in ("2024-06-29", "2024-06-30"):
        dated_csv_extract(spark, source, target, run_date=run_date)
    before = read_outbox_contents(target)
    warehouse.add(account_details=make_records(ACCOUNT_ID, ["008"]))
    with stopping_at(extracts, "write_csv", after=True):
        resend_extract(
            spark, source, target, table="cards_customer", run_date="2024-06-30"
        )
    assert read_outbox_contents(target) == before
    with stopping_at(Files, "rename", call=2):
        resend_extract(
            spark, source, target, table="cards_customer", run_date="2024-06-30"
        )
    assert read_outbox_contents(target) == before
    for _ in range(2):
        resent_df = resend_extract(
            spark, source, target, table="cards_customer", run_date="2024-06-30"
        )
        assert sorted_tuples(resent_df, ACCOUNT_ID) == [("007",), ("008",)]
    after = read_outbox_contents(target)
    assert len(after) == 4 and [entry.name for entry in Path(target).iterdir()] == [
        "campaign"
    ]
    assert [name for name in after if after[name] != before[name]] == [
        "cards_customer_20240630.csv"
    ]


def test_extract_is_not_published_when_read_back_validation_fails(
    spark, target, monkeypatch
):
    monkeypatch.setattr(
        extracts, "write_csv", lambda df, path: write_csv(df.fillna(""), path)
    )
    with pytest.raises(ExtractMismatchError):
        write_extract(
            spark.createDataFrame([(1, None)], "id int, name string"),
            target,
            "campaign/names.csv",
        )
    assert not Path(target).exists()


def test_published_table_can_be_registered_for_export(spark, empty, target, tmp_path):
    published_path = str(tmp_path / "published")
    output_table(spark, published_path, "spring_audience").replace(spark.range(2))
    exported_df = dated_csv_extract(
        spark,
        empty,
        target,
        tables=["campaign/spring=spring_audience"],
        published=published_path,
    )
    assert sorted_tuples(exported_df) == [(0,), (1,)]


def test_outbox_rejects_unregistered_tables_and_invalid_registrations(
    spark, empty, target
):
    with pytest.raises(UnregisteredTableError):
        resend_extract(spark, empty, target, table="card_txn", run_date="2024-06-30")
    with pytest.raises(ValueError, match="schema/table=origin"):
        Outbox(spark, target, ["card_txn"], spark.table)
    with pytest.raises(ValueError, match="twice"):
        Outbox(
            spark,
            target,
            ["a/cards=account_card", "b/cards=account_details"],
            spark.table,
        )
