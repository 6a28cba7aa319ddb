import logging
from pathlib import Path

import pytest

from offerloom import cli
from offerloom.jobs import JOBS
from offerloom.sources.tables import output_table
from tests.support import count_values


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI with the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main(args)
        return capsys.readouterr().out

    yield run_cli
    logging.getLogger("offerloom").setLevel(logging.NOTSET)


def test_every_job_is_listed_and_described(run):
    list_output = run("list")
    assert all(name in list_output and run("describe", name) for name in JOBS)
    assert '--set start="2024-02-26"' in run("describe", "rate_audience")


def test_catalogue_documents_every_job():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"**`{name}`**" not in catalogue] == []


def test_result_is_written_under_job_name_and_can_be_queried(spark, run, messy, target):
    run(
        "run",
        "trailing_spend",
        "--source",
        messy,
        "--target",
        target,
        "--set",
        "ledgers=450",
        "--show",
        "0",
    )
    ledger_counts = count_values(
        output_table(spark, target, "trailing_spend").read(), "orgnbr"
    )
    assert list(ledger_counts) == [450]
    query = "SELECT count(*) FROM trailing_spend LEFT JOIN account_card USING (cust_acct_appl_id)"
    assert f"|{ledger_counts[450]} " in run(
        "sql", query, "--source", messy, "--target", target, "--table", "trailing_spend"
    )


def test_job_that_writes_its_own_table_logs_findings(run, messy, target, caplog):
    run("run", "golden_wash", "--source", messy, "--target", target)
    assert "golden_wash, repeated account" in caplog.text


def test_obsolete_lists_directories_of_replaced_table_versions(spark, run, target):
    for row_count in (1, 2):
        output_table(spark, target, "numbers").replace(spark.range(row_count))
    (obsolete_path,) = run("obsolete", "--target", target).split()
    assert spark.read.parquet(obsolete_path).count() == 1


def test_parses_settings_as_json_or_plain_text():
    assignments = [
        'products=["SHOP", "FLEX"]',
        "start=2024-01-01",
        "control_share=1/3",
        "seed=7",
    ]
    expected = {
        "products": ["SHOP", "FLEX"],
        "start": "2024-01-01",
        "control_share": "1/3",
        "seed": 7,
    }
    assert cli.parse_settings(JOBS["golden_audience"], assignments) == expected
    assert cli.parse_settings(JOBS["seed_rows"], ["campaign=2024"]) == {
        "campaign": "2024"
    }
    assert cli.parse_settings(
        JOBS["onboarding_flag_changes"], ["first_run_date=null"]
    ) == {"first_run_date": None}


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["trailing_spend", "--set", "colour=red"], ["load_email_feed"]],
)
def test_rejects_invalid_command(run, empty, arguments):
    with pytest.raises(SystemExit):
        run("run", *arguments, "--source", empty)
