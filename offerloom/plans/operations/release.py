"""Pre-release data quality checks on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.rules import alias_columns
from offerloom.functions.text import extract_account_id, is_valid_recipient_id
from offerloom.operators.joins import union_by_name
from offerloom.operators.summaries import frequencies
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.tables import output_table
from offerloom.sources.warehouse import read_table

# The account ID column of each table.
ID_COLUMNS = {
    "account_card": ACCOUNT_ID,
    "account_details": ACCOUNT_ID,
    "account_eligibility": ACCOUNT_ID,
    "card_txn": ACCOUNT_ID,
    "mobile_wallet": ACCOUNT_ID,
    "account_link": "account_number",
    "service_case": "long_account",
    "propensity_score": ACCOUNT_ID,
    "email_event": CUSTOMER_ID,
    "contact_history": CUSTOMER_ID,
    "campaign_attribute": CUSTOMER_ID,
}
# Tables whose rows are duplicates if and only if they share the same serial key.
SERIAL_KEY_COLUMNS = {"card_txn": "txn_id"}


def _select_ids(df: DataFrame, table_name: str) -> DataFrame:
    id_column = ID_COLUMNS[table_name]
    account_id = (
        extract_account_id(id_column)
        if id_column == "long_account"
        else F.col(id_column)
    )
    return df.select(F.lit(table_name).alias("table_name"), account_id.alias("id"))


def _count_distinct_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Return partial counts in the `different` column that sum to the table's distinct row count."""
    if table_name in SERIAL_KEY_COLUMNS:
        # Pack each range of 64 consecutive keys into one bitmask row to reduce shuffle size.
        key_column = SERIAL_KEY_COLUMNS[table_name]
        bitmask = F.expr(f"bit_or(shiftleft(1L, int({key_column} & 63)))")
        counts_df = df.groupBy(F.shiftright(key_column, 6)).agg(
            F.bit_count(bitmask).alias("different")
        )
    else:
        counts_df = df.distinct().withColumn("different", F.lit(1))
    return counts_df.select(F.lit(table_name).alias("table_name"), "different")


def release_checks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return counts of null IDs, IDs with no matching account and duplicate rows per source table.

    These issues are reported without failing the job. A missing column or a wrong type raises `SchemaMismatchError`.
    """
    tables = {
        table_name: read_table(spark, source, table_name) for table_name in ID_COLUMNS
    }
    accounts_df = tables["account_details"].select(
        *alias_columns(id=ACCOUNT_ID, known="true")
    )
    id_counts_df = frequencies(
        union_by_name(_select_ids(df, table_name) for table_name, df in tables.items()),
        "table_name",
        "id",
    )
    distinct_count_dfs = [
        _count_distinct_rows(df, table_name) for table_name, df in tables.items()
    ]
    table_names_df = spark.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    metrics = {
        "row_count": F.col("n"),
        "null_ids": F.when(F.isnull("id"), F.col("n")),
        "test_ids": F.when(~is_valid_recipient_id("id"), F.col("n")),
        "unknown_ids": F.when(
            is_valid_recipient_id("id") & F.isnull("known"), F.col("n")
        ),
        "repeated_rows": F.coalesce("n", -F.col("different")),
    }
    results_df = (
        union_by_name(
            [
                id_counts_df.join(accounts_df, "id", "left"),
                *distinct_count_dfs,
                table_names_df,
            ]
        )
        .groupBy("table_name")
        .agg(*[F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()])
        .withColumn("passed", F.expr("null_ids + unknown_ids + repeated_rows = 0"))
    )
    return output_table(spark, target, "release_checks").replace(results_df)
