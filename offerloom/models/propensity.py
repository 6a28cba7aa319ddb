"""The four spend propensity scores used to segment audiences."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import add_months, as_date, month_label
from offerloom.functions.money import coalesce_zero
from offerloom.functions.rules import first_match
from offerloom.models.classifier import fit_classifier, with_probabilities
from offerloom.models.features import (
    ACCOUNT_FEATURES,
    ACTIVITY_FEATURES,
    TREND_FEATURES,
    aggregate_purchase_history,
    with_cutoff_date,
    with_history,
)
from offerloom.sources.schemas import ACCOUNT_ID
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import output_folder, stored_table
from offerloom.sources.warehouse import read_tables

CLASSES = ("no", "less", "more_under_500", "more_over_500")
LARGE_INCREASE_THRESHOLD = 500
HORIZON_MONTHS = 3
FEATURES = (*ACCOUNT_FEATURES, *ACTIVITY_FEATURES, *TREND_FEATURES)
REG_PARAM = 0.002


def _build_examples(
    cards: DataFrame, transactions: DataFrame, cutoffs: dict[str, date]
) -> DataFrame:
    """Build a labelled example with purchase history for each account at every cutoff after its open date."""
    account_cutoffs = cards.select(
        ACCOUNT_ID,
        "crm_product",
        "open_dt",
        F.explode(F.lit(list(cutoffs))).alias("cut"),
    )
    accounts = with_cutoff_date(account_cutoffs, cutoffs).filter("open_dt < cut_day")
    increase = F.col("later_spend") - F.col("quarter_spend")
    outcome = first_match(
        enumerate(
            [
                coalesce_zero("later_spend") == 0,
                increase <= 0,
                increase <= LARGE_INCREASE_THRESHOLD,
                increase > LARGE_INCREASE_THRESHOLD,
            ]
        )
    )
    history = aggregate_purchase_history(transactions, cutoffs, HORIZON_MONTHS)
    return with_history(accounts, history).withColumn("outcome", outcome)


def spend_propensity_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    cut: date | str = date(2023, 10, 1),
) -> DataFrame:
    """Predict each account's spend class probabilities for the quarter starting at `cut`.

    The classes are no spend, no increase, a small increase and a large increase. The model is trained
    on the previous quarter, saved under `spend_propensity_models` and reloaded for scoring. The scores
    overwrite that month's table, along with the actual class observed so far.
    """
    cut = as_date(cut)
    target = output_folder(spark, target)
    if cut.day != 1:
        raise ValueError(
            f"scores are monthly, so the cut must be the first of a month, not {cut}"
        )
    cutoffs = {"training": add_months(cut, -HORIZON_MONTHS), "scoring": cut}
    examples = materialize(
        _build_examples(
            *read_tables(spark, source, "account_card", "card_txn"), cutoffs
        )
    )
    model_path = (
        f"{target}/spend_propensity_models/{month_label(cut)}-{uuid.uuid4().hex}"
    )
    fit_classifier(
        examples.filter("cut = 'training'"),
        FEATURES,
        "outcome",
        len(CLASSES),
        REG_PARAM,
    ).save(model_path)
    scored_df = with_probabilities(
        examples.filter("cut = 'scoring'"),
        FEATURES,
        LogisticRegressionModel.load(model_path),
        "chances",
    )
    scores = scored_df.select(
        ACCOUNT_ID,
        F.lit(month_label(cut)).alias("year_month"),
        F.lit(list(CLASSES))[F.col("outcome")].alias("actual_class"),
        *[
            F.col("chances")[index].alias(f"y_sch_{name}")
            for index, name in enumerate(CLASSES)
        ],
    )
    table = stored_table(spark, target, f"spend_propensity_{cut:%Y%m}")
    return table.replace(scores, {"model": model_path}).drop("year_month")
