"""Offer activation and uplift models, trained on earlier campaigns to score the members of a new one."""

from __future__ import annotations

import functools

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.campaigns import CAMPAIGN_PERIODS, RATE_AUDIENCE
from offerloom.functions.rules import flag, alias_columns
from offerloom.models.classifier import fit_classifier, with_probabilities
from offerloom.models.features import (
    ACTIVITY_FEATURES,
    DIGITAL_FEATURES,
    aggregate_email_history,
    aggregate_purchase_history,
    with_cutoff_date,
    with_history,
)
from offerloom.operators.experiments import compare_groups, resolve_member_arms
from offerloom.operators.ordering import with_row_number
from offerloom.session import run_concurrently
from offerloom.sources.schemas import ACCOUNT_ID, CUSTOMER_ID
from offerloom.sources.scratch import materialize, output_location
from offerloom.sources.tables import output_table
from offerloom.sources.warehouse import read_table, read_tables

FEATURES = (*ACTIVITY_FEATURES, *DIGITAL_FEATURES)
REG_PARAM = 0.01


def _build_train_and_scoring_sets(
    spark: SparkSession, source: str, members: DataFrame, campaign: str
) -> list[DataFrame]:
    """Return the training and scoring sets, with features as of each campaign's start date.

    Training uses members of campaigns that ended before `campaign` began; scoring uses its own members.
    """
    start = CAMPAIGN_PERIODS[campaign].start
    cutoffs = {
        code: period.start
        for code, period in CAMPAIGN_PERIODS.items()
        if period.end < start or code == campaign
    }
    cards, transactions, events = read_tables(
        spark, source, "account_card", "card_txn", "email_event"
    )
    campaign_members = members.withColumnsRenamed(
        {"campaign_code": "cut", CUSTOMER_ID: ACCOUNT_ID}
    ).filter(F.col("cut").isin(*cutoffs))
    member_history = with_history(
        with_cutoff_date(campaign_members, cutoffs),
        aggregate_purchase_history(transactions, cutoffs).drop("later_spend"),
    )
    examples = materialize(
        with_history(member_history, aggregate_email_history(events, cutoffs))
        .join(cards.select(ACCOUNT_ID, "mobileapp_link_flag"), ACCOUNT_ID, "left")
        .withColumnRenamed(ACCOUNT_ID, CUSTOMER_ID)
    )
    return [
        examples.filter(F.col("cut") != campaign),
        examples.filter(F.col("cut") == campaign),
    ]


def offer_activation_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    campaign: str = RATE_AUDIENCE.campaign_id,
) -> DataFrame:
    """Predict each treated member's probability of activating a campaign's offer.

    Evaluation metrics against actual activations are written to `offer_activation_quality`.
    """
    target = output_location(spark, target)
    treated_df = read_table(spark, source, "campaign_attribute").filter(
        "control_group = 'N'"
    )
    members = resolve_member_arms(
        treated_df, activated=F.max(flag("offer_activated_flag = 'Y'"))
    )
    train_df, scoring_df = _build_train_and_scoring_sets(
        spark, source, members, campaign
    )
    scored_df = with_probabilities(
        scoring_df,
        FEATURES,
        fit_classifier(train_df, FEATURES, "activated", 2, REG_PARAM),
        "chances",
    )
    output_df = scored_df.select(
        CUSTOMER_ID, "activated", F.col("chances")[1].alias("probability")
    )
    predictions = output_table(spark, target, "offer_activation").replace(output_df)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="activated", numBins=0
    )
    auc = evaluator.evaluate(predictions)
    metrics = predictions.agg(
        *alias_columns(
            members="count(*)",
            activated_share="avg(activated)",
            mean_probability="avg(probability)",
            area_under_roc=F.when(F.min("activated") < F.max("activated"), auc),
        )
    )
    output_table(spark, target, "offer_activation_quality").replace(metrics)
    return predictions


def offer_uplift_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    campaign: str = RATE_AUDIENCE.campaign_id,
) -> DataFrame:
    """Predict an offer's uplift in each member's spend probability, to target those it influences.

    Separate models are trained on the treated and control members of earlier campaigns (a T-learner);
    `uplift` is the difference between their predictions. The observed lift in the upper and lower
    halves by predicted uplift is written to `offer_uplift_halves`.
    """
    target = output_location(spark, target)
    members = resolve_member_arms(
        read_table(spark, source, "campaign_attribute"),
        spent=F.max(flag("spend_or_not_flag = 'Y'")),
    )
    train_df, scoring_df = _build_train_and_scoring_sets(
        spark, source, members.filter("arm != 'unclear'"), campaign
    )
    arms = ("treated", "control")
    fit = functools.partial(
        fit_classifier, features=FEATURES, label="spent", classes=2, penalty=REG_PARAM
    )
    models = run_concurrently(
        spark,
        *[functools.partial(fit, train_df.filter(F.col("arm") == arm)) for arm in arms],
    )
    for arm, model in zip(arms, models):
        scoring_df = with_probabilities(scoring_df, FEATURES, model, f"if_{arm}")
    columns = alias_columns(
        treated=flag("arm = 'treated'"),
        spent="spent",
        uplift="if_treated[1] - if_control[1]",
    )
    predictions = output_table(spark, target, "offer_uplift").replace(
        scoring_df.select(CUSTOMER_ID, *columns)
    )
    output_table(spark, target, "offer_uplift_halves").replace(
        _lift_by_half(predictions)
    )
    return predictions


def _lift_by_half(predictions: DataFrame) -> DataFrame:
    ranked_df = with_row_number(
        predictions, [F.desc("uplift"), CUSTOMER_ID], size_into="members"
    ).select(
        *alias_columns(
            half="if(2 * position <= members, 'upper', 'lower')",
            treated="treated = 1",
            spent="spent",
        )
    )
    stats_by_half = compare_groups(ranked_df, ["half"], "spent")
    return stats_by_half.selectExpr(
        "half", "n_treated", "n_control", "lift AS observed_lift", "std_error"
    )
