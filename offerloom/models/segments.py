"""K-means segmentation of accounts by their share of purchases in each merchant group."""

from __future__ import annotations

import functools

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.rules import alias_columns
from offerloom.operators.joins import broadcast_if_small, skew_join
from offerloom.operators.ordering import with_row_number
from offerloom.operators.sampling import DEFAULT_SEED
from offerloom.operators.spend import PurchaseFilter, deduplicate_transactions
from offerloom.operators.summaries import frequencies
from offerloom.session import run_concurrently
from offerloom.sources.schemas import ACCOUNT_ID
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import output_table
from offerloom.sources.warehouse import read_table

ACCOUNTS_PER_TASK = 50_000
KMEANS_RUNS = 3


def _compute_purchase_shares(transactions: DataFrame, min_purchases: int) -> DataFrame:
    """Compute each account's `share` of its total `purchases` for every merchant group it purchased in."""
    purchases = deduplicate_transactions(
        PurchaseFilter().of(transactions).filter("mcc_group IS NOT NULL"), "mcc_group"
    )
    counts = frequencies(purchases, ACCOUNT_ID, "mcc_group")
    totals = (
        counts.groupBy(ACCOUNT_ID)
        .agg(F.sum("n").alias("purchases"))
        .filter(F.col("purchases") >= min_purchases)
    )
    return skew_join(counts, totals, [ACCOUNT_ID]).selectExpr(
        ACCOUNT_ID, "purchases", "mcc_group", "n / purchases AS share"
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Assemble each account's shares into a sparse `features` vector with one dimension per merchant group."""
    group_index = with_row_number(
        shares.select("mcc_group").distinct(), ["mcc_group"], size_into="groups"
    )
    entries = F.expr(
        "sort_array(collect_list(struct(int(position - 1) AS index, share)))"
    ).alias("entries")
    # This struct matches Spark's storage format for sparse vectors, which avoids a UDF.
    vector_expr = "struct(0Y AS type, int(groups) AS size, entries.index AS indices, entries.share AS values) AS features"
    vectors = (
        skew_join(shares, group_index, ["mcc_group"])
        .groupBy(ACCOUNT_ID, "groups")
        .agg(entries)
        .selectExpr(ACCOUNT_ID, vector_expr)
    )
    return materialize(
        vectors, vectors.select(ACCOUNT_ID).schema.add("features", VectorUDT())
    )


def _cluster_accounts(vectors: DataFrame, segments: int, seed: int) -> DataFrame:
    """Assign each account a `segment` using the best of several k-means runs, to guard against poor local optima."""
    num_accounts = vectors.count()
    if not num_accounts:
        return vectors.select(ACCOUNT_ID, F.lit(0).alias("segment"))
    # Initial centroids are sampled by row position, so partitioning and sort order must be deterministic.
    num_partitions = min(
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_accounts // ACCOUNTS_PER_TASK + 1,
    )
    train_df = (
        vectors.repartition(num_partitions, ACCOUNT_ID)
        .sortWithinPartitions(ACCOUNT_ID)
        .persist()
    )
    # Spark's block solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=segments,
            seed=seed + run,
            initSteps=segments,
            maxIter=100,
            solver="row",
            predictionCol="segment",
        )
        for run in range(KMEANS_RUNS)
    ]
    try:
        models = run_concurrently(
            vectors.sparkSession,
            *[functools.partial(estimator.fit, train_df) for estimator in estimators],
        )
        # Round the cost so floating-point noise does not break ties between equivalent solutions.
        best_model = min(
            models,
            key=lambda model: round(model.summary.trainingCost / num_accounts, 9),
        )
        return materialize(best_model.transform(train_df).drop("features"))
    finally:
        train_df.unpersist()


def spender_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    segments: int = 4,
    min_purchases: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster accounts by merchant group mix; `distance` is the squared distance to the segment centroid.

    Each segment's size and mean share per group it purchases in are written to `spender_segment_profiles`.
    """
    shares = materialize(
        _compute_purchase_shares(read_table(spark, source, "card_txn"), min_purchases)
    )
    assignments = _cluster_accounts(_build_feature_vectors(shares), segments, seed)
    segment_shares = skew_join(shares, assignments, [ACCOUNT_ID])
    profile_keys = ["segment", "mcc_group"]
    segment_sizes = broadcast_if_small(
        frequencies(assignments, "segment", into="accounts")
    )
    share_totals = (
        segment_shares.groupBy(*profile_keys)
        .agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment")
    )
    centroids = output_table(spark, target, "spender_segment_profiles").replace(
        share_totals.selectExpr(
            *profile_keys, "accounts", "total / accounts AS mean_share"
        )
    )
    # Each group an account never purchases in adds its squared mean share to the distance. Compute that
    # sum as the centroid's squared norm minus the terms for the account's own groups.
    squared_norms = broadcast_if_small(
        centroids.groupBy("segment").agg(
            *alias_columns(whole="sum(mean_share * mean_share)")
        )
    )
    return (
        skew_join(segment_shares, centroids, profile_keys)
        .groupBy(ACCOUNT_ID, "purchases", "segment")
        .agg(
            *alias_columns(
                apart="sum(pow(share - mean_share, 2))",
                own="sum(mean_share * mean_share)",
            )
        )
        .join(squared_norms, "segment")
        .selectExpr(
            ACCOUNT_ID,
            "purchases",
            "segment",
            "apart + greatest(whole - own, 0) AS distance",
        )
    )
