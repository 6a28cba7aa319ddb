"""Identity resolution: group the accounts of one person that are transitively linked by IDs from two systems.

The groups are connected components, found by randomised contraction (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). The number of iterations is logarithmic in the
length of the longest path, and each iteration processes fewer edges than the previous one.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.operators.joins import skew_join, union_by_name
from offerloom.sources.scratch import materialize


def replace_with_root(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in `column` using a `node` to `root` mapping, leaving unmapped values unchanged."""
    joined = skew_join(df, mapping.toDF(column, "_root"), [column], "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _contract_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by a hash seeded with `iteration`.

    A leaf node takes its neighbour's root instead, so a star of any size contracts in one iteration.
    """

    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), column).alias("ticket"),
            F.col(column).alias("node"),
        )

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_node = F.min(F.least(sort_key("node"), sort_key("neighbour")))["node"]
    lookup_node = F.when(F.count("*") == 1, F.min("neighbour")).otherwise(F.col("node"))
    candidates = adjacency.groupBy("node").agg(
        min_node.alias("root"), lookup_node.alias("guide")
    )
    return skew_join(
        candidates.drop("root"),
        candidates.selectExpr("node AS guide", "root"),
        ["guide"],
    ).select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` connected to another node and the `root` of its component."""
    mappings = []
    for iteration in itertools.count():
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        mappings.append(materialize(_contract_edges(edges, iteration)))
        edges = replace_with_root(
            replace_with_root(edges, "a", mappings[-1]), "b", mappings[-1]
        )
    roots = edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = replace_with_root(mapping, "root", roots)
    return roots


def with_identity_group(
    df: DataFrame, key: str, first_id: str, second_id: str, into: str
) -> DataFrame:
    """Return each row's `key` and, in column `into`, a label shared by all rows transitively linked by ID.

    Null and empty IDs never match, and IDs only match within the same column.
    """

    def node_id(prefix: str, column: str) -> Column:
        return F.concat(F.lit(prefix), F.nullif(column, F.lit("")))

    ids = df.select(
        key, node_id("1:", first_id).alias("a"), node_id("2:", second_id).alias("b")
    )
    edges = ids.select("a", "b").dropna()
    # Nearly every second ID maps to a single first ID, so substituting it up front removes most edges.
    second_to_first = materialize(edges.groupBy("b").agg(F.min("a").alias("a")))
    roots = connected_components(replace_with_root(edges, "b", second_to_first))
    resolved_by_second_id = replace_with_root(
        ids.filter("a IS NULL"), "b", second_to_first
    )
    resolved_ids = union_by_name([ids.filter("a IS NOT NULL"), resolved_by_second_id])
    labelled = resolved_ids.select(
        key, F.coalesce("a", "b", F.concat(F.lit("0:"), key)).alias(into)
    )
    return materialize(replace_with_root(labelled, into, roots))
