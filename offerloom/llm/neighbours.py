"""Approximate nearest neighbour search by inner product over a sharded graph index.

Rows are hash-partitioned by id, so a frequent vector does not skew any one shard. One task builds each
shard's graph. Query blocks are then searched against every shard, and each query's top results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.batches import Batches, iter_rows, lengths_to_offsets, rank_in_run
from offerloom.llm.frames import stored
from offerloom.llm.neighbour_graph import Graph, GraphSettings, build_graph
from offerloom.operators.joins import broadcast_if_small

SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
SEARCH_BEAM = 128


@dataclass(frozen=True)
class _Shard:
    """An index shard. Duplicate vectors share a node; node i's sorted row ids are `ids[offsets[i]:offsets[i + 1]]`."""

    vectors: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    graph: Graph

    @classmethod
    def of(cls, row: Mapping) -> _Shard:
        vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dimensions"])
        counts, edges, entries = (
            np.frombuffer(row[name], np.int32)
            for name in ("copies", "edges", "entries")
        )
        graph = Graph(
            edges.astype(np.int64).reshape(len(vectors) + 1, -1),
            entries.astype(np.int64),
        )
        return cls(
            vectors,
            lengths_to_offsets(counts),
            np.frombuffer(row["ids"], np.int64),
            graph,
        )

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, nodes: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top `k` rows among its `nodes`, scored in double precision on the original vectors."""
        query_idx, candidate_idx = np.nonzero(nodes < len(self.vectors))
        node_ids = nodes[query_idx, candidate_idx]
        scores = np.zeros(len(query_idx))
        # Accumulate one dimension at a time so that equal vectors get identical scores in every shard.
        for query_component, vector_component in zip(
            queries.T.copy(), self.vectors.T.copy()
        ):
            scores += query_component[query_idx] * vector_component[node_ids]
        # Keep k + 1 candidates, since one may be a self-match.
        order = np.lexsort([self.ids[self.offsets[node_ids]], -scores, query_idx])
        order = order[rank_in_run(query_idx[order]) <= k]
        selected = np.repeat(
            order, np.minimum(np.diff(self.offsets)[node_ids[order]], k + 1)
        )
        query_idx = query_idx[selected]
        scores = scores[selected]
        vec_ids = self.ids[self.offsets[node_ids[selected]] + rank_in_run(selected)]
        order = np.lexsort([vec_ids, -scores, query_idx])
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        order = order[rank_in_run(query_idx[order]) < k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[order]],
                "vec_id": vec_ids[order],
                "score": scores[order],
            }
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector` and `dimensions` for valid rows, deduplicated by id."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    rows = rows.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    return (
        rows.groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
        .withColumn("dimensions", F.size(vector))
    )


def _to_numpy_arrays(rows: pa.Table) -> dict[str, np.ndarray]:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return {"ids": rows["vec_id"].to_numpy(), "vectors": vectors}


def _pack_vector_groups(
    vectors: DataFrame, rows: int, to_arrays: Callable[[pa.Table], dict], *names: str
) -> DataFrame:
    """Hash-partition vectors into groups of about `rows` rows and serialize each `to_arrays` result as one row."""

    def serialize_group(group: pa.Table) -> pa.Table:
        arrays = {name: [array.tobytes()] for name, array in to_arrays(group).items()}
        return pa.table(
            {
                "dimensions": group["dimensions"][:1],
                "shard": group["shard"][:1],
                **arrays,
            }
        )

    shard = F.pmod(
        F.xxhash64("vec_id"), F.lit(max(1, math.ceil(vectors.count() / rows)))
    )
    schema = ", ".join(
        ["dimensions int", "shard long", *(f"{name} binary" for name in names)]
    )
    return (
        _filter_valid_vectors(vectors)
        .withColumn("shard", shard)
        .groupBy("dimensions", "shard")
        .applyInArrow(serialize_group, schema)
    )


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Index each `embedding` by its `vec_id`. The result has one row per shard and can be saved as Parquet.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros or has a null or
    non-finite component. For duplicate ids, the lexicographically smallest vector is kept. Vectors of
    different dimensions are indexed separately. Other columns are ignored.
    """

    def build_shard(rows: pa.Table) -> dict[str, np.ndarray]:
        ids, matrix = _to_numpy_arrays(rows).values()
        unique_vectors, node_ids, counts = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        int_arrays = {
            "copies": counts,
            **build_graph(unique_vectors, settings)._asdict(),
        }
        arrays = {name: array.astype(np.int32) for name, array in int_arrays.items()}
        return {
            "ids": ids[np.lexsort([ids, node_ids.ravel()])],
            "vectors": unique_vectors,
            **arrays,
        }

    return stored(
        _pack_vector_groups(
            vectors,
            shard_rows,
            build_shard,
            "ids",
            "vectors",
            "copies",
            "edges",
            "entries",
        )
    )


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    get_candidates: Callable,
    block_size: int,
) -> DataFrame:
    """Return each query's top `k` rows among the nodes from `get_candidates(shard, query_vectors)` in all shards."""
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_partition(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            if row["edges"] is not None:
                shard = _Shard.of(row)
            else:
                matrix = np.frombuffer(row["vectors"]).reshape(-1, row["dimensions"])
                yield shard.best(
                    np.frombuffer(row["ids"], np.int64),
                    matrix,
                    get_candidates(shard, matrix),
                    k,
                )

    query_blocks = stored(
        _pack_vector_groups(
            queries, block_size, _to_numpy_arrays, "ids", "vectors"
        ).drop("shard")
    )
    shard_queries = query_blocks.join(
        broadcast_if_small(index.select("dimensions", "shard")), "dimensions"
    )
    # Sort each shard's graph ahead of its query blocks, which are then processed one at a time.
    search_input = index.unionByName(
        shard_queries, allowMissingColumns=True
    ).repartition("dimensions", "shard")
    search_input = search_input.sortWithinPartitions(
        "dimensions", "shard", F.isnull("edges")
    )
    shard_results = search_input.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def search(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = SEARCH_BEAM
) -> DataFrame:
    """Return each query's approximate top `k` neighbours: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Queries are validated and deduplicated as in `build_index`. Self-matches by id and vectors of other
    dimensions are excluded. Ties go to the smaller id. A query with fewer than `k` candidates returns
    them all, and one with none returns no rows. A larger `beam_width` improves recall.
    """

    def search_graph(shard: _Shard, matrix: np.ndarray) -> np.ndarray:
        return shard.graph.search(shard.vectors, matrix, max(beam_width, k + 1))

    return _search_top_k(index, queries, k, search_graph, BLOCK_QUERIES)


def exact_search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run the brute-force equivalent of `search`, scoring every query against every row in blocks."""

    def get_all_nodes(shard: _Shard, matrix: np.ndarray) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(shard.vectors)), (len(matrix), len(shard.vectors))
        )

    return _search_top_k(index, queries, k, get_all_nodes, BLOCK_QUERIES // 16)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `approximate`, or 1 if `exact` is empty."""
    hits = exact.join(
        approximate.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("nvl(avg(nvl(hit, 0)), 1D)").first()[0]
