"""Per-shard approximate nearest neighbour graph, with batched construction and search.

Implements the Vamana graph of Subramanya et al., "DiskANN" (2019), inserting nodes in batches of growing size
as in Manohar et al., "ParlayANN" (2024). Edges are selected by distance after inverting the vectors in the unit
sphere, which makes the graph suitable for inner product search (Zhou et al., "Möbius transformation for fast
inner product search on graph", 2019).

The node id equal to the number of nodes is a sentinel meaning "no edge".
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offerloom.llm.batches import rank_in_run

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 16


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters. Nodes hold up to 1.5 * `degree` edges and are pruned to `degree`; `alpha` relaxes pruning."""

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2

    def __post_init__(self) -> None:
        if self.degree < 2 or self.build_beam < 1 or self.alpha < 1:
            raise ValueError(
                "degree must be at least 2, and build_beam and alpha at least 1"
            )


class Graph(NamedTuple):
    """Adjacency lists in `edges`, one row per node plus a sentinel row. Every node is reachable from `entries`."""

    edges: np.ndarray
    entries: np.ndarray

    def search(
        self, vectors: np.ndarray, queries: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Return each query's top `beam_width` nodes by inner product, among those visited by beam search."""
        unit_vectors, norms = _normalize_vectors(vectors)
        points = _append_padding_row(unit_vectors * norms[:, None])
        zero_offsets = np.zeros(len(vectors) + 1, np.float32)
        unit_queries = _normalize_vectors(queries)[0].astype(np.float32)
        batches = [
            unit_queries[start : start + _BATCH_SIZE]
            for start in range(0, len(unit_queries), _BATCH_SIZE)
        ]
        return np.concatenate(
            [
                _beam_search(self, points, zero_offsets, batch, beam_width)[0]
                for batch in batches
            ]
        )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and norms relative to the median norm, clipped so that their squares fit in float32."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None]
    norms = np.linalg.norm(scaled, axis=1)
    log_norms = np.log10(max_abs) + np.log10(norms)
    return scaled / norms[:, None], 10.0 ** np.clip(
        log_norms - np.median(log_norms), -9, 9
    )


def _append_padding_row(points: np.ndarray) -> np.ndarray:
    return np.vstack([points, np.zeros(points.shape[1])]).astype(np.float32)


def _beam_search(
    graph: Graph,
    points: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise offsets[x] - dot(query, points[x]). Return each query's final beam and expanded nodes.

    Each beam entry is packed into one sortable integer: cost bits, then node id, then an expanded flag.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(queries))
    empty_slot = (2**31 - 1) << 32 | sentinel << 1 | 1
    visited = np.zeros((len(queries), sentinel + 1), bool)
    visited[:, sentinel] = True
    beam = np.full((len(queries), beam_width), empty_slot)
    expanded = []
    nodes = np.broadcast_to(graph.entries, (len(queries), len(graph.entries)))
    products = queries @ points[graph.entries].T
    while True:
        bits = (offsets[nodes] - products).view(np.int32).astype(np.int64)
        candidates = np.where(
            visited[rows[:, None], nodes],
            empty_slot,
            (bits ^ (bits >> 31 & 2**31 - 1)) << 32 | nodes << 1,
        )
        visited[rows[:, None], nodes] = True
        beam = np.sort(np.hstack([beam, candidates]))[:, :beam_width]
        best_idx = (beam & 1).argmin(axis=1)
        selected = beam[rows, best_idx]
        if (selected & 1).all():
            return (beam & 2**32 - 1) >> 1, np.column_stack(expanded)
        beam[rows, best_idx] |= 1
        expanded.append(np.where(selected & 1, sentinel, (selected & 2**32 - 1) >> 1))
        nodes = graph.edges[expanded[-1]]
        products = (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates close to an already selected neighbour.

    Candidates closer to the node than to any selected neighbour take priority. Remaining slots go to
    candidates that are at most `alpha` times as far from the node as from any selected neighbour.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(nodes))
    deltas = points.take(candidates, axis=0) - points[nodes, None]
    products = deltas @ deltas.transpose(0, 2, 1)
    node_dist_sq = products.diagonal(axis1=1, axis2=2).copy()
    selected_dist_sq = np.where(
        (candidates == sentinel) | (candidates == nodes[:, None]), -1, np.inf
    ).astype(np.float32)
    edges = np.full((len(nodes), settings.degree), sentinel)
    for slot in range(settings.degree):
        strict = selected_dist_sq >= node_dist_sq
        relaxed = settings.alpha**2 * selected_dist_sq >= node_dist_sq
        eligible = np.where(strict.any(axis=1, keepdims=True), strict, relaxed)
        nearest = np.where(eligible, node_dist_sq, np.inf).argmin(axis=1)
        edges[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], sentinel
        )
        selected_dist_sq = np.minimum(
            selected_dist_sq,
            node_dist_sq
            + node_dist_sq[rows, nearest, None]
            - 2 * products[rows, nearest],
        )
        selected_dist_sq[rows, nearest] = -1
    return edges


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add edges back to the new `nodes` from their neighbours, first pruning any neighbour whose edge list is full."""
    sentinel = len(points) - 1
    targets = edges[nodes].ravel()
    sources = np.repeat(nodes, edges.shape[1])
    order = np.argsort(targets, kind="stable")[: np.count_nonzero(targets != sentinel)]
    targets, sources = targets[order], sources[order]
    while len(targets):
        slots = (edges[targets] != sentinel).sum(axis=1) + rank_in_run(targets)
        fits = slots < edges.shape[1]
        edges[targets[fits], slots[fits]] = sources[fits]
        targets, sources = targets[~fits], sources[~fits]
        full_nodes = np.unique(targets)
        for start in range(0, len(full_nodes), _BATCH_SIZE):
            batch = full_nodes[start : start + _BATCH_SIZE]
            edges[batch, : settings.degree] = robust_prune(
                points, batch, edges[batch], settings
            )
            edges[batch, settings.degree :] = sentinel


def _ensure_reachability(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return `entries` plus an entry point for each part of the graph that pruning left unreachable."""
    visited = np.arange(len(edges)) == len(edges) - 1
    frontier = entries
    while True:
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        if visited.all():
            return entries
        frontier = np.flatnonzero(~visited)[:1]
        entries = np.append(entries, frontier)


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> Graph:
    """Build the graph deterministically. The vectors must be distinct, finite and non-zero."""
    num_nodes, (unit_vectors, norms) = len(vectors), _normalize_vectors(vectors)
    points = _append_padding_row(unit_vectors / norms[:, None])
    offsets = (points**2).sum(axis=1) / 2
    edges = np.full((num_nodes + 1, settings.degree * 3 // 2), num_nodes)
    order = np.random.default_rng(num_nodes).permutation(num_nodes)
    num_inserted = 1
    while num_inserted < num_nodes:
        nodes = order[
            num_inserted : num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE)
        ]
        partial_graph = Graph(edges, order[: min(num_inserted, _NUM_ENTRY_POINTS)])
        _, candidates = _beam_search(
            partial_graph, points, offsets, points[nodes], settings.build_beam
        )
        edges[nodes, : settings.degree] = robust_prune(
            points, nodes, candidates, settings
        )
        _add_reverse_edges(points, edges, nodes, settings)
        num_inserted += len(nodes)
    entries = np.union1d(
        order[:_NUM_ENTRY_POINTS], np.argsort(-norms, kind="stable")[:_NUM_ENTRY_POINTS]
    )
    return Graph(edges, _ensure_reachability(edges, entries))
