"""Count greedy WordPiece tokens in linear time without materializing them.

The automaton is LinMaxMatch from Song et al., "Fast WordPiece tokenization" (2021). The paper
stores the tokens to emit when following a failure link; this version stores only their count.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Collection
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerloom.llm.batches import Batches, slice_batches, split_words
from offerloom.llm.expressions import document_id, sanitize_text

# The two trie roots, and the sentinel for a node with no failure link.
WORD_START, INSIDE_WORD, DEAD_END = 0, 1, -1


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, as UTF-8 bytes."""

    initial: Collection[bytes]
    continuing: Collection[bytes]


def read_vocabulary(path: str) -> Vocabulary:
    """Read byte-level ranks (".tiktoken") or a WordPiece vocabulary (one piece per line, "##" for continuations).

    Byte-level pieces with a leading space are word-initial. So is every single byte, so no word is unknown.
    """
    lines = Path(path).read_bytes().splitlines()
    if Path(path).suffix != ".tiktoken":
        continuations = {line for line in lines if line.startswith(b"##")}
        return Vocabulary(
            set(lines) - continuations,
            {line.removeprefix(b"##") for line in continuations},
        )
    pieces = {base64.b64decode(line.split()[0]) for line in lines if line}
    space_prefixed = {piece for piece in pieces if piece.startswith(b" ")}
    return Vocabulary(
        {piece[1:] for piece in space_prefixed}
        | {piece for piece in pieces if len(piece) == 1},
        pieces - space_prefixed,
    )


class LongestMatchAutomaton(NamedTuple):
    """A vocabulary compiled into byte tries. `edges` maps 256 * node + byte to the next node.

    When no edge matches, greedy matching emits `popped[node]` tokens from the bytes consumed so far
    and resumes at the failure link `links[node]`. No byte is read twice.
    """

    edges: dict[int, int]
    links: list[int]
    popped: list[int]

    def pieces(self, word: bytes) -> int:
        """Return the number of pieces in a non-empty word, or 0 if greedy matching cannot tokenize it."""
        edges, failure_links, pop_counts = self
        node, num_tokens = WORD_START, 0
        for byte in word:
            while (next_node := edges.get(256 * node + byte)) is None:
                node, num_tokens = failure_links[node], num_tokens + pop_counts[node]
                if node == DEAD_END:
                    return 0
            node = next_node
        while node not in (INSIDE_WORD, DEAD_END):
            node, num_tokens = failure_links[node], num_tokens + pop_counts[node]
        return num_tokens if node == INSIDE_WORD else 0


def build_automaton(vocabulary: Vocabulary) -> LongestMatchAutomaton:
    children: list[dict[int, int]] = [{}, {}]
    terminal_nodes = set()
    for root, pieces in (
        (WORD_START, vocabulary.initial),
        (INSIDE_WORD, vocabulary.continuing),
    ):
        for piece in pieces:
            node = root
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

    failure_links = [DEAD_END] * len(children)
    pop_counts = [0] * len(children)
    # Failure links point to shallower nodes, so traverse both tries in a single breadth-first pass.
    queue = deque([WORD_START, INSIDE_WORD])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = INSIDE_WORD, 1
                continue
            fallback = failure_links[parent]
            num_tokens = pop_counts[parent]
            while fallback != DEAD_END and byte not in children[fallback]:
                fallback, num_tokens = (
                    failure_links[fallback],
                    num_tokens + pop_counts[fallback],
                )
            if fallback != DEAD_END:
                failure_links[node], pop_counts[node] = (
                    children[fallback][byte],
                    num_tokens,
                )
    edges = {
        256 * parent + byte: node
        for parent, transitions in enumerate(children)
        for byte, node in transitions.items()
    }
    return LongestMatchAutomaton(edges, failure_links, pop_counts)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id` with the `n_words`, `n_tokens` and `n_unknown` counts for its full `text`.

    Words are split on ASCII whitespace and have no length limit. A word that greedy matching cannot
    tokenize is unknown and counts as one token. Null and empty texts yield 0, duplicate rows are
    preserved, and other columns are dropped. No shuffle is needed; the broadcast automaton has at
    most one node per byte of the vocabulary.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        tuple(build_automaton(vocabulary))
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            automaton = LongestMatchAutomaton(*broadcast_automaton.value)
            words = split_words(batch["text"])
            distinct_words = words.distinct.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            piece_counts = np.fromiter(
                map(automaton.pieces, distinct_words), np.int64, len(distinct_words)
            )
            counts = [
                np.diff(words.offsets),
                words.totals(np.maximum(piece_counts, 1)),
                words.totals(piece_counts == 0),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *counts],
                ["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    texts = docs.select(document_id(), sanitize_text().alias("text"))
    return texts.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )
