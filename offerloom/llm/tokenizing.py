"""The ids that a `tokenizers` definition gives to whole texts, several times faster than text by text.

Byte-level BPE never merges across the space before a word. Texts are therefore cut there, each distinct
chunk of a batch is encoded once, and Arrow lays the ids out again. Short words in Latin script, which
are most chunks, are merged by `tiktoken` from the same vocabulary. Any other kind of tokenizer gets whole texts.
"""

from __future__ import annotations

import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from offerloom.llm.batches import lengths_to_offsets

# How byte-level BPE splits a text before it merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes with which a white-space character may begin in UTF-8.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
# Chunks that stay apart when written in a row, of characters that every version of Unicode classes alike.
_PLAIN_CHUNK_PATTERN = r"^ [!-~\x{A1}-\x{24F}]+(\n[!-~\x{A1}-\x{24F}]+)*$"
_MAX_PLAIN_CHUNK_BYTES = 100
_CHUNK_BATCH_SIZE = 1000


def extract_merge_ranks(definition: str) -> dict[bytes, int] | None:
    """The id of each token's bytes, if the tokenizer is plain byte-level BPE whose ids follow its merges."""
    parsed = json.loads(definition)
    model = parsed["model"]
    splitter = parsed.get("pre_tokenizer") or {}
    extras = [
        parsed.get("normalizer"),
        splitter.get("add_prefix_space"),
        model.get("dropout"),
    ]
    extras += [model.get("continuing_subword_prefix"), model.get("end_of_word_suffix")]
    extras += [not token["special"] for token in parsed.get("added_tokens", ())]
    kind = (model.get("type"), splitter.get("type"), splitter.get("use_regex"))
    if any(extras) or kind != ("BPE", "ByteLevel", True):
        return None
    # A printable byte stands for itself in the vocabulary, and the others for the code points from 256 on.
    hidden = [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()]
    as_bytes = dict(enumerate(hidden, 256))
    ranks = {
        token.translate(as_bytes).encode("latin-1", "replace"): rank
        for token, rank in model["vocab"].items()
    }
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    complete = len(ranks) == len(model["vocab"]) and all(
        bytes([byte]) in ranks for byte in range(256)
    )
    return (
        ranks
        if complete and all(a < b for a, b in itertools.pairwise(merged))
        else None
    )


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before each space that a word follows, without copying; and where each text's chunks begin."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]
    places = edges - edges[0]
    is_cut = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == 32)
    is_cut[spaces] = ~_MAY_BE_WHITESPACE[content[spaces + 1]]
    # No word follows the last byte of a text.
    is_cut[places - 1] = False
    is_cut[places] = True
    cuts = np.flatnonzero(is_cut) + edges[0]
    return pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), data
    ), np.searchsorted(cuts, edges)


class Encoder:
    """A tokenizer `definition` with its `merge_ranks`. The name of a special token in a text is ordinary text."""

    def __init__(self, definition: str, ranks: dict[bytes, int] | None):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._merger = None
        if ranks:
            self._merger = tiktoken.Encoding(
                "bpe",
                pat_str=BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and the last one's end."""
        if self._merger is None:
            ids, firsts = self._one_by_one(texts), slice(None)
        else:
            chunks, firsts = _split_chunks(texts)
            coded = chunks.dictionary_encode()
            distinct = coded.dictionary
            short = pc.less_equal(pc.binary_length(distinct), _MAX_PLAIN_CHUNK_BYTES)
            plain = pc.and_(
                short, pc.match_substring_regex(distinct, _PLAIN_CHUNK_PATTERN)
            ).to_numpy(zero_copy_only=False)
            both = pa.concat_arrays(
                [
                    self._at_once(distinct.filter(plain)),
                    self._one_by_one(distinct.filter(~plain)),
                ]
            )
            place = (
                np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1
            )
            ids = both.take(place[coded.indices.to_numpy()])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[firsts]

    def _at_once(self, chunks: pa.Array) -> pa.Array:
        ids = self._merger.encode_to_numpy(
            "".join(chunks.to_numpy(zero_copy_only=False)), disallowed_special=()
        )
        edges = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(pc.binary_length(chunks).to_numpy()),
        )
        return pa.LargeListArray.from_arrays(edges, ids)

    def _one_by_one(self, chunks: pa.Array) -> pa.Array:
        groups = (
            chunks.slice(first, _CHUNK_BATCH_SIZE).to_pylist()
            for first in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(group, add_special_tokens=False)
            for group in groups
        )
        return pa.array(
            [each.ids for group in encoded for each in group],
            pa.large_list(pa.uint32()),
        )
