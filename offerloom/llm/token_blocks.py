"""Encode a corpus as blocks of word ids. Each block is one row of about a million tokens at two bytes each.

The vocabulary is a table of arbitrary size. It is joined to each block's distinct words, which
avoids hot keys without truncating the vocabulary.
"""

from __future__ import annotations

import io
from collections.abc import Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.rules import is_true
from offerloom.llm.batches import (
    Batches,
    slice_batches,
    lengths_to_offsets,
    split_words,
)
from offerloom.llm.expressions import document_id, sanitize_text, uniform
from offerloom.llm.frames import stored, stored_briefly, with_total_before

BLOCK_BYTES = 8 * 2**20
# End-of-text token. It cannot collide with a word because words are never empty.
END_TOKEN = ""


def pack(values: np.ndarray) -> bytes:
    """Compress an array of non-negative integers. Each row is split into byte planes, least significant first."""
    downcast = values.astype(
        np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<"), order="C"
    )
    packed = io.BytesIO()
    packed.write(bytes([downcast.itemsize]))
    with zstandard.ZstdCompressor(1).stream_writer(
        packed, downcast.nbytes, closefd=False
    ) as writer:
        for row in np.atleast_2d(downcast):
            for plane in row.view(np.uint8).reshape(-1, downcast.itemsize).T:
                writer.write(plane.tobytes())
                writer.flush(zstandard.FLUSH_BLOCK)
    return packed.getvalue()


def unpack(packed: bytes, num_rows: int = 1, dtype: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        num_rows, packed[0], -1
    )
    values = planes[:, 0].astype(dtype)
    for byte in range(1, packed[0]):
        values |= planes[:, byte].astype(dtype) << 8 * byte
    return values


class TokenBlock(NamedTuple):
    """The concatenated tokens `ids[codes]` of several documents, with per-document lengths and training flags.

    `ids` is sorted, so codes preserve id order while being small enough to pack an n-gram into one integer.
    """

    ids: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    learn: np.ndarray

    @classmethod
    def of(cls, row: Mapping[str, Any]) -> TokenBlock:
        ids, inverse = np.unique(unpack(row["ids"])[0], return_inverse=True)
        codes = inverse.astype(np.int32).take(unpack(row["codes"], dtype=np.int32)[0])
        return cls(
            ids, codes, np.array(row["lengths"], np.int64), np.array(row["learn"], bool)
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Return the codes of the n-gram starting just before each token. `END_TOKEN` pads both ends of a document."""
        positions = np.arange(len(self.codes))
        end_positions = np.repeat(np.cumsum(self.lengths) - 1, self.lengths)
        return np.stack(
            [
                self.codes.take(np.minimum(positions + shift, end_positions))
                for shift in range(-1, order - 1)
            ]
        )


class Frequencies(NamedTuple):
    """Run-length encoded counts by word id. Ids are ordered by descending count, so each distinct count is one run.

    A corpus of N tokens has at most sqrt(2 N) distinct counts: six million for 100 TB of text.
    """

    counts: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame) -> Frequencies:
        table = (
            word_counts.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        return cls(
            np.append(table["count"].to_numpy(), 0),
            lengths_to_offsets(table["words"].to_numpy()),
        )

    @property
    def words(self) -> int:
        """The vocabulary size, which is also the id for out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        return int(self.counts[:-1] @ np.diff(self.first_ids))

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


def word_blocks(
    docs: DataFrame, learn: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Dictionary-encode `docs` into blocks. `codes` index the block's `words`, and `counts` cover only `learn` rows."""

    def encode_blocks(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", max_bytes=block_bytes):
            tokenized = split_words(pc.ascii_lower(batch["text"]))
            words = pa.concat_arrays(
                [tokenized.distinct.cast(pa.string()), pa.array([END_TOKEN])]
            )
            codes = np.insert(tokenized.codes, tokenized.offsets[1:], len(words) - 1)
            lengths = np.diff(tokenized.offsets) + 1
            training_codes = codes[
                np.repeat(batch["learn"].to_numpy(zero_copy_only=False), lengths)
            ]
            # Assign small codes to frequent words so the high bytes are mostly zero.
            order = np.argsort(-np.bincount(codes))
            list_columns = {
                "doc_ids": batch["doc_id"],
                "learn": batch["learn"],
                "lengths": pa.array(lengths),
                "words": words.take(order),
                "counts": pa.array(
                    np.bincount(training_codes, minlength=len(words))[order]
                ),
            }
            row = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch({**row, "codes": [pack(np.argsort(order)[codes])]})

    texts = docs.select(
        document_id(), is_true(learn).alias("learn"), sanitize_text().alias("text")
    )
    doc_fields = "doc_ids array<long>, learn array<boolean>, lengths array<long>"
    blocks = texts.mapInArrow(
        encode_blocks,
        f"{doc_fields}, words array<string>, counts array<long>, codes binary",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def count_words(blocks: DataFrame) -> tuple[DataFrame, Frequencies]:
    """Build the training vocabulary: each `word` with its exact `count` and a zero-based `id`, most frequent first."""
    block_counts = (
        blocks.select(F.inline(F.arrays_zip("words", "counts")))
        .toDF("word", "count")
        .filter("count > 0")
    )
    with stored_briefly(
        block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    ) as word_counts:
        frequencies = Frequencies.of(word_counts)
        first_ids = blocks.sparkSession.createDataFrame(
            pa.table(list(frequencies), ["count", "first_id"])
        )
        ranked = with_total_before(
            word_counts, "rank", ticket=uniform("word"), within=["count"], ties=["word"]
        )
        vocabulary = ranked.join(F.broadcast(first_ids), "count").selectExpr(
            "word", "count", "first_id + rank AS id"
        )
        return stored(vocabulary), frequencies


def with_word_ids(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Replace each block's words with their vocabulary `ids`. `blocks` must already be materialized."""

    def attach_ids(block: pa.Table, known_words: pa.Table) -> pa.Table:
        ids = np.full(block["distinct"][0].as_py(), unknown_id)
        ids[known_words["code"].to_numpy()] = known_words["id"].to_numpy()
        return block.drop_columns("distinct").append_column(
            "ids", pa.array([pack(ids)])
        )

    block_words = blocks.select(
        F.col("block").alias("home"), F.posexplode("words").alias("code", "word")
    )
    known_words = block_words.join(vocabulary, "word").select("home", "code", "id")
    payloads = blocks.withColumn("distinct", F.size("words")).drop("words", "counts")
    schema = payloads.drop("distinct").schema.toNullable().add("ids", "binary")
    return (
        payloads.groupBy("block")
        .cogroup(known_words.groupBy("home"))
        .applyInArrow(attach_ids, schema)
    )
