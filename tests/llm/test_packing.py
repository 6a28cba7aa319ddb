import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    plan_best_fit,
    tokenize_pieces,
)
from offerloom.llm.queries import packed_pieces
from offerloom.session import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    random_text,
    read_sample_rows,
)
from tests.support import sorted_tuples


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def reference_best_fit(lengths, capacity):
    """Return the sorted bin fill levels from a naive best-fit decreasing packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def contiguous_bin_fills(placements):
    fills = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=120)
        )
    )
)
def test_plan_matches_best_fit_decreasing(case):
    capacity, lengths = case
    placements = [
        (
            step.first_bin + i // step.each,
            step.first_offset + i % step.each * step.length,
            step.length,
        )
        for step in plan_best_fit(Counter(lengths), capacity)
        for i in range(step.end_rank - step.first_rank)
    ]
    assert Counter(length for _, _, length in placements) == Counter(lengths)
    assert contiguous_bin_fills(placements) == reference_best_fit(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    plan = plan_best_fit(
        {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
    )
    assert len(plan) < 4 * 2048


def test_sample_packing_matches_sequential_reference(spark, sample, ids_of):
    expected = []
    for row in read_sample_rows(sample):
        token_ids = ids_of(row["text"])
        first_length = (len(token_ids) - 1) % 2048 + 1
        for piece, chunk in enumerate(
            np.split(token_ids, range(first_length, len(token_ids), 2048))
        ):
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    piece and first_length + 2048 * (piece - 1),
                    len(chunk),
                    zlib.crc32(chunk),
                )
            )
    packed_table = packed_pieces(spark, sample).toArrow()
    assert sorted(
        sorted_tuples(packed_table, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == sorted(expected)
    fills = contiguous_bin_fills(
        sorted_tuples(packed_table, "sequence_id", "offset", "length")
    )
    assert fills == reference_best_fit([piece[3] for piece in expected], 2048)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_file, ids_of):
    long_text = random_text(1, 60_000).replace("1 ", "1  \n ").replace("2 ", "2's ")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "a <|endoftext|> b", " a" * 63]),
        (None, "no id"),
    ]
    packed_df = pack_best_fit(
        tokenize_pieces(documents(spark, rows), tokenizer_file, 0, 64), 64
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(bytes)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        restored[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert restored == {doc_id: ids_of(text).tobytes() for doc_id, text in rows}
    assert packed_df.filter("doc_id = 8").count() == 1


def test_packs_all_duplicate_pieces_regardless_of_partitioning(spark):
    rows = [(1, 3, 99)] * 50 + [(n, n % 10 + 1, 99) for n in range(90)]
    pieces_df = make_dataframe(
        spark, rows, doc_id=pa.int64(), length=pa.int64(), offset=pa.int64()
    )
    placements = sorted_tuples(
        pack_best_fit(pieces_df, 10), "sequence_id", "offset", "length", "doc_id"
    )
    assert contiguous_bin_fills(
        placement[:3] for placement in placements
    ) == reference_best_fit([row[1] for row in rows], 10)
    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            sorted_tuples(
                pack_best_fit(pieces_df.repartition(5), 10),
                "sequence_id",
                "offset",
                "length",
                "doc_id",
            )
            == placements
        )


def test_skewed_pieces_are_distributed_across_tasks(spark, largest_slices):
    rows = [(None, 3)] * 1000 + [(n, n % 10 + 1) for n in range(2000)]
    packed_table = pack_best_fit(
        make_dataframe(spark, rows, doc_id=pa.int64(), length=pa.int64()), 10
    ).toArrow()
    assert (
        Counter(sorted_tuples(packed_table, "doc_id", "length")) == Counter(rows)
        and max(largest_slices) < 60
    )
    fills = contiguous_bin_fills(
        sorted_tuples(packed_table, "sequence_id", "offset", "length")
    )
    assert fills == reference_best_fit([length for _, length in rows], 10)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(make_dataframe(spark, [(length,)], length=pa.int64()), 10)


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        pack_best_fit(
            tokenize_pieces(documents(spark, []), tokenizer_file, 0)
        ).collect()
        == []
    )
