"""Text scoring with a distributed n-gram language model trained on a whole corpus.

The model is sharded by an n-gram's first word. N-grams that start with one of the most frequent words are
salted across all shards by their second word, so a single trie traversal in one shard still resolves every
prefix. Token blocks send each shard their distinct n-grams, packed, and get a few bytes back per n-gram.

Tokens are the words of a text, with ASCII letters lowercased, followed by one end token.
"""

from __future__ import annotations

import itertools
import json
import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm.batches import (
    Batches,
    iter_rows,
    lengths_to_offsets,
    run_starts,
    splitmix64,
)
from offerloom.llm.frames import get_shuffle_partitions, stored, stored_briefly
from offerloom.llm.ngram_trie import (
    PROBABILITIES,
    Trie,
    build_levels,
    quantise,
    write_trie,
)
from offerloom.llm.token_blocks import (
    TokenBlock,
    Frequencies,
    count_words,
    pack,
    unpack,
    with_word_ids,
    word_blocks,
)
from offerloom.sources.files import Files
from offerloom.sources.scratch import output_location

# Absolute discounts for bigram and trigram counts. A trigram seen once is discounted to zero and needs no storage.
DISCOUNTS = (0.75, 1.0)
SHARD_TOKENS = 1_500_000
MAX_SALTED_WORDS = 2**20

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class ShardLayout:
    """Mapping of n-grams to shards. Words with an id below `spread_words` are salted across all `shards`."""

    folder: str
    discounts: Sequence[float]
    shards: int
    spread_words: int

    @property
    def order(self) -> int:
        return len(self.discounts) + 1

    def file(self, shard: int) -> str:
        return f"{self.folder}/shards/{shard:08d}.arrow"

    def route(self, ids: np.ndarray, ngrams: np.ndarray) -> list[np.ndarray]:
        """Prepend a row of shard ids to `ngrams`, whose entries are indices into `ids`."""
        is_salted = ngrams[0] < np.searchsorted(ids, self.spread_words)
        hashes = splitmix64(ids + 1)
        base_shards, salts = (
            ((half & 2**32 - 1) % self.shards).astype(np.int32)
            for half in (hashes, hashes >> 32)
        )
        return [
            (base_shards.take(ngrams[0]) + salts.take(ngrams[1]) * is_salted)
            % self.shards,
            *ngrams,
        ]


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored in a directory. Backoff weights of salted words span shards, so they are held here."""

    layout: ShardLayout
    vocabulary: DataFrame
    frequencies: Frequencies
    spread_backoffs: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        fs = Files(spark, folder)
        settings = json.loads(fs.read_text(f"{folder}/model.json"))
        backoffs = np.array(settings.pop("spread_backoffs"), np.uint8)
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            ShardLayout(fs.uri(folder), **settings),
            vocabulary,
            Frequencies.of(vocabulary),
            backoffs,
        )


def _save_model(model: LanguageModel, folder: str) -> None:
    """Write the vocabulary and settings next to the shards. The settings are written last as a completion marker."""
    settings = {
        **asdict(model.layout),
        "spread_backoffs": model.spread_backoffs.tolist(),
    }
    del settings["folder"]
    model.vocabulary.write.parquet(f"{folder}/vocabulary")
    Files(model.vocabulary.sparkSession, folder).write_text(
        f"{folder}/model.json", json.dumps(settings)
    )


def _dense_ranks(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Return the 0-based dense rank of each column in lexicographic order."""
    key = np.zeros(len(rows[0]), np.int64)
    key_range = 1
    for row in rows:
        radix = int(row.max(initial=0)) + 1
        if key_range * radix >= 2**63:
            unique_keys, key = np.unique(key, return_inverse=True)
            key_range = len(unique_keys)
        key = key * radix + row
        key_range = key_range * radix
    return np.unique(key, return_inverse=True)[1]


def _count_distinct_columns(
    rows: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted distinct columns, plus a last row with their summed `counts` (1 per column by default)."""
    ranks = _dense_ranks(rows)
    totals = np.bincount(ranks, counts).astype(np.int64)
    unique_indices = np.empty(len(totals), np.int64)
    unique_indices[ranks] = np.arange(len(ranks))
    return [*(row.take(unique_indices) for row in rows), totals]


def _pack_by_shard(
    shards: np.ndarray, rows: Sequence[np.ndarray]
) -> dict[str, pa.Array]:
    """Pack the columns into one binary payload per shard. They must already be sorted by shard."""
    starts = np.flatnonzero(run_starts(shards))
    spans = itertools.pairwise([*starts, len(shards)])
    payloads = [
        pack(np.stack([row[start:end] for row in rows])) for start, end in spans
    ]
    return {
        "shard": pa.array(shards[starts], pa.int64()),
        "parcel": pa.array(payloads, pa.binary()),
    }


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, Iterator[dict]]]:
    return itertools.groupby(iter_rows(batches), operator.itemgetter("shard"))


def _merge_ngram_counts(partial_counts: Iterable[np.ndarray], order: int) -> np.ndarray:
    """Merge n-gram arrays by summing the counts in their last row. Memory scales with distinct n-grams, not input size."""

    def flush(buffer: list[np.ndarray]) -> np.ndarray:
        *ngrams, counts = np.concatenate(buffer, axis=1)
        buffer.clear()
        return np.stack(_count_distinct_columns(ngrams, counts))

    buffer, num_pending = [np.empty((order + 1, 0), np.int64)], 0
    for chunk in partial_counts:
        buffer.append(chunk)
        num_pending += chunk.shape[1]
        if num_pending > max(SHARD_TOKENS, buffer[0].shape[1]):
            buffer, num_pending = [flush(buffer)], 0
    return flush(buffer)


def _write_shards(
    blocks: DataFrame, layout: ShardLayout, frequencies: Frequencies
) -> np.ndarray:
    """Count the n-grams, write each shard's trie and return the backoff weights of the salted words."""
    spark = blocks.sparkSession
    broadcast_frequencies = spark.sparkContext.broadcast(tuple(frequencies))

    def count_ngrams(batches: Batches) -> Batches:
        for block in map(TokenBlock.of, iter_rows(batches)):
            training_ngrams = block.ngrams(layout.order).compress(
                np.repeat(block.learn, block.lengths), axis=1
            )
            shards, *ngrams, totals = _count_distinct_columns(
                layout.route(block.ids, training_ngrams)
            )
            yield pa.record_batch(
                _pack_by_shard(shards, [*map(block.ids.take, ngrams), totals])
            )

    def write_tries(batches: Batches) -> Batches:
        for shard, rows in _group_by_shard(batches):
            table = _merge_ngram_counts(
                (
                    unpack(row["parcel"], layout.order + 1)
                    for row in rows
                    if row["parcel"]
                ),
                layout.order,
            )
            unigram_counts = Frequencies(*broadcast_frequencies.value).count_of(
                table[0]
            )
            write_trie(
                build_levels(table[:-1], table[-1], unigram_counts, layout.discounts),
                layout.file(shard),
            )
            first_words = table[0][run_starts(table[0]) | run_starts(table[1])]
            words, successor_counts = np.unique(
                first_words[first_words < layout.spread_words], return_counts=True
            )
            yield pa.record_batch({"word": words, "successors": successor_counts})

    # Write a file even for empty shards, so that a missing file is always an error.
    placeholders = spark.range(layout.shards).selectExpr(
        "id AS shard", "binary(NULL) AS parcel"
    )
    payloads = blocks.mapInArrow(count_ngrams, "shard long, parcel binary").union(
        placeholders
    )
    shard_stats = (
        payloads.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(write_tries, "word long, successors long")
    )
    with stored_briefly(
        shard_stats.groupBy("word").agg(F.sum("successors").alias("successors"))
    ) as salted_words:
        words, successor_counts = (
            column.to_numpy()
            for column in salted_words.toArrow().sort_by("word").columns
        )
    return quantise(
        layout.discounts[0] * successor_counts / frequencies.count_of(words)
    )


def _interpolate_probabilities(
    probs: np.ndarray, codes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Interpolate each token's unigram probability with higher orders, as far as its position in the text allows.

    A token is the second word of its own n-gram, the third of the previous token's, and so on.
    """
    for lag, (backoff_codes, prob_codes) in enumerate(zip(codes[::2], codes[1::2])):
        interpolated = (
            PROBABILITIES[np.roll(prob_codes, lag)]
            + PROBABILITIES[np.roll(backoff_codes, lag)] * probs
        )
        probs = np.where(positions >= lag, np.minimum(interpolated, 1.0), probs)
    return probs


def _score_blocks(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    spark, layout = blocks.sparkSession, model.layout
    broadcast_unigrams = spark.sparkContext.broadcast(
        (tuple(model.frequencies), model.spread_backoffs)
    )
    add_one_total = model.frequencies.tokens + model.frequencies.words + 1

    def build_requests(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            block = TokenBlock.of(row)
            shards, *ngrams, _ = _count_distinct_columns(
                layout.route(block.ids, block.ngrams(layout.order))
            )
            payloads = _pack_by_shard(shards, list(map(block.ids.take, ngrams)))
            yield pa.record_batch(
                {"asker": np.full(len(payloads["shard"]), row["block"]), **payloads}
            )

    def look_up_ngrams(batches: Batches) -> Batches:
        for shard, rows in _group_by_shard(batches):
            trie = Trie(layout.file(shard))
            while chunk := list(itertools.islice(rows, 100)):
                responses = [
                    {
                        **row,
                        "parcel": pack(
                            trie.look_up(unpack(row["parcel"], layout.order))
                        ),
                    }
                    for row in chunk
                ]
                yield pa.RecordBatch.from_pylist(responses)

    def compute_scores(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        (row,), (frequencies, salted_backoffs) = (
            block_table.to_pylist(),
            broadcast_unigrams.value,
        )
        block = TokenBlock.of(row)
        payloads = responses.sort_by("shard")["parcel"].to_pylist()
        ngrams = block.ngrams(layout.order)
        starts = lengths_to_offsets(block.lengths)[:-1]
        codes = np.concatenate(
            [unpack(payload, 2 * layout.order - 2, np.uint8) for payload in payloads],
            axis=1,
        )
        codes = codes.take(_dense_ranks(layout.route(block.ids, ngrams)), axis=1)
        salted_indices = np.flatnonzero(
            ngrams[0] < np.searchsorted(block.ids, layout.spread_words)
        )
        codes[0, salted_indices] = salted_backoffs[block.ids[ngrams[0, salted_indices]]]
        counts = Frequencies(*frequencies).count_of(block.ids).take(block.codes)
        unigram_probs = (counts + 1) / add_one_total
        probs = _interpolate_probabilities(
            unigram_probs,
            codes,
            np.arange(len(counts)) - np.repeat(starts, block.lengths),
        )
        per_token = {
            "n_known": np.sign(counts),
            "unigram_score": np.log10(unigram_probs),
            "score": np.log10(probs),
        }
        sums = {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_tokens": block.lengths,
                **sums,
            }
        )

    schema = "asker long, shard long, parcel binary"
    # When there are few shards, salt the requests so that several tasks serve each shard.
    salt = F.pmod(
        F.xxhash64("asker"),
        F.lit(math.ceil(get_shuffle_partitions(spark) / layout.shards)),
    )
    requests = (
        blocks.mapInArrow(build_requests, schema)
        .repartition("shard", salt)
        .sortWithinPartitions("shard")
    )
    responses = requests.mapInArrow(look_up_ngrams, schema)
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(compute_scores, _SCORES_SCHEMA)
    )


def train_language_model(
    docs: DataFrame,
    learn: Column | None = None,
    *,
    folder: str | None = None,
    discounts: Sequence[float] = DISCOUNTS,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[LanguageModel, DataFrame]:
    """Train on every n-gram of the rows where `learn` is true. Return the model and `score_texts` output for all rows.

    The scores are lazy and reuse the tokenized input. `discounts` has one value per order from 2 up; unigrams
    use add-one smoothing. The model is saved to `folder`, a new directory accessible to all executors. Without
    one, it lasts only until the application exits. `shard_tokens` controls task size and does not affect scores.
    """
    if not discounts or not all(0 < discount <= 1 for discount in discounts):
        raise ValueError(
            "give a discount above 0 and at most 1 for each order from 2 up"
        )
    spark = docs.sparkSession
    location = output_location(spark, folder)
    fs = Files(spark, location)
    if fs.names(location):
        raise FileExistsError(f"{location} is not empty")
    with stored_briefly(
        word_blocks(docs, F.lit(True) if learn is None else learn)
    ) as tokenized:
        vocabulary, frequencies = count_words(tokenized)
        blocks = stored(with_word_ids(tokenized, vocabulary, frequencies.words))
    num_shards = max(
        math.ceil(frequencies.tokens / shard_tokens), get_shuffle_partitions(spark)
    )
    # An unsalted word fills at most an eighth of a shard.
    num_frequent = np.count_nonzero(
        frequencies.counts > frequencies.tokens / num_shards / 8
    )
    num_salted_words = min(int(frequencies.first_ids[num_frequent]), MAX_SALTED_WORDS)
    layout = ShardLayout(
        fs.uri(location), list(discounts), num_shards, num_salted_words
    )
    model = LanguageModel(
        layout, vocabulary, frequencies, _write_shards(blocks, layout, frequencies)
    )
    if folder:
        _save_model(model, location)
    return model, _score_blocks(blocks, model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full `text`, returning `doc_id`, `n_tokens`, `n_known` and two log10 probabilities.

    `n_known` counts in-vocabulary tokens. `score` comes from the n-gram model and `unigram_score` from
    word counts alone; all out-of-vocabulary words are treated as one extra word. A null or empty text
    consists of just the end token. A model trained on no data scores 0. Duplicate rows are counted and
    scored separately; other columns are dropped.
    """
    with stored_briefly(word_blocks(docs, F.lit(False))) as tokenized:
        return _score_blocks(
            stored(with_word_ids(tokenized, model.vocabulary, model.frequencies.words)),
            model,
        )
