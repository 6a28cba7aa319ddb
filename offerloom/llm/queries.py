"""Queries that apply the corpus operators, with default settings, to the tables in a corpus directory.

The directory contains `documents.parquet` (`doc_id`, `text`, `source`), `labels.parquet` (`doc_id`, `toxic`),
`pages.parquet` (`page_id`, `url`) and `embeddings.parquet` (`vec_id`, `embedding`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.rules import is_true
from offerloom.llm import neighbours
from offerloom.llm.expressions import assign_fold
from offerloom.llm.language_model import train_language_model
from offerloom.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from offerloom.llm.near_duplicates import cluster_near_duplicates
from offerloom.llm.packing import pack_best_fit, tokenize_pieces
from offerloom.llm.quality import with_quality
from offerloom.llm.secret_scan import SECRET_FORMATS, with_secrets
from offerloom.llm.token_counts import count_tokens, read_vocabulary
from offerloom.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity
from offerloom.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

END_OF_TEXT_ID = 0
SOURCE_WEIGHTS = (1, 2, 3)
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_holdout() -> Column:
    return is_true(assign_fold("doc_id", 5) == 0)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces with byte-level BPE. `tokenizer_dir` defaults to the TOKENIZER_DIR env var."""
    return tokenize_pieces(
        docs, _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), END_OF_TEXT_ID
    )


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Build a mix with the same total word count as `docs`, weighting sources 1, 2, 3, 1, ... in name order."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def build_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels, holding out one fifth for evaluation."""
    return train_toxicity(
        read_corpus(spark, source),
        read_corpus(spark, source, "labels").filter(~_is_holdout()),
    )


def packed_pieces(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its tokens."""
    pieces = tokenize_documents(read_corpus(spark, source), tokenizer_dir)
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words the weighted mix takes from each document, with its source's size and target."""
    return build_weighted_mix(read_corpus(spark, source)).usage()


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret counts per known format, a digest of those spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    known_kinds = [format_.kind for format_ in SECRET_FORMATS]
    return with_secrets(read_corpus(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(
    spark: SparkSession, source: str, *, block_list: DataFrame
) -> DataFrame:
    """Return each page's host, path and allow/block decision. `URL_RULES` take precedence over `block_list`."""
    pages = read_corpus(spark, source, "pages").select("page_id", "url")
    return classify_urls(pages, block_list, URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, its `kept` flag and its failed rules."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return with_quality(read_corpus(spark, source)).select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        F.arrays_overlap(
            "quality.failed", F.lit(["n_words", "repeat_word_ratio"])
        ).alias("base_failed"),
        "quality.kept",
        F.concat_ws(",", "quality.failed").alias("failed"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score from 0 to 1 and whether its label was held out from training."""
    return with_toxicity(
        read_corpus(spark, source), build_toxicity_model(spark, source)
    ).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def word_piece_counts(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedily matched word pieces, using the same vocabulary as packing."""
    vocabulary = read_vocabulary(
        _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return count_tokens(read_corpus(spark, source), vocabulary)


def duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, source))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 6/7 of the corpus."""
    held_out = is_true(assign_fold("doc_id", 7) == 2)
    model, scores = train_language_model(read_corpus(spark, source), ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.frequencies.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read_corpus(spark, source, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NUM_NEIGHBOURS)
