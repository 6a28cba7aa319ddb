"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the SparkSession, the output of the previous stage and the corpus directory.
All stages except the last return documents. Each result is materialized as Parquet and read back,
so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm.frames import stored
from offerloom.llm.near_duplicates import drop_near_duplicates
from offerloom.llm.packing import assemble_sequences, pack_best_fit
from offerloom.llm.queries import (
    read_corpus,
    tokenize_documents,
    build_toxicity_model,
    build_weighted_mix,
)
from offerloom.llm.secret_scan import mask_secrets
from offerloom.llm.toxicity import drop_toxic
from offerloom.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping documents, and recompute `n_chars`."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share of words, preserving document IDs."""
    return build_weighted_mix(docs).documents().select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their token IDs, into 2,048-token sequences."""
    return pack_best_fit(
        tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the packed chunks."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus of documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
