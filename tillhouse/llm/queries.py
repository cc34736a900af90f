"""Predefined queries built on the corpus operators.

Each takes a Spark session and a directory containing ``documents.parquet`` and, for the quality
model, ``labels.parquet``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tillhouse.llm.corpus import read_table, text_or_empty
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard_join import SimilarityConfig, find_similarity_groups
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.lattice import Vocabulary
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import (
    MixResult,
    assign_cyclic_weights,
    mix_sources,
    prose_ratio,
)
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.passage_dedup import remove_repeated_passages
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.sharding import ShardedCorpus, document_size
from tillhouse.llm.tokens import tokenize_and_split
from tillhouse.session import scratch_folder

SQL_FOLDER = Path(__file__).parent / "sql"

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
BOILERPLATE_MIN_OCCURRENCES = 10


def deduplicated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Remove previously seen lines from each text, except duplicates that are short and rare."""
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, min_times=BOILERPLATE_MIN_OCCURRENCES)


def deduplicated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Remove previously seen passages from each text and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, path, "documents").select("doc_id", "text")
    )


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Identify which document to keep among those that differ only in whitespace."""
    return find_exact_duplicates(read_table(spark, path, "documents")).drop("rank")


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    groups = find_similarity_groups(
        read_table(spark, path, "documents"), SimilarityConfig(3, 0.9)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def balanced_shards(
    spark: SparkSession, path: str, shards: int = 8, output: str | None = None
) -> DataFrame:
    """Rebalance the documents into shards of equal byte size and return their assignments."""
    corpus = ShardedCorpus.of_table(spark, f"{path}/documents.parquet")
    return (
        corpus.reshard([1] * shards, output or scratch_folder(spark, "shards"))
        .read()
        .select(
            "doc_id",
            document_size().alias("size"),
            crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score every document using a classifier trained with a third of the labels held out."""
    docs = read_table(spark, path, "documents")
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        docs, read_quality_labels(spark, path).filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_languages(
    spark: SparkSession, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language using a model trained with a fifth of them held out."""
    docs = read_table(spark, path, "documents")
    held_out = _in_fold(0, of=5)
    vocabulary = Vocabulary.from_rank_file(
        _tokenizer_file(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    model = train_language_model(docs.filter(~held_out), vocabulary)
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    draws = standard_mix(read_table(spark, path, "documents")).draws
    sampled_size = (col("size") * col("copies")).alias("taken")
    return draws.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def packed_sequences(
    spark: SparkSession, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    pieces = tokenize_with_defaults(read_table(spark, path, "documents"), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def read_quality_labels(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def standard_mix(docs: DataFrame) -> MixResult:
    """Resample ``docs`` to the same word count, cycling source weights 1, 2, 3, favouring prose."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), quality=prose_ratio()
    )


def tokenize_with_defaults(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    tokenizer_path = _tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    return tokenize_and_split(docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id's CRC32 modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _tokenizer_file(name: str, folder: str | None) -> Path:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder of {name}"
        )
    return Path(folder, name)
