"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. All but the last return rows of ``docs`` unmodified. In every
stage, null text is treated as empty, null ids sort last, other columns may be null or have any
name, and empty input produces empty output.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.quality import drop_low_quality, train_quality_model
from tillhouse.llm.queries import (
    SEQUENCE_LENGTH,
    read_quality_labels,
    standard_mix,
    tokenize_with_defaults,
)
from tillhouse.session import build_session, interim_scope, scratch_folder
from tillhouse.storage import files


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the rows it rejects.

    Duplicate rows get the same prediction.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_low_quality(
        docs, train_quality_model(training_docs, read_quality_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id per text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of near duplicates.

    Documents are linked when the Jaccard similarity of their word 5-grams is at least 0.8.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that each source reaches its target share of words.

    Null is treated as a source of its own.
    """
    return standard_mix(docs).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into 4,096-token sequences."""
    return pack_pieces(tokenize_with_defaults(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``<output>/<stage name>``.

    ``output`` defaults to a new path in the session's shared directory. Pass the output path of
    an interrupted run to resume after its last completed stage.
    """
    output = output or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, f"{output}/{name}"):
            staging_path = f"{output}/draft-{uuid.uuid4().hex}"
            with interim_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.publish(spark, staging_path, f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the results of the stages")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
