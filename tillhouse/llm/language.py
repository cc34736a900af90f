"""Language identification with unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability for every piece. A text's likelihood is summed over all its
segmentations by the forward algorithm, and the probabilities are fitted by expectation
maximisation (Kudo, 2018). The vocabulary itself is never changed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.llm.corpus import nest_document, settle, unnest_document
from tillhouse.llm.lattice import MIN_PROBABILITY, Lattice, Vocabulary
from tillhouse.llm.words import (
    WordCache,
    TokenizedTexts,
    to_numpy_matrix,
    to_fixed_size_list_array,
)
from tillhouse.llm.workers import (
    Batches,
    map_arrow_partitions,
    apply_text_udf,
    slice_by_bytes,
)

UNDETERMINED = "und"
# Limits the size of the broadcast model, which holds one probability per language and piece.
MAX_LANGUAGES = 512


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``probabilities``, with a row for each of the sorted ``languages`` and a column per piece."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with a row per text and a column per language.

        Pieces never cross word boundaries, so a text's log-likelihood is the sum over its words.
        """
        tokenized = TokenizedTexts(texts)
        return tokenized.totals(
            to_numpy_matrix(self._word_likelihoods(tokenized.distinct))
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        log_likelihoods = self.log_likelihoods(texts)
        posterior = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        predictions = pa.array(self.languages).take(log_likelihoods.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, posterior], ["language", "score"]
        )

    @cached_property
    def _word_likelihoods(self) -> WordCache:
        def score_words(words: pa.Array) -> pa.Array:
            lattice = Lattice(self.vocabulary, normalize_words(words))
            language_scores = [
                lattice.log_likelihoods(piece_probs)
                for piece_probs in self.probabilities
            ]
            return to_fixed_size_list_array(
                np.stack(language_scores, axis=1).astype(np.float32)
            )

        return WordCache(score_words)


def normalize_words(words: pa.Array) -> pa.Array:
    """Reduce each word to its runs of letters, each lowercased and prefixed with a space."""
    letters = pc.utf8_trim(pc.replace_substring_regex(words, r"[^\pL\pM]+", " "), " ")
    normalized = pc.binary_join_element_wise("", pc.utf8_lower(letters), " ")
    return pc.if_else(pc.equal(letters, ""), "", normalized)


def train_language_model(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit a model for every non-null ``lang`` in ``docs`` on all its texts, including duplicates.

    The texts are scanned once, to count words by language. Each iteration then runs the
    forward-backward algorithm on the distinct words and collects only the expected piece counts.
    A language whose texts have no letters is omitted.
    """
    labelled_docs = docs.select(col("lang").cast("string"), "text").dropna()
    word_counts = map_arrow_partitions(
        labelled_docs, _count_words, "lang string, word string, frequency long"
    )
    word_counts = settle(
        word_counts.groupBy("lang", "word").agg(F.sum("frequency").alias("frequency"))
    )
    language_rows = (
        word_counts.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    uniform_probs = np.full(
        (len(language_rows), len(vocabulary.pieces)),
        1 / len(vocabulary.pieces),
        np.float32,
    )
    model = LanguageModel(
        vocabulary, tuple(row.lang for row in language_rows), uniform_probs
    )
    for _ in range(iterations if language_rows else 0):
        counts = _expected_counts(word_counts, model)
        fitted_probs = np.maximum(
            counts / counts.sum(axis=1, keepdims=True), MIN_PROBABILITY
        )
        fitted_probs /= fitted_probs.sum(axis=1, keepdims=True)
        model = replace(model, probabilities=fitted_probs.astype(np.float32))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language, ``lang_pred``, and its posterior probability, ``score``.

    The prior is uniform, and ties go to the first language by name. A text that is null or has no
    letters gets ``und`` and score 0, as does every text if the model has no languages.
    """
    if not model.languages:
        return unnest_document(
            nest_document(docs), lang_pred=lit(UNDETERMINED), score=lit(0.0)
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))
    result_type = "language string, score double"
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        result_type,
    )
    scored_docs = nest_document(
        docs, prediction.alias("best"), col("text").rlike(r"\p{L}").alias("has_letter")
    )
    return unnest_document(
        scored_docs,
        lang_pred=when(col("has_letter"), col("best.language")).otherwise(UNDETERMINED),
        score=when(col("has_letter"), col("best.score")).otherwise(0.0),
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts):
                tokenized = TokenizedTexts(texts[chunk])
                normalized = normalize_words(tokenized.distinct).dictionary_encode()
                frequencies = np.bincount(
                    normalized.indices.to_numpy()[tokenized.codes]
                )
                columns = [
                    pa.repeat(language, len(frequencies)),
                    normalized.dictionary,
                    frequencies,
                ]
                word_counts = pa.record_batch(columns, ["lang", "word", "frequency"])
                yield word_counts.filter(pc.not_equal(word_counts["word"], ""))


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batches: Batches) -> Batches:
        local_model = broadcast_model.value
        counts = np.zeros(local_model.probabilities.shape)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                language_index = local_model.languages.index(language)
                language_batch = batch.filter(pc.equal(batch["lang"], language))
                counts[language_index] += Lattice(
                    local_model.vocabulary, language_batch["word"]
                ).expected_counts(
                    local_model.probabilities[language_index],
                    language_batch["frequency"].to_numpy(),
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [flat_indices, counts.ravel()[flat_indices]], ["cell", "expected"]
        )

    partial_counts = map_arrow_partitions(
        word_counts, count_pieces, "cell long, expected double"
    )
    flat_indices, totals = (
        partial_counts.groupBy("cell").sum("expected").toArrow().columns
    )
    broadcast_model.unpersist()
    counts = np.zeros(model.probabilities.shape)
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    return counts
