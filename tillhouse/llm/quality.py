"""A quality classifier based on averaged subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding.
A text is represented by the mean of its feature embeddings and classified by a softmax layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh3_64_intdigest

from tillhouse.llm.corpus import (
    nest_document,
    size_aware_lookup,
    unnest_document,
    text_or_empty,
)
from tillhouse.llm.words import (
    GOLDEN,
    WordCache,
    TokenizedTexts,
    to_list_array,
    to_numpy_matrix,
    to_fixed_size_list_array,
    mix_hash64,
)
from tillhouse.llm.workers import (
    Batches,
    map_arrow_partitions,
    apply_text_udf,
    slice_by_bytes,
)
from tillhouse.operators.joins import lookup

# Feature extraction needs several hundred bytes of memory per byte of text.
FEATURE_BATCH_BYTES = 256 << 10
STUTTER, NO_WORDS = 0, 1
FEATURE_BAG_TYPE = "array<struct<bucket: int, share: float>>"


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashes texts into feature buckets, keeping case and punctuation as signals of low quality.

    All bigrams of two identical words share one bucket, so word repetition is learned once for
    the whole vocabulary. Another reserved bucket is the only feature of a text with no words.
    """

    buckets: int = 1 << 19
    ngram_lengths: tuple[int, ...] = (2, 3, 4)

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bucket of each whole-word and character n-gram feature."""
        padded = [f"<{word}>" for word in words.to_numpy(zero_copy_only=False)]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        char_to_word = np.repeat(
            np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
        )
        word_idx = [np.arange(len(words))]
        hashes = [
            np.fromiter(
                (xxh3_64_intdigest(word.encode()) for word in padded), np.uint64
            )
        ]
        rolling = np.zeros(len(code_points) + 1, np.uint64)
        for length in range(1, max(self.ngram_lengths) + 1):
            rolling = (rolling[:-1] + code_points[length - 1 :]) * GOLDEN
            if length in self.ngram_lengths:
                starts = np.flatnonzero(
                    char_to_word[: len(rolling)] == char_to_word[length - 1 :]
                )
                word_idx.append(char_to_word[starts])
                hashes.append(rolling[starts])
        return np.concatenate(word_idx), self._bucket(np.concatenate(hashes))

    def of_pairs(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each bigram's text index and bucket, plus ``NO_WORDS`` for texts with no words."""
        hashes = words.hashes()
        same_text = words.owners[:-1] == words.owners[1:]
        first = hashes[:-1][same_text]
        second = hashes[1:][same_text]
        buckets = np.where(
            first == second, STUTTER, self._bucket(first * GOLDEN + second)
        )
        empty_idx = np.flatnonzero(words.counts == 0)
        text_idx = np.append(words.owners[1:][same_text], empty_idx)
        return text_idx, np.append(buckets, np.full(len(empty_idx), NO_WORDS))

    def bags(self, texts: pa.Array) -> pa.Array:
        """Return each text's bag of features: distinct buckets and their relative frequencies."""
        return pa.concat_arrays(
            [
                self._bags(texts[batch])
                for batch in slice_by_bytes(texts, FEATURE_BATCH_BYTES)
            ]
        )

    def _bags(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        word_idx, bucket = self.of_words(words.distinct)
        text_word_keys, word_counts = np.unique(
            words.owners << 32 | words.codes, return_counts=True
        )
        buckets_by_key = to_list_array(
            bucket[np.argsort(word_idx)], np.bincount(word_idx)
        ).take(text_word_keys & 0xFFFFFFFF)
        key_idx = pc.list_parent_indices(buckets_by_key).to_numpy()
        bigram_text_idx, bigram_buckets = self.of_pairs(words)
        text_idx = np.append(text_word_keys[key_idx] >> 32, bigram_text_idx)
        buckets = np.append(buckets_by_key.flatten().to_numpy(), bigram_buckets)
        counts = np.append(word_counts[key_idx], np.ones(len(bigram_text_idx)))

        entry_keys, entry_idx = np.unique(
            text_idx * self.buckets + buckets, return_inverse=True
        )
        entry_text_idx, bucket = np.divmod(entry_keys, self.buckets)
        frequencies = (
            np.bincount(entry_idx, counts)
            / np.bincount(text_idx, counts)[entry_text_idx]
        )
        fields = [bucket.astype(np.int32), frequencies.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["bucket", "share"])
        return to_list_array(entries, np.bincount(entry_text_idx, minlength=len(texts)))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return 2 + (mix_hash64(hashes) % np.uint64(self.buckets - 2)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier whose size depends only on the number of buckets.

    Attributes:
        logits: Each bucket's embedding multiplied by the output layer. Averaging these over a
            text is equivalent to applying the output layer to its mean embedding, but cheaper.
        bias: The logits of the class priors. They stay fixed during training, so a text with no
            known features falls back to the prior.
    """

    features: SubwordFeatures
    logits: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        words = TokenizedTexts(texts)
        totals = words.totals(to_numpy_matrix(self._word_totals(words.distinct)))
        totals += self._totals(*self.features.of_pairs(words), len(texts))
        return _softmax(totals[:, 1:] / totals[:, :1] + self.bias)[:, 1]

    @cached_property
    def _word_totals(self) -> WordCache:
        return WordCache(
            lambda words: to_fixed_size_list_array(
                self._totals(*self.features.of_words(words), len(words))
            )
        )

    def _totals(
        self, group_idx: np.ndarray, buckets: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Return the feature count followed by the logit sums for each group (word or text)."""
        columns = (None, *(logits[buckets] for logits in self.logits.T))
        sums = [np.bincount(group_idx, column, num_groups) for column in columns]
        return np.stack(sums, axis=1).astype(np.float64)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training the classifier.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        max_chars: Maximum total characters in those documents. Together with ``max_examples``,
            this bounds training memory, at under 32 bytes per character.
        min_steps: Minimum number of updates. Small samples run extra epochs to reach it.
    """

    features: SubwordFeatures = SubwordFeatures()
    dimensions: int = 8
    max_examples: int = 5_000
    max_chars: int = 12_000_000
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.1
    seed: int = 0


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a bounded sample of the ``docs`` that have a ``label`` of 0 or 1 in ``labels``.

    Other labels and null ids are ignored. An id with conflicting labels gets 0, and an id with
    multiple texts uses the lexicographically smallest.
    """
    label = col("label").try_cast("int")
    labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
    )
    lengths = docs.groupBy("doc_id").agg(
        F.max(F.length(text_or_empty())).alias("chars")
    )
    eligible = lookup(
        lengths.filter(col("chars") <= config.max_chars), labels, "doc_id", "inner"
    )

    sort_keys = xxhash64(lit(config.seed), "doc_id"), col("doc_id")
    sampled = eligible.orderBy(*sort_keys).limit(config.max_examples)
    sampled = sampled.withColumn(
        "chars", F.sum("chars").over(Window.orderBy(*sort_keys))
    )
    sampled = sampled.filter(col("chars") <= config.max_chars)

    texts = docs.select("doc_id", "text")
    texts = size_aware_lookup(texts, sampled, config.max_examples, "doc_id", "inner")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on the output of ``sample_training_examples``.

    Features are extracted in parallel. Gradient descent is sequential, so it runs in a single
    task. If there are no examples, the model scores every text 0.5.
    """
    bag = apply_text_udf(docs.sparkSession, config.features.bags, FEATURE_BAG_TYPE)
    examples = sample_training_examples(docs, labels, config).select(
        "doc_id", "label", bag.alias("bag")
    )

    def fit_partition(batches: Batches) -> Batches:
        if batch_list := list(batches):
            model = _fit(pa.Table.from_batches(batch_list), config)
            yield pa.record_batch(
                {"logits": [model.logits.ravel()], "bias": [model.bias]}
            )

    fitted = map_arrow_partitions(
        examples.repartition(1),
        fit_partition,
        "logits array<float>, bias array<double>",
    )
    logits, bias = (
        pc.list_flatten(column).to_numpy() for column in fitted.toArrow().columns
    )
    if not len(bias):
        logits = np.zeros(2 * config.features.buckets, np.float32)
        bias = np.zeros(2)
    return QualityModel(config.features, logits.reshape(-1, 2), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the text.

    A text with no words scores like the training examples with no words, or gets the prior
    probability of label 1 if there were none.
    """
    return unnest_document(_score_documents(docs, model), score=col("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return unnest_document(
        _score_documents(docs, model).filter(col("score") >= threshold)
    )


def _score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        QualityModel(model.features, model.logits, model.bias)
    )
    score = apply_text_udf(
        spark, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return nest_document(docs, score.alias("score"))


def _fit(examples: pa.Table, config: TrainingConfig) -> QualityModel:
    """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.features.buckets, config.dimensions), np.float32)
    output_layer = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    labels = examples["label"].to_pylist()
    bias = np.log([labels.count(0) + 1, labels.count(1) + 1])

    bags = [
        [field.to_numpy() for field in bag.values.flatten()] for bag in examples["bag"]
    ]
    sorted_idx = pc.sort_indices(examples["doc_id"]).to_numpy().copy()
    epochs = max(config.epochs, -(-config.min_steps // max(len(sorted_idx), 1)))
    order = np.concatenate([rng.permutation(sorted_idx) for _ in range(epochs)])
    lr_schedule = np.linspace(config.learning_rate, 0, len(order), endpoint=False)
    for example_idx, lr in zip(order, lr_schedule, strict=True):
        buckets, frequencies = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = lr * (
            np.eye(2)[labels[example_idx]] - _softmax(mean @ output_layer + bias)
        )
        # Scale the update so the mean embedding moves by one step regardless of feature count.
        scale = frequencies / (frequencies @ frequencies)
        embeddings[buckets] = vectors + np.outer(
            scale, (output_layer @ error).astype(np.float32)
        )
        output_layer += np.outer(mean, error)
    return QualityModel(
        config.features, embeddings @ output_layer.astype(np.float32), bias
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
