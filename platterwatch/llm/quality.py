"""A fastText-style subword text classifier (Joulin et al. 2017; Bojanowski et al. 2017).

Words, word bigrams and character n-grams within words are hashed to buckets in an embedding table.
A word vector is the mean of its bucket embeddings, a document vector is the mean of its word and
bigram vectors, and a softmax layer maps that to class probabilities. The embeddings and the layer
are trained with stochastic gradient descent (SGD) on a bounded sample of the labelled documents.
Scoring reads each full text once, in the scan task, and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from platterwatch.llm.batches import (
    Ragged,
    lengths_to_offsets,
    split_words,
    text_chunks,
    sanitize_text,
)
from platterwatch.scratch import materialize

THRESHOLD = 0.7
_N_CLASSES = 2
_TRAINING_CHUNK_BYTES = 1 << 18
_CHARACTER_NGRAMS = (3, 4, 5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bucket for every (last word, end of text) bigram. Its weight in the mean encodes the text length.
_END_OF_TEXT = 1


class TrainingConfig(NamedTuple):
    """Training hyperparameters. The first two fields limit the sample size and thus memory use."""

    max_documents: int = 8000
    max_text_bytes: int = 16 << 20
    hash_bits: int = 19
    dimensions: int = 8
    epochs: int = 5
    output_rate: float = 0.05
    # Much higher than output_rate, because each bucket has only a small weight in a text's mean.
    embedding_rate: float = 40.0
    seed: int = 0


class _Features(NamedTuple):
    """Hash buckets for a batch: ``subwords`` per distinct word and ``pairs`` (bigrams) per text."""

    words: Ragged
    subwords: Ragged
    pairs: Ragged


def _hash_to_buckets(hashes: np.ndarray, hash_bits: int) -> np.ndarray:
    return (hashes * _HASH_MULTIPLIER >> np.uint64(64 - hash_bits)).astype(np.int32)


def _hash_subwords(words: list[str], word_hashes: np.ndarray, hash_bits: int) -> Ragged:
    """Return the buckets for each word and for the character n-grams of ``<word>``."""
    bracketed = "".join(f"<{word}>" for word in words).encode("utf-32-le")
    code_points = np.frombuffer(bracketed, "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64) + 2
    offsets = lengths_to_offsets(lengths)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))

    buckets = np.zeros((len(code_points), 1 + len(_CHARACTER_NGRAMS)), np.int32)
    mask = np.zeros(buckets.shape, bool)
    buckets[offsets[:-1], 0], mask[offsets[:-1], 0] = (
        _hash_to_buckets(word_hashes, hash_bits),
        True,
    )
    hashes = np.zeros_like(code_points)
    for size in range(1, max(_CHARACTER_NGRAMS) + 1):
        hashes = (hashes ^ np.roll(code_points, 1 - size)) * _HASH_MULTIPLIER
        if size in _CHARACTER_NGRAMS:
            column = 1 + _CHARACTER_NGRAMS.index(size)
            buckets[:, column], mask[:, column] = (
                _hash_to_buckets(hashes, hash_bits),
                remaining >= size,
            )
    counts = 1 + sum(np.maximum(lengths - size + 1, 0) for size in _CHARACTER_NGRAMS)
    return Ragged(buckets[mask], lengths_to_offsets(counts))


def _extract_features(texts: pa.Array, hash_bits: int) -> _Features:
    words, vocabulary = split_words(texts)
    encoded = vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64)
    # A bigram hash is the difference of its word hashes, so repeated-word bigrams share one bucket.
    hashes = word_hashes[words.values]
    bigrams = _hash_to_buckets(hashes - np.roll(hashes, -1), hash_bits)
    bigrams[words.offsets[1:][words.lengths > 0] - 1] = _END_OF_TEXT
    subwords = _hash_subwords(vocabulary.to_pylist(), word_hashes, hash_bits)
    return _Features(words, subwords, Ragged(bigrams, words.offsets))


def _row_sums(indices: Ragged, weights: np.ndarray) -> np.ndarray:
    """Sum the ``weights`` selected by each row of ``indices``."""
    return np.bincount(
        indices.owners, weights[indices.values], len(indices.offsets) - 1
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _predict_probabilities(
    texts: pa.Array, bucket_logits: np.ndarray, hash_bits: int
) -> np.ndarray:
    """Return one row of probabilities per class, given per-bucket logits relative to class 0."""
    words, subwords, bigrams = _extract_features(texts, hash_bits)
    counts = np.maximum(words.lengths + bigrams.lengths, 1)
    logit_sums = [
        _row_sums(words, _row_sums(subwords, logits) / subwords.lengths)
        + _row_sums(bigrams, logits)
        for logits in bucket_logits
    ]
    return _softmax(np.array([np.zeros(len(texts)), *logit_sums]) / counts)


class SubwordClassifier(NamedTuple):
    """A trained model: one embedding per hash bucket and a softmax layer with one row per class."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full text.

        Null, empty and blank texts have no features and score 0.5. Identical texts get exactly the
        same score.
        """
        # Mean pooling and the output layer are linear, so tasks need only the matrix product.
        bucket_logits = (self.output[1:] - self.output[0]) @ self.embeddings.T
        hash_bits = len(self.embeddings).bit_length() - 1

        @arrow_udf("double")
        def subword_score(texts: pa.Array) -> pa.Array:
            scores = [
                _predict_probabilities(chunk, bucket_logits, hash_bits)[1]
                for chunk in text_chunks(texts)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return subword_score(sanitize_text(text))


def training_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample whole labelled documents as ``text, label``, in seeded order up to the config limits.

    The cutoff is computed from text sizes alone, so at most ``max_text_bytes`` of text is collected
    in one place.
    """
    sample_key = xxhash64(lit(config.seed), "doc_id").alias("lot")
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .select("doc_id", "label", sample_key)
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy("lot", "label")
        .limit(config.max_documents)
    )
    texts = materialize(
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "label")
        .agg(F.max("text").alias("text"))
    )
    cumulative_window = Window.orderBy("lot", "label").rowsBetween(
        Window.unboundedPreceding, 0
    )
    within_budget = (
        texts.select("lot", "label", octet_length("text").alias("size"))
        .filter(col("size") <= config.max_text_bytes)
        .withColumn("so_far", F.sum("size").over(cumulative_window))
        .filter(col("so_far") <= config.max_text_bytes)
    )
    sample = texts.join(
        broadcast(within_budget), ["lot", "label"], "left_semi"
    ).toArrow()
    return sample.sort_by([("lot", "ascending"), ("label", "ascending")]).select(
        ["text", "label"]
    )


def _build_examples(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their weights in its mean embedding."""
    for chunk in text_chunks(texts, _TRAINING_CHUNK_BYTES):
        words, subwords, bigrams = _extract_features(chunk, hash_bits)
        for text_idx in range(len(chunk)):
            word_ids, counts = np.unique(words.row(text_idx), return_counts=True)
            text_subwords = subwords.take(word_ids)
            text_bigrams = bigrams.row(text_idx)
            weights = np.append(
                (counts / text_subwords.lengths)[text_subwords.owners],
                np.ones(len(text_bigrams)),
            )
            buckets, inverse = np.unique(
                np.append(text_subwords.values, text_bigrams), return_inverse=True
            )
            yield buckets, (np.bincount(inverse, weights) / weights.sum()).astype(
                np.float32
            )


def fit(
    texts: pa.Array, labels: Sequence[int], config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Minimize cross-entropy with per-example SGD, decaying the learning rates linearly to zero."""
    rng = np.random.default_rng(config.seed)
    examples = list(_build_examples(texts, config.hash_bits))
    embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (_N_CLASSES, config.dimensions))
    output = output.astype(np.float32)
    order = [
        idx for _ in range(config.epochs) for idx in rng.permutation(len(examples))
    ]
    for step, idx in enumerate(order):
        buckets, weights = examples[idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = _softmax(output @ mean)
        error[labels[idx]] -= 1
        error *= 1 - step / len(order)
        embeddings[buckets] = vectors - np.outer(
            weights, config.embedding_rate * (error @ output)
        )
        output -= config.output_rate * np.outer(error, mean)
    return SubwordClassifier(embeddings, output)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train a classifier deterministically on ``doc_id, text`` and ``doc_id, label`` (0 or 1).

    Null labels, labels with no matching document, null ids and extra columns are ignored. Rows are
    deduplicated, keeping the maximum text for each id. A model trained on no examples scores every
    text 0.5.
    """
    sample = training_sample(docs, labels, config)
    return fit(sample["text"].combine_chunks(), sample["label"].to_pylist(), config)


def filter_by_quality(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") >= threshold)
