"""Detect benchmark contamination in documents, allowing for case, punctuation and small word edits.

1. Look up the hash of each document shingle in an index of the benchmark items' shingles.
2. Select an item as a candidate if the matched shingles cover enough of its weight. Document-level
   coverage is an upper bound on passage-level coverage, so this filter has no false negatives, even
   for truncated or edited copies.
3. Verify the matched shingles word for word and group them into passages of any length (see
   :mod:`platterwatch.llm.passages`). A passage's similarity is the fraction of the item's shingle
   weight that it contains, counting repeated shingles.

Words are runs of letters and digits after NFKC normalization and case folding, or single characters
in Chinese and Japanese. Longer words are rarer, so they get higher weights. A shingle's weight is
the sum of its word weights.

The benchmark is sent to tasks in shards sized in bytes, and each shard requires one scan of the
documents. A single shard needs no shuffle. For additional shards, only the matched passages are
materialized, and they are joined back to the documents on a digest of the text.
"""

import math
import re
import unicodedata
from collections.abc import Collection, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    lit,
    pmod,
    sha2,
    to_json,
    xxhash64,
)

from platterwatch.llm.batches import (
    Ragged,
    lengths_to_offsets,
    split_words,
    text_chunks,
    sanitize_text,
)
from platterwatch.llm.passages import Overlap, Shingle
from platterwatch.operators.joins import lookup_join, unique_column_name
from platterwatch.scratch import materialize

_LEAKS_SCHEMA = (
    "array<struct<start bigint, end bigint, item_id bigint, similarity double>>"
)
_LEAK_FIELDS = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
_RAW_WORD = r"[^\x20\x09-\x0D]+"
_WORD_SEPARATOR = r"[^\p{L}\p{N}\p{M}\n]+"
# Kana and Han characters.
_CJK_CHAR = r"[\u3040-\u30ff\u3400-\u9fff]"
_MAX_WEIGHT = 3
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 22
_CHUNK_BYTES = 4 << 20


class MatchConfig(NamedTuple):
    """Shingle size, similarity threshold and benchmark shard size for leak detection."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    slice_bytes: int = 2 << 20


def _weights(words: list[str]) -> np.ndarray:
    return np.clip(np.fromiter(map(len, words), np.int64) - 2, 1, _MAX_WEIGHT)


def _weighted_shingles(words: list[str], size: int) -> list[tuple[Shingle, int]]:
    weights = np.convolve(_weights(words), np.ones(size, np.int64), "valid").tolist()
    return list(zip(zip(*(words[start:] for start in range(size))), weights))


def _strings(values: pa.Array) -> list[str]:
    """Convert to a list like ``to_pylist``, without creating an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


class _TokenizedTexts:
    """A batch of texts tokenized into normalized words."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._pieces, raw_vocabulary = split_words(texts)
        normalized = unicodedata.normalize(
            "NFKC", "\n".join(_strings(raw_vocabulary))
        ).casefold()
        segmented = re.sub(
            _CJK_CHAR, r" \g<0> ", regex.sub(_WORD_SEPARATOR, " ", normalized)
        )
        self._words_of_piece, vocabulary = split_words(pa.array(segmented.split("\n")))
        self._vocabulary = _strings(vocabulary)
        self.words = self._pieces.substitute(self._words_of_piece)

    def spell(self, start: int, stop: int) -> list[str]:
        """Decode the words in ``[start, stop)``, where positions index the whole batch."""
        return [
            self._vocabulary[word_id]
            for word_id in self.words.values[start:stop].tolist()
        ]

    def character_spans(self, row: int) -> np.ndarray:
        """Return, for each word in a text, the span of its original whitespace-delimited token."""
        spans = np.array(
            [match.span() for match in re.finditer(_RAW_WORD, self._texts[row].as_py())]
        )
        return spans[self._words_of_piece.take(self._pieces.row(row)).owners]

    def weights(self) -> np.ndarray:
        return _weights(self._vocabulary).take(self.words.values)

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, positions, side="right") - 1

    def within_one_text(self, starts: np.ndarray, size: int) -> np.ndarray:
        return starts + size <= self.words.offsets[self.rows_of(starts) + 1]

    def shingle_hashes(
        self, sizes: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shingle size with the hashes of the shingles starting at each word.

        Includes shingles that cross the boundary between two texts.
        """
        vocab_hashes = map(xxhash.xxh64_intdigest, map(str.encode, self._vocabulary))
        hashes = word_hashes = np.fromiter(vocab_hashes, np.uint64).take(
            self.words.values
        )
        for size in range(1, max(sizes, default=0) + 1):
            if size > 1:
                hashes = hashes[:-1] * _HASH_FACTOR + word_hashes[size - 1 :]
            if size in sizes:
                yield size, hashes


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


class _ShingleIndex:
    """Inverted index of item shingles of one size. Hash collisions can only add candidates."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, weights: np.ndarray):
        self._items = items
        self._weights = weights
        self._totals = np.bincount(items, weights)
        self._hashes, hash_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self._entries = Ragged(np.argsort(hash_ids), lengths_to_offsets(counts))
        self._of_item = Ragged(hash_ids, lengths_to_offsets(np.bincount(items)))
        self._occupied = np.zeros(1 << _SLOT_BITS, bool)
        self._occupied[_hash_slots(hashes)] = True

    def search(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the hashes that are present in the index."""
        candidates = np.flatnonzero(self._occupied.take(_hash_slots(hashes)))
        nearest = self._hashes.take(
            self._hashes.searchsorted(hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]

    def covered(
        self, hashes: np.ndarray, min_coverage: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item with at least ``min_coverage`` of its weight in ``hashes``.

        Each item is paired with a mask of the hashes it contains. All hashes must be in the index.
        """
        hash_ids = self._hashes.searchsorted(hashes)
        entries = self._entries.take(np.unique(hash_ids)).values
        items, inverse = np.unique(self._items[entries], return_inverse=True)
        coverage = np.bincount(inverse, self._weights[entries]) / self._totals[items]
        for item in items[coverage >= min_coverage].tolist():
            yield item, np.isin(hash_ids, self._of_item.row(item))


class _BenchmarkIndex:
    """Per-task index of one benchmark shard."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._ids = items["item_id"].to_pylist()
        self._matching = config
        self._items = _TokenizedTexts(items["text"].combine_chunks())
        sizes = np.minimum(self._items.words.lengths, config.shingle_words)
        rows = self._items.words.owners
        cum_weights = lengths_to_offsets(self._items.weights())
        self._indexes = {}
        for size, hashes in self._items.shingle_hashes(set(sizes.tolist())):
            starts = np.flatnonzero(sizes[rows] == size)
            starts = starts[self._items.within_one_text(starts, size)]
            weights = cum_weights[starts + size] - cum_weights[starts]
            self._indexes[size] = _ShingleIndex(hashes[starts], rows[starts], weights)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the verified passages for each text."""
        docs = _TokenizedTexts(texts)
        matches = [[] for _ in range(len(texts))]
        for row, item, starts in self._candidates(docs):
            matches[row] += self._verify(docs, row, item, starts)
        for row, passages in enumerate(matches):
            if passages:
                spans = docs.character_spans(row)
                matches[row] = [
                    (spans[a, 0], spans[b - 1, 1], *rest) for a, b, *rest in passages
                ]
        return matches

    def _candidates(
        self, docs: _TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield each candidate's text row, item and the word positions of its matched shingles."""
        for size, hashes in docs.shingle_hashes(self._indexes):
            index = self._indexes[size]
            hits = index.search(hashes)
            hits = hits[docs.within_one_text(hits, size)]
            hits_by_row = Ragged(hits, hits.searchsorted(docs.words.offsets))
            for row in np.flatnonzero(hits_by_row.lengths).tolist():
                starts = hits_by_row.row(row)
                for item, mask in index.covered(
                    hashes[starts], self._matching.min_similarity
                ):
                    yield row, item, starts[mask].tolist()

    def _verify(
        self, docs: _TokenizedTexts, row: int, item: int, starts: list[int]
    ) -> Iterator[tuple]:
        """Yield the item's matches in a text as word spans that start and end on a shared shingle."""
        words = self._items.spell(*self._items.words.offsets[item : item + 2])
        size = min(self._matching.shingle_words, len(words))
        offset = int(docs.words.offsets[row])
        doc_shingles = {
            start - offset: tuple(docs.spell(start, start + size)) for start in starts
        }
        overlap = Overlap(_weighted_shingles(words, size), doc_shingles)
        for first, last, similarity in overlap.passages(self._matching.min_similarity):
            yield first, last + size, self._ids[item], similarity


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more tables of about ``shard_bytes`` each."""
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    total_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 8), 1)").first()[
        0
    ]
    n_shards = math.ceil(total_bytes / shard_bytes)
    for shard_id in range(n_shards):
        in_shard = pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        yield items.filter(in_shard).distinct().toArrow()


def _detect_leaks(items: pa.Table, config: MatchConfig) -> Column:
    @arrow_udf(_LEAKS_SCHEMA)
    def benchmark_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BenchmarkIndex(items, config)
        for texts in batches:
            results = map(index.leaks, text_chunks(texts, _CHUNK_BYTES))
            yield pa.array(
                [leaks for chunk in results for leaks in chunk], pa.list_(_LEAK_FIELDS)
            )

    return benchmark_leaks(sanitize_text("text"))


def _text_digest() -> Column:
    return sha2(sanitize_text("text"), 256)


def _materialize_leaks(
    docs: DataFrame, items: pa.Table, config: MatchConfig
) -> DataFrame:
    """Materialize one ``digest, leak`` row per matched passage of each distinct text."""
    texts = docs.select("text", _text_digest().alias("digest"))
    leaks_df = texts.select(
        "digest", explode(_detect_leaks(items, config)).alias("leak")
    )
    return materialize(leaks_df.distinct())


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add a column listing the passages in ``text`` that match a benchmark item.

    ``benchmark`` has the columns ``item_id, text``. ``output_col`` is a sorted array of ``start,
    end, item_id, similarity`` and replaces any existing column of that name. Spans are measured in
    code points, are end-exclusive, and extend to the nearest whitespace. A passage runs from its
    first matched shingle to its last, regardless of the gaps between them.

    All rows are returned, including duplicates. Texts and items that are null or have no words
    produce no matches, and neither does an empty benchmark. An item shorter than the shingle size
    is treated as a single shingle, so filter out trivial items first. Duplicate items count once;
    identical items with different ids are each reported.
    """
    shards = _shard_benchmark(benchmark, config.slice_bytes)
    leaks = _detect_leaks(next(shards), config)
    digest_col, json_col = (
        unique_column_name(f"{output_col}_{name}", docs)
        for name in ("digest", "listed")
    )
    if leak_dfs := [_materialize_leaks(docs, items, config) for items in shards]:
        # Serialize the arrays as JSON so that the join can measure their size.
        by_digest = reduce(DataFrame.union, leak_dfs).groupBy("digest")
        lookup_df = by_digest.agg(to_json(collect_list("leak"))).toDF(
            digest_col, json_col
        )
        docs = lookup_join(
            docs.withColumn(digest_col, _text_digest()), lookup_df, [digest_col], "left"
        )
        leaks = concat(leaks, from_json(coalesce(json_col, lit("[]")), _LEAKS_SCHEMA))
    return docs.withColumn(output_col, array_sort(leaks)).drop(digest_col, json_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows in which :func:`mark_leaks` finds no leaks, preserving all columns."""
    leaks_col = unique_column_name("leaks", docs)
    return (
        mark_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
