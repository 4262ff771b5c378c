"""Mix sources to target weights, where a document may belong to several sources.

1. Aggregate documents by *pattern*, the set of sources they belong to.
2. Allocate the patterns' words to source quotas with a min-cost flow. Each additional epoch over a
   pattern costs more, so a source repeats shared documents only when it has no less-used ones.
3. Order each pattern's documents on a ring by a seeded hash (the ``lot`` column), and assign its
   sources consecutive segments of that ring. Once per epoch, a document is assigned to the segment
   that contains its midpoint.
4. Rebalance at segment boundaries, where a long document can make a source miss its quota. A few
   nearby documents may move across the boundary to reduce the error, so no document is split.

A segment is defined by its wraparound count and the hashes at its two boundaries, so the plan has
one row per pattern and is applied without shuffling documents. To locate the boundaries, a
pattern's n documents are aggregated into about sqrt(n) buckets, and only buckets that contain a
boundary are sorted. This distributes a source of any size across all tasks.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from platterwatch.llm.batches import lengths_to_offsets
from platterwatch.llm.min_cost_flow import min_cost_flow
from platterwatch.operators.joins import unique_column_name
from platterwatch.scratch import materialize, create_small_df

Source = str | None
Pattern = tuple[Source, ...]

_WORD = r"[^\x20\x09-\x0D]+"
_CUT_SCHEMA = "struct<lot bigint, moved array<bigint>>"
_MARKED_CUT_SCHEMA = pa.schema(
    {
        "ring": pa.int64(),
        "mark": pa.int64(),
        "lot": pa.int64(),
        "moved": pa.list_(pa.int64()),
    }
)
_SEGMENTS_SCHEMA = f"array<struct<source string, laps bigint, after {_CUT_SCHEMA}, through {_CUT_SCHEMA}>>"
_START_OF_RING = (-1, [])


class MixConfig(NamedTuple):
    """Configuration for a dataset mix.

    ``weights`` maps sources to weights, or is a callable that builds this mapping from the sorted
    list of sources (by code point, null last). Sources without a weight contribute nothing. The
    target size is ``total_share`` times the word count of all documents that have a source, and no
    document is sampled more than ``max_epochs`` times. Exceeding ``max_patterns`` patterns raises
    an error, which bounds the size of the broadcast plan. The ``neighbours`` documents nearest to
    each segment boundary may move across it.
    """

    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]
    total_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    max_patterns: int = 100_000
    neighbours: int = 0


class SourceShare(NamedTuple):
    """A source's word count, its target, and how much of the target its documents can supply."""

    source: Source
    source_size: int
    target: float
    routed: int


def _source_sort_key(source: Source) -> tuple:
    return source is None, source or ""


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, redistributing any excess over ``max_epochs`` times a source's size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    budget = Fraction(total)
    weight_sum = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            budget * active_weights[source] / weight_sum, max_epochs * sizes[source]
        )
        targets[source] = float(target)
        budget = budget - target
        weight_sum = weight_sum - active_weights[source]
    return targets


def allocate_words(
    patterns: Mapping[Pattern, int], config: MixConfig
) -> tuple[list[SourceShare], dict[Source, dict[Pattern, int]]]:
    """Return each source's share and the number of words allocated to it from each pattern."""
    sources = sorted(
        {source for pattern in patterns for source in pattern}, key=_source_sort_key
    )
    patterns_by_source = {source: [] for source in sources}
    for pattern in patterns:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    sizes = {
        source: sum(map(patterns.get, group))
        for source, group in patterns_by_source.items()
    }
    weights = config.weights(sources) if callable(config.weights) else config.weights
    total = config.total_share * sum(patterns.values())
    targets = capped_targets(sizes, weights, total, config.max_epochs)
    capacity = {
        pattern: config.max_epochs * n_words for pattern, n_words in patterns.items()
    }

    # The combined targets of overlapping sources may exceed their documents' capacity. Solving the
    # same flow in reverse distributes the shortfall evenly among them.
    quotas = dict.fromkeys(sources, 0)
    requested = {source: round(target) for source, target in targets.items()}
    for allocation in min_cost_flow(requested, capacity, patterns_by_source).values():
        for source, n_words in allocation.items():
            quotas[source] += n_words
    flows = min_cost_flow(capacity, quotas, {pattern: pattern for pattern in patterns})
    return [
        SourceShare(src, sizes[src], targets[src], quotas[src]) for src in sources
    ], flows


def _select_rebalancing_moves(
    deltas: Mapping[int, int], gap: int, boundary_doc: int
) -> list[int]:
    """Select documents to move across a boundary to close ``gap``, given each move's word delta.

    Greedily moves each document that narrows the gap. A second attempt starts by moving the
    document that spans the boundary, since the others may be too short to compensate for it.
    """

    def close_gap(moved: list[int]) -> tuple[int, list[int]]:
        residual = gap - sum(map(deltas.get, moved))
        for doc_idx, delta in deltas.items():
            if doc_idx not in moved and abs(residual - delta) < abs(residual):
                moved = [*moved, doc_idx]
                residual = residual - delta
        return abs(residual), moved

    initial_moves = [[], [boundary_doc]] if boundary_doc in deltas else [[]]
    return min(map(close_gap, initial_moves), key=itemgetter(0))[1]


def _compute_bucket_cuts(bucket: pa.Table, neighbours: int) -> pa.Table:
    """Compute the cut point for each segment boundary in a bucket.

    A document may move only across its nearest boundary, which keeps segments disjoint.
    """
    bucket = bucket.sort_by("lot")
    ring, bucket_offset, boundaries = (
        bucket[name][0].as_py() for name in ("ring", "before", "marks")
    )
    hashes = bucket["lot"].to_numpy()
    sizes = bucket["size"].to_numpy()
    offsets = bucket_offset + lengths_to_offsets(sizes)
    midpoints = offsets[:-1] + sizes / 2
    nearest = np.searchsorted(
        [sum(pair) / 2 for pair in pairwise(boundaries)], midpoints
    )
    cuts = []
    for boundary_idx, boundary in enumerate(boundaries):
        n_before = np.searchsorted(midpoints, boundary)
        rows = np.flatnonzero((nearest == boundary_idx) & (sizes > 0))
        rows = rows[
            np.argsort(
                abs(midpoints[rows] - boundary) - sizes[rows] / 2, kind="stable"
            )[:neighbours]
        ]
        deltas = dict(zip(rows, np.where(rows < n_before, -sizes[rows], sizes[rows])))
        moved = _select_rebalancing_moves(
            deltas, boundary - offsets[n_before], np.searchsorted(offsets, boundary) - 1
        )
        last_hash = hashes[n_before - 1] if n_before else hashes[0] - 1
        cuts.append(
            {"ring": ring, "mark": boundary, "lot": last_hash, "moved": hashes[moved]}
        )
    return pa.Table.from_pylist(cuts, _MARKED_CUT_SCHEMA)


def _cuts(
    sizes_df: DataFrame, boundaries: list[tuple[Pattern, int, int]], neighbours: int
) -> dict:
    """Map each pattern and boundary to the last hash before it and the hashes moved across it.

    Each entry in ``boundaries`` is a pattern, its document count and a word offset on its ring.
    """
    spark, offsets_by_ring = sizes_df.sparkSession, {}
    for pattern, n_documents, offset in boundaries:
        n_buckets = min(math.isqrt(n_documents), n_documents // (neighbours + 1))
        offsets_by_ring.setdefault(
            (pattern, 63 - (n_buckets // 2).bit_length()), []
        ).append(offset)
    rings = create_small_df(
        spark,
        [
            (i, *ring, sorted(offsets))
            for i, (ring, offsets) in enumerate(offsets_by_ring.items())
        ],
        "ring bigint, pattern array<string>, shift int, marks array<bigint>",
    )
    bucketed_df = sizes_df.join(broadcast(rings), "pattern").selectExpr(
        "ring", "marks", "shiftright(lot, shift) AS bucket", "lot", "size"
    )
    boundary_buckets = (
        bucketed_df.groupBy("ring", "marks", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "through", F.sum("size").over(Window.partitionBy("ring").orderBy("bucket"))
        )
        .selectExpr(
            "ring",
            "bucket",
            "through - size AS before",
            "filter(marks, mark -> through - size < mark AND mark <= through) AS marks",
        )
        .where("size(marks) > 0")
    )
    cuts = (
        bucketed_df.drop("marks")
        .join(broadcast(boundary_buckets), ["ring", "bucket"])
        .groupBy("ring", "bucket", "before", "marks", "lot")
        .agg(F.sum("size").alias("size"))
        .groupBy("ring", "bucket")
        .applyInArrow(
            lambda rows: _compute_bucket_cuts(rows, neighbours),
            from_arrow_schema(_MARKED_CUT_SCHEMA),
        )
    )
    patterns = [pattern for pattern, _ in offsets_by_ring]
    return {
        (patterns[ring], offset): (last_hash, moved)
        for ring, offset, last_hash, moved in cuts.collect()
    }


def _assign_ring_segments(
    sizes_df: DataFrame,
    rings: Mapping[Pattern, tuple[int, int]],
    flows: Mapping[Source, Mapping],
    neighbours: int,
) -> DataFrame:
    """Assign each pattern's flows to consecutive segments of its ring.

    ``rings`` maps each pattern to its document count and word count.
    """
    segments, boundaries = {}, set()
    for pattern, (n_documents, n_words) in rings.items():
        segments[pattern], position = [], 0
        for source in (source for source in pattern if pattern in flows[source]):
            start, position = position, position + flows[source][pattern]
            segments[pattern].append(
                (source, divmod(start, n_words), divmod(position, n_words))
            )
            boundaries.add((pattern, n_documents, position % n_words))
    cuts = _cuts(sizes_df, list(boundaries), neighbours)

    def build_segment(
        pattern: Pattern, source: Source, start: tuple, end: tuple
    ) -> tuple:
        start_cut, end_cut = (
            cuts.get((pattern, offset), _START_OF_RING) for _, offset in (start, end)
        )
        return source, end[0] - start[0], start_cut, end_cut

    rows = [
        (pattern, [build_segment(pattern, *span) for span in spans])
        for pattern, spans in segments.items()
    ]
    return create_small_df(
        sizes_df.sparkSession,
        rows,
        f"pattern array<string>, stretches {_SEGMENTS_SCHEMA}",
    )


def _copies_per_source(segments: Column, doc_hash: Column) -> Column:
    """Return ``source, copies`` for each source that samples the document with this hash."""

    def is_before(cut: Column) -> Column:
        return (
            (doc_hash <= cut["lot"]) != array_contains(cut["moved"], doc_hash)
        ).cast("int")

    def count_copies(segment: Column) -> Column:
        copies = (
            segment["laps"]
            + is_before(segment["through"])
            - is_before(segment["after"])
        )
        return struct(segment["source"].alias("source"), copies.alias("copies"))

    draws = F.filter(transform(segments, count_copies), lambda draw: draw["copies"] > 0)
    return coalesce(draws, array())


def _total_copies(draws: Column) -> Column:
    return aggregate(
        draws, lit(0).cast("bigint"), lambda acc, draw: acc + draw["copies"]
    )


class DatasetMix:
    """A weighted mix of a ``doc_id, text`` table; ``sources`` is an array of each document's sources.

    A document's size is its word count, split on ASCII whitespace, or zero if the text is null.
    Null is a valid source, but a document with a null or empty source array is never sampled.
    Documents are never split, so a source deviates from its allocation by at most half a document
    per segment boundary. With ``neighbours``, the error is usually less than the shortest neighbour.
    Rows are not deduplicated, and rows with the same id (including null) are sampled together.
    :meth:`documents` preserves additional columns, and an empty table produces an empty mix.
    The result depends only on the rows and the config, not on row order or partitioning.
    """

    def __init__(self, docs: DataFrame, sources: Column, config: MixConfig):
        self._docs = docs
        self._pattern = array_sort(array_distinct(sources.cast("array<string>")))
        self._lot = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id"), 1)
        size = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("bigint")
        self._sized = materialize(
            docs.select(
                "doc_id",
                self._pattern.alias("pattern"),
                self._lot.alias("lot"),
                size.alias("size"),
            )
        )
        rings = self._rings(config.max_patterns)
        self.shares, flows = allocate_words(
            {pattern: n_words for pattern, (_, n_words) in rings.items()}, config
        )
        self._plan = broadcast(
            _assign_ring_segments(self._sized, rings, flows, config.neighbours)
        )

    def _rings(self, max_patterns: int) -> dict[Pattern, tuple[int, int]]:
        """Return the document count and word count for each pattern."""
        totals = (
            self._sized.where("size(pattern) > 0")
            .groupBy("pattern")
            .agg(count("*"), F.sum("size"))
            .orderBy("pattern")
            .take(max_patterns + 1)
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"More than {max_patterns} sets of sources; raise max_patterns"
            )
        return {
            tuple(pattern): (n_documents, n_words)
            for pattern, n_documents, n_words in totals
        }

    def selection(self) -> DataFrame:
        """Return ``doc_id, sources, size, draws, copies`` for each input row.

        ``draws`` is an array of ``source, copies`` structs.
        """
        draws = _copies_per_source(col("stretches"), col("lot"))
        return (
            self._sized.join(self._plan, "pattern", "left")
            .select(
                "doc_id", col("pattern").alias("sources"), "size", draws.alias("draws")
            )
            .withColumn("copies", _total_copies(col("draws")))
        )

    def documents(self) -> DataFrame:
        """Return each input row once per sampled copy, preserving all columns."""
        pattern_col, segments_col, copy_col = (
            unique_column_name(name, self._docs)
            for name in ("pattern", "stretches", "copy")
        )
        copies = _total_copies(_copies_per_source(col(segments_col), self._lot)).cast(
            "int"
        )
        return (
            self._docs.join(
                self._plan.toDF(pattern_col, segments_col),
                self._pattern == col(pattern_col),
            )
            .withColumn(copy_col, explode(array_repeat(lit(True), copies)))
            .drop(pattern_col, segments_col, copy_col)
        )
