"""Link 64-bit fingerprints within a Hamming radius using a hierarchical index in Gray code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Fingerprints that are adjacent in Gray order share most of their leading bits.
Each index node stores the bits common to all fingerprints in its subtree, except those already
stored by its ancestors. A search accumulates the distance as it descends and prunes a subtree as
soon as the distance exceeds the radius. There are no false negatives.

Spark's range partitioning splits the order into evenly sized runs, so clusters of similar
fingerprints do not skew the partitions. Each run is indexed by one task. An upper-level index, with
one leaf per partition, determines which other runs a fingerprint must probe. The number of probes
grows as ``log(n_runs) ** radius``, and each probe shuffles 16 bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    call_function,
    col,
    lit,
    spark_partition_id,
)

from platterwatch.scratch import materialize, create_small_df

RUN_ROWS = 2_000_000
_FANOUT = 4
_QUERY_BATCH_SIZE = 256
_FINGERPRINT_BATCH_SCHEMA = "run int, visiting boolean, rank bigint, fingerprints array<bigint>, ids array<bigint>"


def gray_rank(fingerprint: Column) -> Column:
    """Return a 64-bit word's rank in the reflected Gray code, starting at the minimum bigint."""
    shifts = array(*(lit(1 << step) for step in range(6)))
    return aggregate(
        shifts,
        fingerprint,
        lambda rank, shift: rank.bitwiseXOR(
            call_function("shiftrightunsigned", rank, shift)
        ),
    ).bitwiseXOR(lit(-(1 << 63)))


class GrayIndex:
    """A tree of masked bit patterns built from one or more leaves sorted in Gray order.

    Each leaf is a fingerprint or, if ``masks`` is given, a group whose known bits the mask selects.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = ~np.zeros_like(patterns) if masks is None else masks
        self.levels = []
        while len(patterns) > 1:
            starts = np.arange(0, len(patterns), _FANOUT)
            shared_ones = np.bitwise_and.reduceat(patterns & masks, starts)
            shared_masks = shared_ones | np.bitwise_and.reduceat(
                ~patterns & masks, starts
            )
            residual_masks = masks & ~np.repeat(shared_masks, _FANOUT)[: len(masks)]
            self.levels.insert(0, (patterns & residual_masks, residual_masks))
            patterns, masks = shared_ones, shared_masks
        self.levels.insert(0, (patterns & masks, masks))

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of query-leaf pairs that differ in at most ``radius`` known bits."""
        query_idx = np.arange(len(queries))
        batches = np.split(query_idx, query_idx[_QUERY_BATCH_SIZE::_QUERY_BATCH_SIZE])
        matches = [self._descend(queries, batch, radius) for batch in batches]
        return tuple(map(np.concatenate, zip(*matches)))

    def _descend(
        self, queries: np.ndarray, query_idx: np.ndarray, radius: int
    ) -> tuple:
        """Traverse the tree level by level, pruning query-node pairs that exceed ``radius``."""
        node = np.zeros(len(query_idx), np.int64)
        distance = np.zeros(len(query_idx), np.uint8)
        for patterns, masks in self.levels:
            child = node * _FANOUT + np.arange(_FANOUT)[:, None]
            diff_bits = patterns.take(child, mode="clip") ^ queries[query_idx]
            distance = distance + np.bitwise_count(
                diff_bits & masks.take(child, mode="clip")
            )
            in_radius = np.flatnonzero((distance <= radius) & (child < len(patterns)))
            query_idx = query_idx.take(in_radius, mode="wrap")
            node = child.take(in_radius)
            distance = distance.take(in_radius)
        return query_idx, node


class _FingerprintBatch(NamedTuple):
    """Fingerprints routed to a run, either as its members or as probes from another run."""

    run: int
    visiting: bool
    fingerprints: np.ndarray
    ids: np.ndarray


def _to_uint64(values: pa.Array) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _route_fingerprints(
    batches: Iterator[pa.RecordBatch], upper: GrayIndex, runs: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Batch fingerprints for their own run and for other runs that may contain a match.

    Each pair of runs is probed in one direction only, chosen by parity to balance the load.
    """
    for batch in batches:
        source_runs = batch["run"].to_numpy()
        rows, leaves = upper.search(_to_uint64(batch["fingerprint"]), radius)
        source, target = source_runs[rows], runs[leaves]
        should_probe = (source < target) ^ ((source + target) % 2 > 0)
        routed = np.flatnonzero((source == target) | should_probe)
        routed = routed[np.lexsort([rows[routed], source[routed], target[routed]])]
        rows = rows[routed]
        source = source[routed]
        target = target[routed]
        starts = np.flatnonzero(
            np.diff(target, prepend=-1) | np.diff(source, prepend=-1)
        )
        to_lists = partial(
            pa.ListArray.from_arrays, np.append(starts, len(rows)).astype(np.int32)
        )
        yield pa.record_batch(
            {
                "run": target[starts],
                "visiting": (source != target)[starts],
                "rank": batch["rank"].take(rows[starts]),
                "fingerprints": to_lists(batch["fingerprint"].take(rows)),
                "ids": to_lists(batch["id"].take(rows)),
            }
        )


def _read_fingerprint_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_FingerprintBatch]:
    for batch in batches:
        for run, is_probe, _, fingerprints, ids in zip(*batch.columns):
            yield _FingerprintBatch(
                run.as_py(),
                is_probe.as_py(),
                _to_uint64(fingerprints.values),
                ids.values.to_numpy(),
            )


def _reduce_to_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to stars, linking each id to the minimum id in its connected component."""
    ids, endpoints = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_root = root != np.arange(len(ids))
    return pa.record_batch({"a": ids[non_root], "b": ids[root[non_root]]})


def _search_runs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Index each run, then query the index with the run's members and incoming probes.

    A run's members must arrive in Gray order and before its probes.
    """
    for (_, is_probe), run_batches in groupby(
        _read_fingerprint_batches(batches), lambda batch: batch[:2]
    ):
        if not is_probe:
            run_batches = list(run_batches)
            index = GrayIndex(
                np.concatenate([batch.fingerprints for batch in run_batches])
            )
            member_ids = np.concatenate([batch.ids for batch in run_batches])
        for batch in run_batches:
            queries, leaves = index.search(batch.fingerprints, radius)
            yield _reduce_to_star_edges(batch.ids[queries], member_ids[leaves])


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have the non-null bigint columns ``id, fingerprint`` and no duplicate
    fingerprints. It is scanned several times. Each task holds about ``run_rows`` fingerprints and
    reduces its matching pairs to one edge per id.
    """
    spark = fingerprints.sparkSession
    n_runs = max(
        math.ceil(fingerprints.count() / run_rows),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = materialize(
        fingerprints.select(
            "id", "fingerprint", gray_rank(col("fingerprint")).alias("rank")
        )
        .repartitionByRange(n_runs, "rank")
        .sortWithinPartitions("rank")
        .withColumn("run", spark_partition_id())
    )
    summary = (
        sorted_df.groupBy("run")
        .agg(bit_and("fingerprint").alias("all"), bit_or("fingerprint").alias("any"))
        .toArrow()
        .sort_by("run")
    )
    if not summary:
        return create_small_df(spark, [], "a bigint, b bigint")
    shared_ones = _to_uint64(summary["all"])
    upper = GrayIndex(shared_ones, shared_ones | ~_to_uint64(summary["any"]))
    route = partial(
        _route_fingerprints, upper=upper, runs=summary["run"].to_numpy(), radius=radius
    )
    return (
        sorted_df.mapInArrow(route, _FINGERPRINT_BATCH_SCHEMA)
        .repartitionById(n_runs, "run")
        .sortWithinPartitions("run", "visiting", "rank")
        .mapInArrow(partial(_search_runs, radius=radius), "a bigint, b bigint")
    )
