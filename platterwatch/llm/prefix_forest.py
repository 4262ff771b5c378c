"""Largest inner products by a hash-prefix forest (Bawa, Condie and Ganesan 2005).

Each tree gives a vector a long string of bits, one per random hyperplane, and is nothing but the
sorted array of those strings. A query descends to its longest prefix match, and then all trees
ascend in step, each shorter prefix adding candidates. Those are scored exactly, unless a bound in
single precision proves that they cannot enter the result.

The ascent ends at the depth where any vector that could still enter the result has been met with
the wanted probability (Aumüller et al. 2019). Recall therefore needs no tuning to the data: close
neighbours end the search early, and data without structure makes it look at more candidates.

The vectors are dealt into shards of bounded size with a forest each, and the queries into blocks,
and a task searches one shard for one block. A first pass only descends. The scores that it finds
in all shards together let the second pass stop early in those that have nothing better.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from platterwatch.llm.batches import concat_ranges
from platterwatch.operators.ordering import top_k_per_group
from platterwatch.scratch import materialize

_HASH_BITS = 48
_HASH_BATCH_SIZE = 64
# From the start and the exclusive end of a range to the places on either side of it.
_NEIGHBOUR_OFFSETS = np.array([[1], [0]])
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class ForestConfig(NamedTuple):
    """``recall`` is the least chance to find each true neighbour; ``shard_bytes`` bounds a task."""

    trees: int = 128
    recall: float = 0.93
    shard_bytes: int = 64 << 20
    seed: int = 0


class _ForestShard:
    """A forest over vectors of one length.

    A string carries its tree's number above its bits, so one sorted array holds all trees.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, forest: ForestConfig):
        self._ids = ids
        self._vectors = vectors
        self._trees = forest.trees
        shape = (vectors.shape[1], forest.trees * _HASH_BITS)
        self._planes = np.random.default_rng(forest.seed).standard_normal(
            shape, np.float32
        )
        self._norms = np.linalg.norm(vectors, axis=1)
        self._extreme_norms = self._norms.min(), self._norms.max()
        self._directions = (vectors / self._norms[:, None]).astype(np.float32)
        self._cosine_error = (vectors.shape[1] + 4) * np.finfo(np.float32).eps
        strings = self.hash_strings(vectors).T.copy()
        self._rows = np.argsort(strings, axis=1).astype(np.int32).ravel()
        strings.sort(axis=1)
        # The last string belongs to no tree. It also stands before the first, at position -1.
        self._strings = np.append(strings, forest.trees << _HASH_BITS)

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's string in each tree."""
        packed = np.zeros((len(vectors), self._trees, 8), np.uint8)
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            part = vectors[start : start + _HASH_BATCH_SIZE]
            scaled = (part / np.abs(part).max(axis=1, keepdims=True)).astype(np.float32)
            bits = np.packbits(scaled @ self._planes > 0).reshape(
                len(part), self._trees, -1
            )
            packed[start : start + len(part), :, : _HASH_BITS // 8] = bits
        return packed.view("<i8")[:, :, 0] | np.arange(self._trees) << _HASH_BITS

    def search(
        self, query: "_Query", k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the best ``k`` candidates that reach the query's floor."""
        seen = self._ids == query.id
        ids, scores = np.empty(0, np.int64), np.empty(0)
        met = self._strings.searchsorted(query.strings)[None].repeat(2, axis=0)
        while True:
            outside = self._strings.take(met - _NEIGHBOUR_OFFSETS) ^ query.strings
            depth = _HASH_BITS - int(outside.min()).bit_length()
            bar = scores[-1] if len(scores) == k else query.floor
            safe_depth = self._safe_depth(bar / query.norm, recall)
            if depth < safe_depth:
                return ids, scores
            # Each level about doubles the candidates, so the deep ones are taken several at a time.
            skipped = (
                (depth - safe_depth) * 3 // 4
                if safe_depth
                else (k - len(ids)).bit_length()
            )
            depth = max(depth - skipped, 0)
            rest = (1 << _HASH_BITS - depth) - 1
            prefixes = query.strings & ~rest
            wider = self._strings.searchsorted([prefixes, prefixes + (rest + 1)])
            added = concat_ranges(
                np.minimum(met, wider).ravel(), np.abs(wider - met).ravel()
            )
            met, known = wider, seen.copy()
            seen.put(self._rows.take(added), True)
            rows = self._in_reach(np.flatnonzero(seen ^ known), query, bar)
            fresh = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query.vector)
            ids = np.append(ids, self._ids[rows[fresh >= bar]])
            scores = np.append(scores, fresh[fresh >= bar])
            best = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[best], scores[best]

    def _in_reach(self, rows: np.ndarray, query: "_Query", bar: float) -> np.ndarray:
        """The rows but those that stay below ``bar`` whatever was lost to rounding."""
        direction = (query.vector / query.norm).astype(np.float32)
        cosines = self._directions.take(rows, axis=0) @ direction + self._cosine_error
        return rows[~(cosines * self._norms.take(rows) * query.norm < bar)]

    def _safe_depth(self, bar: float, recall: float) -> int:
        """The longest prefix that a vector which scores ``bar`` likely shares in some tree."""
        cosine = min(bar / norm for norm in self._extreme_norms)
        if not cosine > -1:
            return 0
        if not recall:
            return _HASH_BITS + 1
        same_bit = 1 - math.acos(min(cosine, 1 - 1e-9)) / math.pi
        per_tree = 1 - (1 - recall) ** (1 / self._trees)
        return min(int(math.log(per_tree, same_bit)), _HASH_BITS)


class _Query(NamedTuple):
    """``floor`` is a score that ``k`` vectors are known to reach."""

    id: int
    vector: np.ndarray
    norm: float
    strings: np.ndarray
    floor: float


def _filter_by_dimension(table: pa.Table, length: int) -> tuple[pa.Table, np.ndarray]:
    table = table.filter(pc.equal(pc.list_value_length(table["embedding"]), length))
    values = pc.list_flatten(table["embedding"]).to_numpy()
    return table, values.astype(np.float64).reshape(-1, length)


def _limit_duplicates(
    ids: np.ndarray, vectors: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct vector under its ``n`` least ids."""
    _, groups = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort([ids, groups])
    places = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return ids[order[places < n]], vectors[order[places < n]]


def _search_cell(
    stored: pa.Table, asked: pa.Table, k: int, forest: ForestConfig
) -> pa.Table:
    found = [_RESULT_SCHEMA.empty_table()]
    for length in pc.unique(pc.list_value_length(asked["embedding"])).to_pylist():
        rows, vectors = _filter_by_dimension(stored, length)
        if not rows:
            continue
        # Copies tie, so a result holds none but the first k that are not the query itself.
        shard = _ForestShard(
            *_limit_duplicates(rows["vec_id"].to_numpy(), vectors, k + 1), forest
        )
        rows, vectors = _filter_by_dimension(asked, length)
        query_ids = rows["vec_id"].to_numpy()
        floors = rows["floor"].to_pylist()
        norms = np.linalg.norm(vectors, axis=1)
        queries = map(
            _Query, query_ids, vectors, norms, shard.hash_strings(vectors), floors
        )
        ids, scores = zip(*(shard.search(query, k, forest.recall) for query in queries))
        owners = np.repeat(query_ids, list(map(len, ids)))
        found.append(
            pa.table(
                [owners, np.concatenate(ids), np.concatenate(scores)], _RESULT_SCHEMA
            )
        )
    return pa.concat_tables(found)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return (
        vectors.filter(
            f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _count_shards(vectors: DataFrame, forest: ForestConfig) -> int:
    """Into how many parts of ``shard_bytes`` the vectors fall, together with their strings."""
    size = vectors.selectExpr(
        f"sum(12 * size(embedding) + {12 * forest.trees})"
    ).first()[0]
    return math.ceil((size or 1) / forest.shard_bytes)


def _group_by_cell(
    vectors: DataFrame, own: tuple[str, int], other: tuple[str, int]
) -> GroupedData:
    """Deal vectors along one side of the grid of cells, and copy them along the other."""
    return vectors.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id), {own[1]})) AS {own[0]}",
        f"explode(sequence(0, {other[1] - 1})) AS {other[0]}",
    ).groupBy("shard", "block")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query.

    Both tables have ``vec_id, embedding``; further columns are ignored. A query's candidates are
    all vectors of its length but that with its own id, and it gets all of them if they are fewer
    than ``k``. Scores are exact, in double precision, and ties go to the smaller id. Rows take no
    part if their id is null, or their vector is null, empty or zero or has a null or non-finite
    component. Of rows with one id, that with the greatest vector counts, once. Empty tables give no
    rows.
    """
    vectors, queries = materialize(_clean_vectors(vectors)), materialize(
        _clean_vectors(queries)
    )
    # A further block copies and indexes all vectors again, so idle cores get shards instead.
    n_blocks = _count_shards(queries, forest)
    per_block = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    n_shards = max(_count_shards(vectors, forest), per_block)
    shards = ("shard", n_shards)
    blocks = ("block", n_blocks)

    def search(asked: DataFrame, per_shard: int, recall: float) -> DataFrame:
        settings = forest._replace(recall=recall)
        cells = _group_by_cell(vectors, shards, blocks).cogroup(
            _group_by_cell(asked, blocks, shards)
        )
        return cells.applyInArrow(
            lambda stored, block: _search_cell(stored, block, per_shard, settings),
            "query_id bigint, vec_id bigint, score double",
        )

    def best(found: DataFrame) -> DataFrame:
        return top_k_per_group(found, ["query_id"], [desc("score"), "vec_id"], k)

    # A shard holds its share of the best k. Asking for twice that leaves room for chance.
    share = min(math.ceil(2 * k / n_shards), k)
    first = materialize(
        best(search(queries.withColumn("floor", lit(-math.inf)), share, 0))
    )
    floors = first.filter(col("position") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    floored = queries.join(floors, "vec_id", "left").fillna(-math.inf, ["floor"])
    # The second pass may stop above what the first has found, so both count.
    both = first.union(best(search(floored, k, forest.recall))).groupBy(
        "query_id", "vec_id"
    )
    return best(both.agg(F.max("score").alias("score"))).selectExpr(
        "query_id", "position AS rank", "vec_id", "score"
    )
