"""Sharded storage for a tokenized corpus, with access, count and search without decoding shards.

A store is a directory with two subdirectories:

``shards``
    One Zstandard-compressed file per shard. Each holds a single Parquet record: the bit planes of a
    wavelet matrix over the tokens of consecutive documents, plus those documents' ids and lengths.
    Spark's output committer publishes the files, so a failed task leaves no partial or duplicate
    shard. :meth:`Shard.open` reads a shard without Spark.
``manifest``
    One row per shard with its file name and ``start``, the token count of all preceding shards.
    It is written last, so a store without a manifest is incomplete.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64, zeroifnull

from platterwatch.llm.batches import (
    Ragged,
    lengths_to_offsets,
    text_chunks,
    sanitize_text,
)
from platterwatch.llm.tokenizing import Encoder, read_tokenizer, worker_encoder
from platterwatch.llm.wavelet import BitPlane, WaveletMatrix
from platterwatch.operators.joins import lookup_join
from platterwatch.operators.ordering import preceding_rows_window
from platterwatch.scratch import create_small_df

SHARD_TOKENS = 1 << 22
_OCCURRENCE_BATCH_SIZE = 1 << 16
# ``part`` is the writing task's range partition, and ``offset`` is the token offset within it.
_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
)


class Shard(NamedTuple):
    """The ids, shard-relative start offsets and tokens of consecutive documents."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of_record(cls, records: pa.RecordBatch | pa.Table, row: int) -> "Shard":
        offsets = lengths_to_offsets(records["lengths"][row].values.to_numpy())
        planes = [
            BitPlane(packed, int(offsets[-1]))
            for packed in records["planes"][row].as_py()
        ]
        return cls(records["doc_ids"][row].values, offsets, WaveletMatrix(planes))

    @classmethod
    def open(cls, path: str) -> "Shard":
        """Read a shard file without Spark, e.g. from a training job."""
        return cls.of_record(pq.read_table(path), 0)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple]:
    """Yield ``(doc_id, tokens)`` for each document, with ``end_id`` appended to the tokens."""
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in text_chunks(batch["text"]):
            ids = encoder.encode(texts)
            values = np.insert(ids.values, ids.offsets[1:], end_id)
            terminated = Ragged(values, lengths_to_offsets(ids.lengths + 1))
            yield from (
                (next(doc_ids), terminated.row(row)) for row in range(len(texts))
            )


def _group_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    """Group whole documents into shards, emitting each once it reaches ``shard_tokens`` tokens."""
    shard, n_tokens = [], 0
    for doc_id, tokens in documents:
        shard.append((doc_id, tokens))
        n_tokens += len(tokens)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _shard_records(
    batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for shard in _group_into_shards(
        _encode_documents(batches, worker_encoder(tokenizer), end_id), shard_tokens
    ):
        doc_ids, tokens = zip(*shard)
        matrix = WaveletMatrix.of(np.concatenate(tokens))
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_tokens": [len(matrix)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [list(map(len, tokens))],
                "planes": [[plane.packed for plane in matrix.planes]],
            }
        )
        offset += len(matrix)


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Add the global token offset ``start``. Only per-partition totals go through a single task."""
    partition_offsets = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "part",
            F.sum("n_tokens").over(preceding_rows_window([], "part")).alias("before"),
        )
    )
    start = zeroifnull("before") + col("offset")
    return (
        shards.join(partition_offsets, "part").withColumn("start", start).drop("before")
    )


class TokenStore:
    """A directory of token shards. Positions are zero-based token offsets across the store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        end_id: int,
        tokenizer_path: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize ``doc_id, text`` rows into a new store, appending ``end_id`` to each full text.

        Documents are sorted by id ascending, nulls first, with ties broken by a hash of the text.
        Every row is written, including duplicates. A null or empty text produces only ``end_id``.
        Documents are never split, so a shard can exceed ``shard_tokens``. Extra columns are
        ignored, and empty input produces an empty store.
        """
        tokenizer = read_tokenizer(tokenizer_path)
        build_records = partial(
            _shard_records,
            tokenizer=tokenizer,
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        texts = docs.select(
            col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        (
            texts.withColumn("tie", xxhash64("text"))
            .orderBy("doc_id", "tie")
            .mapInArrow(build_records, _SHARD_SCHEMA)
            .write.options(
                **{"maxRecordsPerFile": 1, "parquet.enable.dictionary": False}
            )
            .parquet(f"{path}/shards", compression="zstd")
        )
        store = cls(docs.sparkSession, path)
        files = store._records().withColumn("file", col("_metadata.file_name"))
        files = files.select("part", "offset", "n_tokens", "file")
        _with_global_offsets(files).write.parquet(f"{path}/manifest")
        return store

    def manifest(self) -> DataFrame:
        """Return ``part, offset, n_tokens, file, start`` for each shard."""
        return self._spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, token_ids`` for each document, including its end token."""

        def decode_shard(shard: Shard, start: int) -> Iterator[dict]:
            values = shard.tokens.values().astype(np.int32)
            token_ids = pa.ListArray.from_arrays(shard.offsets.astype(np.int32), values)
            yield {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "token_ids": token_ids,
            }

        return self._per_shard(
            decode_shard, "doc_id bigint, start bigint, token_ids array<int>"
        )

    def checksums(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids_crc32``. The CRC covers little-endian uint32 ids."""

        def compute_checksums(shard: Shard, start: int) -> Iterator[dict]:
            ids = Ragged(shard.tokens.values().astype("<u4"), shard.offsets)
            yield {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids_crc32": [
                    zlib.crc32(ids.row(row)) for row in range(len(shard.doc_ids))
                ],
            }

        return self._per_shard(
            compute_checksums,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )

    def access(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position, token_id`` for in-range positions, reading only the shards needed."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: Shard, start: int) -> Iterator[dict]:
            lo, hi = np.searchsorted(
                unique_positions, [start, start + len(shard.tokens)]
            )
            in_shard = unique_positions[lo:hi]
            yield {
                "position": in_shard,
                "token_id": shard.tokens.access(in_shard - start),
            }

        positions_col = create_small_df(
            self._spark, [(unique_positions.tolist(),)], "positions array<bigint>"
        ).scalar()
        shards = self.manifest().withColumn("asked", positions_col)
        shards = shards.filter(
            "exists(asked, at -> start <= at AND at < start + n_tokens)"
        )
        files = [file for (file,) in shards.select("file").collect()]
        return self._per_shard(
            look_up_tokens, "position bigint, token_id bigint", files
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, occurrences`` for the given ids, via two rank queries per shard plane."""
        unique_ids = sorted(set(map(int, token_ids)))

        def count_in_shard(shard: Shard, _: int) -> Iterator[dict]:
            counts = np.fromiter(map(shard.tokens.count, unique_ids), np.int64)
            yield {"token_id": np.array(unique_ids, np.int64), "n": counts}

        shard_counts = self._per_shard(count_in_shard, "token_id bigint, n bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def locate(self, token_id: int) -> DataFrame:
        """Return ``position, doc_id`` and the in-document ``offset`` of each occurrence of a token."""

        def find_occurrences(shard: Shard, start: int) -> Iterator[dict]:
            for batch_start in range(
                0, shard.tokens.count(token_id), _OCCURRENCE_BATCH_SIZE
            ):
                positions = shard.tokens.locate(
                    token_id, slice(batch_start, batch_start + _OCCURRENCE_BATCH_SIZE)
                )
                rows = np.searchsorted(shard.offsets, positions, side="right") - 1
                offset = positions - shard.offsets[rows]
                yield {
                    "position": start + positions,
                    "doc_id": shard.doc_ids.take(rows),
                    "offset": offset,
                }

        return self._per_shard(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def _records(self, files: Sequence[str] | None = None) -> DataFrame:
        shards_dir = f"{self.path}/shards"
        paths = (
            [shards_dir]
            if files is None
            else [f"{shards_dir}/{file}" for file in files]
        )
        return self._spark.read.schema(_SHARD_SCHEMA).parquet(*paths)

    def _per_shard(
        self,
        func: Callable[[Shard, int], Iterator[dict]],
        schema: str,
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard and its global offset, in the task that reads its file."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, start in enumerate(batch["start"].to_pylist()):
                    yield from map(
                        pa.record_batch, func(Shard.of_record(batch, row), start)
                    )

        partition_offsets = self.manifest().filter("offset = 0").select("part", "start")
        shards = lookup_join(self._records(files), partition_offsets, ["part"])
        return shards.withColumn("start", expr("start + offset")).mapInArrow(
            process_batches, schema
        )
