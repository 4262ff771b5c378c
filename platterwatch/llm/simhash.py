"""Near-duplicate document detection with SimHash (Charikar 2002; Manku et al. 2007).

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so exact duplicates add no search cost.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from platterwatch.llm.batches import sanitize_text
from platterwatch.llm.gray_index import RUN_ROWS, find_hamming_edges
from platterwatch.operators.components import connected_components
from platterwatch.operators.joins import lookup_join
from platterwatch.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Every shingle of
    ``shingle_words`` words, including repeats, is hashed with XXH64; a shorter text forms a single
    shingle. A bit is set if it is set in more than half of the hashes, so ties give a zero bit.
    Nulls and texts without words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _simhash(text.as_buffer().to_pybytes(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return simhash(sanitize_text(text))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Add ``component_id``, the connected component's minimum doc_id, to ``doc_id, fingerprint``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = materialize(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, run_rows)
    )
    duplicate_roots = (
        distinct_fingerprints.join(components.toDF("id", "root"), "id", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(root, id) AS root")
    )
    return lookup_join(
        fingerprints, duplicate_roots, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "if(doc_id IS NULL, NULL, coalesce(root, doc_id)) AS component_id",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row.

    Null and empty texts have fingerprint zero and are grouped like any other text. Duplicate rows
    are preserved. Rows with a null id are not grouped and get a null ``component_id``. Extra
    columns are ignored, and empty input produces an empty result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the lowest-id document in each near-duplicate group, with all its columns.

    Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = materialize(
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(count("*").alias("times"), expr("any(doc_id = component_id) AS leads"))
        .filter("times > 1 OR NOT leads")
    )
    unique_docs = lookup_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_canonical_ids = duplicates.filter("leads").select("doc_id")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        lookup_join(
            docs, repeated_canonical_ids, ["doc_id"], "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )
