"""SimHash near-duplicate grouping tests against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from platterwatch.llm import gray_index, queries, simhash
from platterwatch.operators import joins
from platterwatch.scratch import create_small_df
from tests.llm.corpus import assert_columns_preserved, documents, generate_text
from tests.support import assert_same_rows


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    """Return the smallest index in each fingerprint's connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_fingerprints(count):
    """Generate a mix of random fingerprints, near-duplicate chains and one dense cluster."""
    rng = random.Random(0)
    fingerprints = [0, (1 << 64) - 1, 1 << 63]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        clustered = fingerprints[1] ^ rng.getrandbits(64) & 0xA010_0301_0040_8205
        fingerprints.append(
            rng.choice(
                [
                    rng.getrandbits(64),
                    fingerprints[-1] ^ flip_mask,
                    fingerprints[-1] ^ flip_mask,
                    clustered,
                ]
            )
        )
    return fingerprints


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 1000, (1 << 63) - 1, 1 << 63, (1 << 64) - 1]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    ranks_df = create_small_df(spark, zip(codes), "code bigint").select(
        gray_index.gray_rank(col("code"))
    )
    assert [rank + (1 << 63) for (rank,) in ranks_df.collect()] == ranks


@pytest.mark.parametrize(("count", "radius"), [(1, 2), (5, 0), (700, 2), (700, 5)])
def test_gray_index_matches_brute_force_hamming_search(count, radius):
    query_fingerprints = np.array(generate_fingerprints(800), np.uint64)
    fingerprints = np.sort(query_fingerprints[:count])
    expected = np.nonzero(
        np.bitwise_count(query_fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert sorted(
        zip(*gray_index.GrayIndex(fingerprints).search(query_fingerprints, radius))
    ) == list(zip(*expected))


def test_groups_across_index_runs_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    fingerprints = generate_fingerprints(2000)
    fingerprints += [fingerprints[77]] * 1000
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, enumerate(signed), "doc_id bigint, fingerprint bigint"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, run_rows=60).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, enumerate(reference_connected_components(fingerprints, 2))
    )


def test_query_handles_edge_case_texts(spark, tmp_path):
    long_text = generate_text(1, 20_000)
    texts = [
        None,
        "",
        " \x0b",
        "One",
        "one\ttwo",
        "ONE TWO",
        "É a b",
        "é a b",
        "a\xa0b c\x1fd",
        "a b c d",
    ]
    texts += [
        long_text,
        long_text.upper(),
        f"{long_text} end",
        "la la la la la di",
        generate_text(2, 300),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_connected_components(fingerprints, 2)
    assert components[:3] == [0] * 3 and components[12] == 10
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(tmp_path)),
        zip(
            range(len(texts)),
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            components,
        ),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    docs_df = documents(
        spark,
        [
            (3, text_a),
            (2, text_a),
            (2, text_a),
            (4, text_b),
            *[(None, text_b)] * 2,
            (6, None),
            (7, ""),
        ],
    )
    deduplicated_rows = assert_columns_preserved(
        simhash.drop_near_duplicates(docs_df), docs_df
    )
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [2, 4, None, None, 6]
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
