"""Decontamination tests against a brute-force reference, using synthetic items and documents."""

import random
from collections import Counter
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from platterwatch.llm import decontamination
from platterwatch.llm.hamming_blocks import BlockIndex
from platterwatch.operators import joins
from platterwatch.scratch import get_checkpoint_dir, create_small_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    get_query_plan,
    generate_text,
)


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def leaks_by_id(docs_df, benchmark_df, **config_kwargs):
    marked_df = decontamination.mark_leaks(
        docs_df, benchmark_df, decontamination.MatchConfig(**config_kwargs)
    )
    return dict(marked_df.select("doc_id", "leaks").collect())


def best_similarity(text, item):
    def compute_shingle_weights(words):
        weights = Counter()
        for start in range(len(words) - 4):
            shingle = tuple(words[start : start + 5])
            weights[shingle] += sum(min(max(len(word) - 2, 1), 3) for word in shingle)
        return weights

    item_weights = compute_shingle_weights(item.split())
    return (
        item_weights & compute_shingle_weights(text.split())
    ).total() / item_weights.total()


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_block_index_matches_brute_force_hamming_search(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(3000)
    )
    query_fingerprints = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    matches = BlockIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(query_fingerprints, np.uint64)
    )
    assert set(zip(*matches)) == {
        (query_idx, entry_idx, distance)
        for query_idx, query in enumerate(query_fingerprints)
        for entry_idx, entry in enumerate(fingerprints)
        if (distance := (query ^ entry).bit_count()) <= radius
    }


def test_finds_exact_match_spans_at_any_length_and_offset(spark, capsys):
    lengths = [3, 5, 8, 15, 31, 47, 130, 5000]
    items = [(n, generate_text(1000 + n, length)) for n, length in enumerate(lengths)]
    rows, expected = [], {}
    for item_id, item in items:
        for words_before, words_after in (
            (0, 0),
            (0, 9),
            (4090, 0),
            (30_000 * (item_id == 4), 77),
        ):
            prefix = f"😀 {generate_text(len(rows), words_before)}\n"
            expected[len(rows)] = [(len(prefix), len(prefix) + len(item), item_id, 1.0)]
            rows.append(
                (
                    len(rows),
                    f"{prefix}{item} {generate_text(500 + len(rows), words_after)}",
                )
            )
    docs_df = documents(spark, rows)
    assert leaks_by_id(docs_df, make_benchmark_df(spark, items)) == expected
    assert (
        leaks_by_id(docs_df, make_benchmark_df(spark, items), slice_bytes=15_000)
        == expected
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, items)
    )
    assert "Exchange" not in get_query_plan(clean_df, capsys)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_slicing_preserves_results_without_checkpointing_text(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = [(n or None, generate_text(3000 + n, 60)) for n in range(8)]
    edited_text = " ".join(f"{text.rpartition(' ')[0]} changed" for _, text in items)
    marker = "a sentence that stands only in these documents"
    rows = [(n, f"{marker} {items[max(n - 292, 0)][1]}") for n in range(300)]
    docs_df = documents(
        spark, [*rows, rows[0], (None, edited_text), (300, marker), (301, None)]
    )
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))

    def collect_marked_rows(**config_kwargs):
        config = decontamination.MatchConfig(**config_kwargs)
        marked_df = decontamination.mark_leaks(
            docs_df, make_benchmark_df(spark, items), config
        )
        assert marked_df.columns == docs_df.columns
        return marked_df.orderBy("doc_id").collect()

    sliced_rows = collect_marked_rows(slice_bytes=1200)
    assert sliced_rows == collect_marked_rows()
    assert Counter(len(row.leaks) for row in sliced_rows) == {
        1: 301,
        len(items): 1,
        0: 2,
    }
    new_files = set(checkpoint_dir.rglob("part-*")) - existing_files
    assert new_files and not any(
        marker.encode() in file.read_bytes() for file in new_files
    )


def test_finds_edited_copies_only_when_they_meet_threshold(spark):
    rng = random.Random(0)
    items = [(n, generate_text(2000 + n, rng.randint(20, 90))) for n in range(100)]
    rows = []
    for doc_id in range(400):
        words = items[doc_id % 100][1].split()
        for _ in range(doc_id // 100 + 1):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["changed"], [words[position], "added"]]
            )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 10)} {' '.join(words)} {generate_text(-doc_id - 900, 10)}",
            )
        )
    actual = leaks_by_id(documents(spark, rows), make_benchmark_df(spark, items))

    max_similarity = {
        doc_id: best_similarity(text, items[doc_id % 100][1]) for doc_id, text in rows
    }
    for doc_id, leaks in actual.items():
        assert all(leak.item_id == doc_id % 100 for leak in leaks)
        assert all(
            0.8 <= leak.similarity <= max_similarity[doc_id] + 1e-12 for leak in leaks
        )
    assert all(
        actual[doc_id] for doc_id in max_similarity if max_similarity[doc_id] >= 0.8
    )


def test_finds_truncated_and_reworded_copies_that_meet_threshold(spark):
    items = [(n, generate_text(4000 + n, 30 + 3 * n)) for n in range(50)]
    rows, expected = [], {}
    for item_id, item in items:
        words = item.split()
        trim_count = len(words) * 15 // 100
        middle = len(words) // 2
        reworded = [*words[:middle], *["changed"] * 3, *words[middle + 3 :]]
        for variant in (
            words[:-trim_count],
            words[trim_count:],
            words[: -2 * trim_count],
            reworded,
        ):
            for padding in (0, 20):
                text = " ".join(
                    [generate_text(1, padding), *variant, generate_text(2, padding)]
                )
                similarity = best_similarity(text, item)
                expected[len(rows)] = (
                    [(item_id, similarity)] if similarity >= 0.8 else []
                )
                rows.append((len(rows), text))
    actual = leaks_by_id(documents(spark, rows), make_benchmark_df(spark, items))
    assert {
        n: [(leak.item_id, leak.similarity) for leak in actual[n]] for n in actual
    } == expected


def test_span_includes_insertions_and_excludes_surrounding_text(spark):
    words = generate_text(5000, 60).split()
    item = " ".join(words)
    prefix = f"{generate_text(1, 20)} Question: "
    variants = [[*words[:30], *["aside"] * n, *words[30:]] for n in (1, 3, 5, 40, 5000)]
    variants += [words[6:], words[:-6], words[-6:] + words[:-6]]
    rows, expected = [], {}
    for doc_id, variant in enumerate(map(" ".join, variants)):
        rows.append((doc_id, f"{prefix}{variant} {generate_text(2, 20)}"))
        expected[doc_id] = [
            (len(prefix), len(prefix) + len(variant), 1, best_similarity(variant, item))
        ]
    assert (
        leaks_by_id(documents(spark, rows), make_benchmark_df(spark, [(1, item)]))
        == expected
    )


def test_adjacent_matches_have_separate_spans(spark):
    words = generate_text(5001, 100).split()
    variants = (
        words,
        words[10:],
        words[:-10],
        [*words[:50], *["aside"] * 70, *words[50:]],
    )
    item, rows, expected = " ".join(words), [], {}
    for doc_id, (first, second) in enumerate(
        product(map(" ".join, variants), repeat=2)
    ):
        text = f"{first} then {second}"
        rows.append((doc_id, text))
        expected[doc_id] = [
            (0, len(first), 1, best_similarity(first, item)),
            (len(text) - len(second), len(text), 1, best_similarity(second, item)),
        ]
    assert (
        leaks_by_id(documents(spark, rows), make_benchmark_df(spark, [(1, item)]))
        == expected
    )


def test_handles_edge_case_rows_and_normalizes_text(spark):
    item = "Die große Straße führt über den Fluss, dann weiter bis zum alten Markt."
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    first_half, second_half = item.split(", ")
    rows = [
        *[(1, f"Frage:{item.upper()}!!")] * 2,
        (2, item.replace(" ", "\xa0—\n").replace("ü", "ü")),
        (3, f"前言{cjk_item}后记"),
        (None, None),
        *[(5, "")] * 2,
        (6, first_half),
        (7, second_half),
        (8, " ".join(reversed(item.split()))),
        (9, "?!"),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, cjk_item), (3, None), (4, "?!"), (5, item)]
    )
    docs_df = documents(spark, rows).coalesce(1)
    clean_rows = assert_columns_preserved(
        decontamination.drop_contaminated(docs_df, benchmark_df), docs_df
    )
    assert Counter(row.doc_id for row in clean_rows) == Counter(
        [None, 5, 5, 6, 7, 8, 9]
    )
    assert [leak.item_id for leak in leaks_by_id(docs_df, benchmark_df)[1]] == [1, 5]


def test_empty_tables(spark):
    assert leaks_by_id(
        documents(spark, [(1, "some words")]), make_benchmark_df(spark, [])
    ) == {1: []}
    assert leaks_by_id(
        documents(spark, [(1, None)]), make_benchmark_df(spark, [(1, "a b")])
    ) == {1: []}
    assert (
        leaks_by_id(documents(spark, []), make_benchmark_df(spark, [(1, "some words")]))
        == {}
    )
