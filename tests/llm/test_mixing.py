"""Source mixing tests against exhaustive search and a pure-Python ring sampler."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, inline

from platterwatch.llm import mixing, queries
from platterwatch.llm.min_cost_flow import min_cost_flow
from tests.llm.corpus import assert_columns_preserved, documents
from tests.support import assert_same_rows


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_exhaustive_search(seed):
    rng, capacity = random.Random(seed), 3
    arcs = {supplier: rng.sample("xyz", rng.randint(1, 2)) for supplier in "abc"}
    demand = {consumer: rng.randint(0, 4) for consumer in "xyz"}
    pairs = [(supplier, consumer) for supplier in arcs for consumer in arcs[supplier]]

    def score_flow(amounts):
        node_totals = Counter()
        for pair, amount in zip(pairs, amounts):
            node_totals.update(dict.fromkeys(pair, amount))
        feasible = all(
            amount <= demand.get(node, capacity) for node, amount in node_totals.items()
        )
        return (
            feasible,
            sum(amounts),
            -sum(node_totals[supplier] ** 2 for supplier in arcs),
        )

    flows = min_cost_flow(dict.fromkeys(arcs, capacity), demand, arcs, steps=capacity)
    best_score = max(
        map(score_flow, itertools.product(range(capacity + 1), repeat=len(pairs)))
    )
    assert (
        score_flow([flows[consumer].get(supplier, 0) for supplier, consumer in pairs])
        == best_score
    )


def test_capped_targets_redistributes_all_excess():
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 0, "e": 50}
    weights = {"a": 3, "b": 1, "c": 2, "d": 3}
    targets = mixing.capped_targets(sizes, weights, 900, 2)
    assert targets == {"a": 20, "b": 200, "c": 680, "d": 0, "e": 0}


def test_allocates_shared_documents_to_source_without_exclusive_documents():
    pattern_sizes = {("web",): 3200, ("web", "wiki"): 3200}
    _, flows = mixing.allocate_words(
        pattern_sizes, mixing.MixConfig({"web": 1, "wiki": 1}, total_share=1)
    )
    assert flows == {"web": {("web",): 3200}, "wiki": {("web", "wiki"): 3200}}


def test_shortfall_of_overlapping_sources_is_spread_evenly():
    shares, _ = mixing.allocate_words(
        {("a", "b"): 3200}, mixing.MixConfig({"a": 1, "b": 1}, total_share=4)
    )
    assert [(share.target, share.routed) for share in shares] == [(6400, 3200)] * 2


def test_overlapping_sources_match_reference_ring_sampling(spark):
    rng = random.Random(0)
    memberships = [["hot"]] * 4 + [
        ["b", "hot"],
        ["b", None, "b"],
        [None],
        ["unweighted"],
        [],
        None,
    ]
    rows = [(n, "w " * rng.randint(1, 90), rng.choice(memberships)) for n in range(900)]
    config = mixing.MixConfig(
        {"hot": 3, "b": 2, None: 1}, total_share=1.1, max_epochs=3, seed=5
    )
    docs_df = documents(spark, rows, "tags array<string>")
    mix = mixing.DatasetMix(docs_df, col("tags"), config)

    hash_by_id = dict(
        docs_df.selectExpr(
            "doc_id", "shiftrightunsigned(xxhash64(5, doc_id), 1)"
        ).collect()
    )
    rings = defaultdict(list)
    for doc_id, text, tags in sorted(rows, key=lambda row: hash_by_id[row[0]]):
        if tags:
            rings[tuple(dict.fromkeys(tags))].append((doc_id, len(text.split())))
    sorted_patterns = sorted(
        rings, key=lambda pattern: [source or "" for source in pattern]
    )
    _, flows = mixing.allocate_words(
        {pattern: sum(n for _, n in rings[pattern]) for pattern in sorted_patterns},
        config,
    )
    expected = Counter()
    for pattern, ring in rings.items():
        end_offsets = list(
            itertools.accumulate(flows[source].get(pattern, 0) for source in pattern)
        )
        position = 0
        for doc_id, size in ring * config.max_epochs:
            eligible_sources = [
                source
                for source, end in zip(pattern, end_offsets)
                if position + size / 2 < end
            ]
            expected.update((doc_id, source) for source in eligible_sources[:1])
            position += size

    sampled_df = mix.selection().select("doc_id", inline("draws"))
    assert_same_rows(sampled_df, [(*key, copies) for key, copies in expected.items()])
    copies_by_id = Counter(
        row.doc_id for row in assert_columns_preserved(mix.documents(), docs_df)
    )
    assert copies_by_id == Counter(doc_id for doc_id, _ in expected.elements())
    assert max(copies_by_id.values()) <= config.max_epochs


@pytest.mark.parametrize("seed", range(3))
def test_neighbours_reduce_allocation_error_from_long_documents(spark, seed):
    rng = random.Random(seed)
    memberships = [["a"], ["b"], ["c", "d", "e"]]
    rows = [
        (n, "w " * (rng.randint(0, 300) if n % 20 else 2000), memberships[n % 3])
        for n in range(360)
    ]
    docs_df = documents(spark, rows, "tags array<string>")

    def compute_max_error(neighbours):
        config = mixing.MixConfig(
            dict.fromkeys("abcde", 1), 1.05, seed=seed, neighbours=neighbours
        )
        mix = mixing.DatasetMix(docs_df, col("tags"), config)
        sampled_words = Counter()
        for row in mix.selection().collect():
            assert row.copies <= config.max_epochs
            sampled_words.update(
                {source: copies * row.size for source, copies in row.draws}
            )
        return max(
            abs(sampled_words[share.source] - share.routed) for share in mix.shares
        )

    assert compute_max_error(64) < 100 < compute_max_error(0)


def test_sample_sources_are_within_one_percent_of_target(spark, sample_tables):
    totals_df = (
        queries.source_mix(spark, sample_tables)
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        words == pytest.approx(target, rel=0.01)
        for _, target, words in totals_df.collect()
    )


def test_query_meets_targets_on_edge_cases_regardless_of_row_order(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "w\t" * rng.randint(1, 40), rng.choice(["B", "a", "a", "a", None]))
        for n in range(600)
    ]
    rows += [
        (600, None, "é"),
        (601, " ", "é"),
        (602, "w\xa0w " * 100_000, "z"),
        rows[0],
        (None, "w", "a"),
    ]
    for subdir, input_rows in (("one", rows), ("other", rows[::-1])):
        documents(spark, input_rows, "source string").write.parquet(
            f"{tmp_path}/{subdir}/documents.parquet"
        )
    result = queries.source_mix(spark, f"{tmp_path}/one").collect()
    assert Counter(result) == Counter(
        queries.source_mix(spark, f"{tmp_path}/other").collect()
    )

    sizes, sampled_words = Counter(), Counter()
    for row in result:
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    assert (len(result), sizes["é"], sizes["z"]) == (len(rows), 0, 100_000)
    weights = {"B": 3, "a": 1, "z": 2, "é": 3, None: 1}
    targets = mixing.capped_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert {row[2:4] for row in result} == {
        (sizes[source], targets[source]) for source in weights
    }
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= (50_000 if source == "z" else 40)


def test_empty_table_and_too_many_patterns(spark):
    config = mixing.MixConfig({}, max_patterns=1)
    assert (
        mixing.DatasetMix(documents(spark, []), array("text"), config)
        .documents()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="max_patterns"):
        mixing.DatasetMix(documents(spark, [(1, "a"), (2, "b")]), array("text"), config)
