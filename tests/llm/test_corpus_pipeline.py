"""Pipeline tests on a synthetic corpus with low-quality text, duplicates and benchmark leaks."""

from collections import Counter

import pytest

import corpus_pipeline
from platterwatch.llm import tables
from platterwatch.llm.token_shards import TokenStore
from platterwatch.scratch import create_small_df
from tests.llm.corpus import assert_columns_preserved, documents, generate_text

CLEAN = range(160)
JUNK = range(200, 240)
COPIES = (300, 301)
LEAKS = (400,)
BENCHMARK_TEXT = generate_text(999, 30)


def write_corpus(spark, folder, texts):
    sources = ["web", "web", "web", "books", None]
    rows = [(doc_id, text, sources[doc_id % 5]) for doc_id, text in texts]
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id, _ in texts]
    corpus = {
        "documents": documents(spark, rows, "source string"),
        "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_df(
            spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in corpus.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def planted(spark, tmp_path):
    texts = [
        (doc_id, generate_text(doc_id, 30_000 if doc_id == 1 else 200))
        for doc_id in CLEAN
    ]
    texts += [
        (doc_id, generate_text(doc_id, 80).replace(" ", "### ") if doc_id % 8 else None)
        for doc_id in JUNK
    ]
    texts += [
        texts[5],
        (300, texts[0][1]),
        (301, f"{texts[1][1]} end"),
        (400, f"{generate_text(400, 90)} {BENCHMARK_TEXT}"),
    ]
    return write_corpus(spark, tmp_path, texts)


def test_each_stage_removes_only_expected_documents(spark, planted, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "new_folder", lambda _, purpose: f"{planted}/{purpose}"
    )
    result = corpus_pipeline.run(spark, planted).orderBy("start").collect()
    source_df = tables.documents(spark, planted)
    stage_dfs = (
        spark.read.parquet(f"{planted}/corpus/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        sorted(row.doc_id for row in assert_columns_preserved(df, source_df))
        for df in stage_dfs
    )

    assert filtered_ids == sorted([*CLEAN, 5, *COPIES, *LEAKS])
    assert deduplicated_ids == [*CLEAN, *LEAKS]
    assert decontaminated_ids == [*CLEAN]
    assert set(mixed_ids) <= set(decontaminated_ids) and set(
        Counter(mixed_ids).values()
    ) == {1, 2}
    assert [row.doc_id for row in result] == mixed_ids
    total_tokens = sum(
        row.n_tokens
        for row in TokenStore(spark, f"{planted}/tokens").manifest().collect()
    )
    assert (
        total_tokens
        == result[-1].start + result[-1].n_tokens
        == sum(row.n_tokens for row in result)
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
