"""Quality classifier tests on held-out documents, with deliberately corrupted text as negatives."""

import statistics
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from platterwatch.llm import quality, queries
from platterwatch.scratch import create_small_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    get_query_plan,
    generate_text,
)

SMALL_TRAINING_CONFIG = quality.TrainingConfig(hash_bits=15)


def text_of(doc_id):
    """Generate a document's text, corrupting every fourth document in one of three ways."""
    words = generate_text(doc_id, 20 + doc_id % 150).split()
    corrupted_texts = [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return corrupted_texts[doc_id % 3] if doc_id % 4 == 0 else " ".join(words)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(600)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    edge_case_labels = [labels[0], (None, 1), (500, None), (999, 1), (700, 0)]
    return documents(spark, [*rows, rows[1], (700, None)]), make_labels_df(
        spark, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(corpus):
    return quality.train(*corpus, SMALL_TRAINING_CONFIG)


def test_filters_held_out_documents_by_quality(corpus, model, capsys):
    held_out_df = corpus[0].filter("doc_id BETWEEN 400 AND 599")
    filtered_df = quality.filter_by_quality(held_out_df, model)
    retained_ids = {
        row.doc_id for row in assert_columns_preserved(filtered_df, held_out_df)
    }
    assert len(retained_ids ^ {doc_id for doc_id in range(400, 600) if doc_id % 4}) <= 2
    assert "Exchange" not in get_query_plan(filtered_df, capsys)


def test_scores_edge_case_texts(spark, model):
    clean_text = text_of(401)
    corrupted_text = text_of(408)
    texts = [
        None,
        "",
        " \n",
        clean_text,
        clean_text,
        "😀",
        "x" * 200_000,
        f"{clean_text} {f'{corrupted_text} ' * 2000}",
    ]
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    scores = [score for _, score in sorted(scored_df.collect())]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:3] == [0.5] * 3 and scores[3] == scores[4]
    assert scores[-1] < quality.THRESHOLD < scores[3]


def test_training_does_not_depend_on_order_or_partitions(corpus, model):
    docs_df, labels_df = corpus
    retrained_model = quality.train(
        docs_df.repartition(5), labels_df.orderBy("label"), SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_limits_without_truncating_texts(corpus):
    assert (
        len(
            quality.training_sample(
                *corpus, SMALL_TRAINING_CONFIG._replace(max_documents=30)
            )
        )
        == 30
    )
    texts = quality.training_sample(
        *corpus, SMALL_TRAINING_CONFIG._replace(max_text_bytes=9000)
    )["text"].to_pylist()
    assert 7000 < sum(len(text.encode()) for text in texts) <= 9000
    assert set(texts) <= {"", *map(text_of, range(400))}


def test_empty_training_set_gives_neutral_score(spark):
    model = quality.train(
        documents(spark, []), make_labels_df(spark, []), SMALL_TRAINING_CONFIG
    )
    assert documents(spark, [(1, "text")]).select(model.score("text")).first()[0] == 0.5
    assert quality.filter_by_quality(documents(spark, []), model).isEmpty()


def test_predicts_held_out_sample_labels_without_leakage(
    spark, sample_tables, tmp_path
):
    labels = pq.read_table(f"{sample_tables}/labels.parquet")
    train_mask = [
        zlib.crc32(str(doc_id).encode()) % 4 != 2
        for doc_id in labels["doc_id"].to_pylist()
    ]
    pq.write_table(labels.filter(train_mask), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_tables}/documents.parquet")
    scores = sorted(queries.quality_scores(spark, sample_tables).collect())
    assert scores == sorted(queries.quality_scores(spark, str(tmp_path)).collect())

    label_by_id = dict(zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist()))
    eval_rows = [row for row in scores if row.held_out and row.doc_id in label_by_id]
    assert len(eval_rows) == train_mask.count(False)
    assert (
        statistics.mean(row.predicted == label_by_id[row.doc_id] for row in eval_rows)
        >= 0.97
    )
