"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platterwatch.scratch import create_small_df

_SYLLABLES = "ba ke mi lo tu sha ren dor vil qua ñe stö".split()
_FUNCTION_WORDS = "the of and a to in is".split()

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "action at copies copy digest fingerprint id label leak leaks leaks_digest leaks_listed lot "
    "other_doc_id other_url part pattern position pseudonyms_changed rank root ruling salt score "
    "section shard size start stretches tie"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id, text``, ``extra_schema`` and columns with internal names."""
    df = create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )
    return with_conflicting_columns(df.coalesce(3))


def assert_columns_preserved(result_df: DataFrame, source_df: DataFrame) -> list:
    """Assert that columns match the source and conflicting ones are unchanged; return the rows."""
    assert result_df.columns == source_df.columns
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
