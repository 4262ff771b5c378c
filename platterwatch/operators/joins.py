"""Skew-resistant joins between a large DataFrame and a lookup table."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from platterwatch.scratch import materialize

MAX_BROADCAST_BYTES = 64 << 20
# Keys with fewer rows than this are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 200
_BYTES_PER_FIELD = 16
# The Bloom filter has up to 2^21 64-bit words, and each key sets four bits in one word.
_FILTER_WORD_BITS = 21
_BITS_PER_KEY = 4


def unique_column_name(candidate: str, *tables: DataFrame) -> str:
    """Return a temporary column name not used by any of ``tables`` (case-insensitive)."""
    existing_names = {name.lower() for table in tables for name in table.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other.

    Both sides are reshuffled, which lets adaptive query execution split skewed partitions.
    """
    renamed = {key: unique_column_name(f"other_{key}", left, right) for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in renamed.items()
    )
    joined = left.join(right.withColumnsRenamed(renamed), expr(condition), how)
    return joined.drop(*renamed.values())


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).cast("string") for key in keys))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Count rows per key and map each hot key's hash to its number of salts.

    A key is hot if it has at least twice the rows of an average partition, and gets one salt per
    partition's worth of rows. There are therefore fewer hot keys than shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.select(_key_hash(keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts.orderBy(desc("count"), "key").limit(num_partitions).collect()
    )
    target_rows = max(top_counts.pop(None, 0) / num_partitions, MIN_HOT_ROWS / 2)
    return {
        key: math.ceil(n / target_rows)
        for key, n in top_counts.items()
        if n >= 2 * target_rows
    }


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Perform a :func:`null_safe_join`, salting each hot key in proportion to its row count.

    Unless ``hot`` is given, :func:`find_hot_keys` makes an extra scan of the key columns of ``df``.
    Only lookup rows with hot keys are replicated. The salt is derived from the row's partition id,
    which distributes even exact duplicates and ensures that a retried task sends every row to the
    same shuffle partition.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return null_safe_join(df, lookup, keys, how)
    entries = ", ".join(f"{key}L, {count}" for key, count in hot.items())
    num_salts = coalesce(
        try_element_at(expr(f"map({entries})"), _key_hash(keys)), lit(1)
    )
    salt_col = unique_column_name("salt", df, lookup)
    salted = df.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted, replicated_lookup, [*keys, salt_col], how).drop(
        salt_col
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``lookup``, plus some false positives, without shuffling ``df``.

    The keys, which must have the same types on both sides, are broadcast as a Bloom filter with at
    most 16 MiB of bits. The false positive rate is 1% at ten million keys and rises beyond that, so
    use this only to reduce the input of an aggregation that would be correct without it.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"shiftrightunsigned({key_hash}, {64 - _FILTER_WORD_BITS})")
    bit_offsets = (
        f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
    bloom = lookup.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    might_contain = (word_index == col("bloom_word")) & (
        mask.bitwiseAND(col("bloom_bits")) == mask
    )
    return df.join(broadcast(materialize(bloom)), might_contain, "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of numbers, dates and strings is small enough to broadcast."""
    fixed_bytes = _BYTES_PER_FIELD * (len(df.columns) + 1)
    string_cols = (name for name, data_type in df.dtypes if data_type == "string")
    row_bytes = " + ".join(
        [
            str(fixed_bytes),
            *(f"coalesce(octet_length({name}), 0)" for name in string_cols),
        ]
    )
    return (
        df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a :func:`null_safe_join`, avoiding a shuffle of ``df`` where possible.

    The lookup is eagerly materialized and measured. It is broadcast if it fits; otherwise the join
    is salted.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)
