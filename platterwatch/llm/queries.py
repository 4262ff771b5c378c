"""Predefined queries over a folder of corpus tables (see :mod:`platterwatch.llm.tables`)."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from platterwatch.llm import (
    decontamination,
    mixing,
    prefix_forest,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    tables,
)
from platterwatch.llm.token_shards import TokenStore
from platterwatch.operators.joins import null_safe_join
from platterwatch.scratch import new_folder, create_small_df

KEY_SETTING = "spark.platterwatch.pseudonyms.secret"
# For demos only: this key is public, so anyone can reverse pseudonyms generated with it.
DEMO_KEY = "not a secret"
QUERY_ID_STRIDE = 20
N_NEIGHBOURS = 20
EOS_TOKEN_ID = 2
# Assign the repeating weights 3, 1, 2 to the sources in order.
MIX_CONFIG = mixing.MixConfig(
    lambda sources: dict(zip(sources, cycle((3, 1, 2)))),
    total_share=1.5,
    max_epochs=2,
    neighbours=64,
)


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, folder: str) -> quality.SubwordClassifier:
    """Train a classifier on the folder's quality labels, excluding the holdout split."""
    labels = tables.read_labels(spark, folder).selectExpr("doc_id", "quality AS label")
    return quality.train(tables.documents(spark, folder), labels.filter(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag the holdout documents for evaluation.

    Columns: doc_id, held_out, score, predicted
    """
    score = quality_model(spark, folder).score("text")
    return (
        tables.documents(spark, folder)
        .select("doc_id", held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= quality.THRESHOLD).cast("int"))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group.

    Columns: doc_id, fingerprint, component_id
    """
    groups = simhash.near_duplicate_groups(tables.documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matches as item:start:end.

    Columns: doc_id, contaminated, n_leaks, similarity, leaks
    """
    docs = tables.documents(spark, folder).select("doc_id", "text")
    return decontamination.mark_leaks(
        docs, tables.read_benchmark(spark, folder)
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
        "concat_ws(',', transform(leaks, x -> concat_ws(':', x.item_id, x.start, x.end))) AS leaks",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources using :data:`MIX_CONFIG` and count the words sampled from each document.

    Columns: doc_id, size, source_size, target, taken, source, copies
    """
    mix = mixing.DatasetMix(
        tables.documents(spark, folder), array("source"), MIX_CONFIG
    )
    allocations = create_small_df(
        spark,
        mix.shares,
        "source string, source_size bigint, target double, routed bigint",
    )
    selection = mix.selection().withColumn("source", col("sources")[0])
    return null_safe_join(selection, broadcast(allocations), ["source"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, then read each back and compute its checksum.

    Columns: doc_id, start, n_tokens, ids_crc32
    """
    docs = tables.documents(spark, folder)
    return TokenStore.write(docs, new_folder(spark, "tokens"), EOS_TOKEN_ID).checksums()


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of kind:start:end."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets, with counts and a SHA-256 digest of the rule-based matches.

    A rule's span covers its full match, so an assignment's span starts at the variable name.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random
    """

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    rule_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(
        tables.documents(spark, folder), whole_matches=True
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in secret_scan.RULES),
        sha2(_format_spans(rule_matches), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key configured in :data:`KEY_SETTING`.

    Columns: doc_id, text, n_replaced, spans
    """
    key = spark.conf.get(KEY_SETTING, DEMO_KEY).encode()
    return pseudonyms.pseudonymize(tables.documents(spark, folder), key).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("bigint").alias("n_replaced"),
        _format_spans(col("pseudonyms")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is a multiple of 20, find the 20 largest inner products.

    Columns: query_id, rank, vec_id, score
    """
    vectors = tables.embeddings(spark, folder)
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return prefix_forest.nearest_neighbours(vectors, queries, N_NEIGHBOURS)
