"""Pipeline that converts raw documents into token shards for training.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. Its output is checkpointed to Parquet on shared storage, so losing an executor requires
recomputing at most part of one stage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from platterwatch.llm import decontamination, mixing, quality, queries, simhash, tables
from platterwatch.llm.token_shards import TokenStore
from platterwatch.scratch import new_folder

log = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; each document is kept, duplicated or dropped."""
    return mixing.DatasetMix(docs, array("source"), queries.MIX_CONFIG).documents()


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store, log its path, and return each document's location and checksum."""
    store = TokenStore.write(docs, new_folder(spark, "tokens"), queries.EOS_TOKEN_ID)
    log.info("The token store is %s", store.path)
    return store.checksums()


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    work_dir = new_folder(spark, "corpus")
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{work_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
