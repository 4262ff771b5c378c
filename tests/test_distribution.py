"""Test the operators that distribute work across partitions, and the queries' physical plans."""

import itertools
import random
import re
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from platterwatch import scratch
from platterwatch.operators import corrections, joins
from platterwatch.operators.components import connected_components
from platterwatch.operators.ordering import with_running_total
from platterwatch.queries.catalog import QUERIES
from platterwatch.session import run_concurrently
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def get_physical_plan(name):
        QUERIES[name].run(spark, sample_tables).explain()
        return capsys.readouterr().out

    return get_physical_plan


def operators_above_scans(plans):
    """Yield the operator names from each FileScan up to the plan root in ``explain()`` output."""
    path = []
    for line in plans.splitlines():
        indent, name = re.match(r"([ :+-]*)(?:\*\(\d+\) )?(\w*)", line).groups()
        path = [*(node for node in path if node[0] < len(indent)), (len(indent), name)]
        if name == "FileScan":
            yield [name for _, name in reversed(path)]


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcasts and partition coalescing so small tables use large-table code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_distributes_null_key_duplicates_and_preserves_rows(spark):
    df = spark.range(10_000, numPartitions=32).selectExpr("if(id < 3, id, null) AS key")
    lookup_df = spark.sql("VALUES (null, 'hot'), (1L, 'one') AS lookup(key, label)")
    joined_df = joins.salted_join(df, lookup_df, ["key"], "left")

    assert_same_rows(
        joined_df.groupBy("label").count(), [("hot", 9997), ("one", 1), (None, 2)]
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 10_000 / 3


def test_only_hot_keys_are_salted_in_proportion_to_row_count(spark, configure):
    configure("spark.sql.shuffle.partitions", "100")
    df = spark.range(100_000).selectExpr(
        "if(id < 33000, -1, if(id < 38000, -2, id)) AS key"
    )
    assert sorted(joins.find_hot_keys(df, ["key"]).values()) == [5, 33]
    assert joins.find_hot_keys(df.filter("key > 0"), ["key"]) == {}


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    filtered_df = joins.prefilter_by_keys(
        df, df.filter("key IS NULL OR key % 4 = 0"), ["key"]
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(key IS NULL OR key % 4 = 0)", "count_if(key % 4 > 0)"
    ).first()
    assert true_positives == 50_000 and false_positives < 150


@pytest.mark.usefixtures("without_broadcasts")
def test_aqe_splits_skewed_partitions_of_salted_join(spark, configure, capsys):
    configure("spark.sql.shuffle.partitions", "100")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    df = spark.range(100_000, numPartitions=32).selectExpr("id", "least(id, 50) AS key")
    too_few_salts = dict.fromkeys(joins.find_hot_keys(df, ["key"]), 16)
    joined_df = joins.salted_join(
        df, df.groupBy("key").count(), ["key"], hot=too_few_salts
    )
    totals_df = joined_df.groupBy("key", "count").sum("id")

    assert len(totals_df.collect()) == 51
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(spark.range(5).selectExpr("id", "'short' AS text"))
    assert not joins.fits_broadcast(
        spark.range(5).selectExpr("id", "repeat('long', 99) AS text")
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_results_match_sql_with_broadcasts_disabled(spark, awkward_tables, monkeypatch):
    def assert_query_matches_sql(name):
        query = QUERIES[name]
        assert_matches_sql(query.run(spark, awkward_tables), query.sql, awkward_tables)

    names = [
        "audit_csv_files",
        "burst_day_disks",
        "dashboard_live_model_ranking",
        "error_counter_increases",
        "overheating_disks",
        "read_csv_by_header",
        "refresh_vault_day_results",
        "retract_redelivered_files",
        "stream_new_and_moved_disks",
        "upsert_feed_into_disk_days",
    ]
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)
    run_concurrently(spark, (partial(assert_query_matches_sql, name) for name in names))


def test_merging_many_new_keys_does_not_shuffle_stored_rows(
    spark, configure, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored_df = spark.range(1000).selectExpr("nullif(id, 999) AS key", "1 AS n")
    batch_df = spark.range(997, 2000).selectExpr("nullif(id, 999) AS key", "2 AS n")
    merge_result = corrections.merge_by_key(
        stored_df,
        batch_df,
        ["key"],
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )

    assert_same_rows(merge_result.contested, [(997, 1), (998, 1), (None, 1)])
    assert_same_rows(
        merge_result.rows.groupBy("n").count(), [(1, 997), (2, 1000), (3, 3)]
    )
    merge_result.untouched.union(merge_result.contested).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_running_total_accumulates_across_blocks(spark):
    df = spark.range(-20, 50).selectExpr("id", "id % 2 = 0 AS even")
    totals_df = with_running_total(
        df, "total", col("id"), ["even"], expr("id div 7"), "id"
    )
    expected = [(n, sum(range(n, -21, -2))) for n in range(-20, 50)]
    assert_same_rows(totals_df.select("id", "total"), expected)


def test_connected_components_of_long_chain_cycle_and_star(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*range(1000, 1040), 1000]),
        *((2500, leaf) for leaf in range(2000, 2500)),
        (3000, 3000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )
    components = [range(300), range(1000, 1040), range(2000, 2501)]
    expected = [
        (node, component[0]) for component in components for node in component[1:]
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_burst_query_pushes_down_failure_filter_and_prunes_columns(plan_of):
    plan = plan_of("vault_day_failures")
    assert "Not(EqualTo(failure,0))" in plan
    assert "ReadSchema: struct<date:date,failure:int,vault_id:bigint>" in plan


@pytest.mark.parametrize(
    "name", ["top_models", "top_vaults", "top_failing_vaults_from_raw"]
)
def test_ranking_uses_single_scan_without_join_or_global_sort(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert "TakeOrderedAndProject" in plan
    assert "Join" not in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["clean_strict", "clean_permissive"])
def test_cleaning_avoids_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan and "EvalPython" not in plan


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "burst_day_disks",
        "error_counter_increases",
        "overheating_disks",
        "predict_days_to_failure",
    ],
)
def test_reports_are_aggregated_before_any_shuffle(
    spark, sample_tables, monkeypatch, capsys, name
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    QUERIES[name].run(spark, sample_tables).explain()
    plans = capsys.readouterr().out

    assert "FileScan" in plans and "capacity_bytes" not in plans
    for ancestors in operators_above_scans(plans):
        nearest = next(
            (node for node in ancestors if "Exchange" in node or "Aggregate" in node),
            "",
        )
        assert "Aggregate" in nearest


def test_views_are_matched_by_an_equi_join(plan_of):
    plan = plan_of("dashboard_live_model_ranking")
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert scratch.new_folder(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
