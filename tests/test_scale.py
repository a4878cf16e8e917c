"""Query plan and partitioning checks for large, skewed inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, expr, format_string, spark_partition_id

from ringfence.catalog import named_queries
from ringfence.errors import MissingInputError
from ringfence.operators.joins import join_lookup
from ringfence.operators.running import (
    MAX_SLICES,
    MIN_SLICE_ROWS_SETTING,
    with_row_number,
)
from ringfence.operators.similarity import find_one_edit_pairs
from ringfence.storage import (
    Folder,
    materialize,
    scratch_space,
    get_checkpoint_dir,
    repartition_by_key,
)
from tests.support.settings import session_settings


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, num_rows: int):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id)")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_number_splits_skewed_group_across_tasks(spark, keys):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        numbered_df = with_row_number(make_skewed_df(spark, 600_000), keys, ["id"])
        counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count("position").alias("rows")
        )
        assert max(row.rows for row in counts_df.collect()) < 600_000 / 6
        assert not re.search(
            "NestedLoop|Cartesian|SinglePartition", physical_plan(numbered_df)
        )


def test_row_number_supports_max_slices_in_one_group(spark):
    num_rows = 5 * MAX_SLICES
    settings = {
        MIN_SLICE_ROWS_SETTING: "1",
        "spark.sql.shuffle.partitions": str(MAX_SLICES),
    }
    with session_settings(spark, settings):
        numbered_df = with_row_number(spark.range(num_rows), [], ["id"])
        assert (
            numbered_df.filter(f"position = id + 1 AND group_rows = {num_rows}").count()
            == num_rows
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_to_aggregate_uses_skew_join(spark, how):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        skewed_df = make_skewed_df(spark, 40_000)
        joined_df = join_lookup(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], how
        )
        joined_df.toArrow()
        assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "call_score_list",
        "chat_score_list",
        "last_call_status",
        "last_chat_status",
        "call_history_wide",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, samples, name):
    plan = physical_plan(named_queries()[name](spark, str(samples / "sf0.001")))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "dialer_hourly",
        "daily_sales",
        "recent_sales",
        "enrollment_base",
        "contact_profile",
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, samples, name
):
    plan = physical_plan(named_queries()[name](spark, str(samples / "sf0.001")))
    assert not re.search("Python|InArrow|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize("name", ["daily_sales", "hourly_sales_by_area"])
def test_orders_are_filtered_before_their_lines_are_prorated(spark, samples, name):
    report_df = named_queries()[name](spark, str(samples / "sf0.001"))
    node = report_df._jdf.queryExecution().optimizedPlan()
    for node_name in ("Window", "Aggregate"):
        while node.nodeName() != node_name:
            node = node.children().head()
    assert re.search(r"datahora#\d+ >= 2026", node.toString())


def test_one_edit_pairs_avoid_broadcast(spark):
    texts_df = materialize(
        spark.range(10).select(format_string("text %d", "id").alias("text"))
    )
    pairs_df = find_one_edit_pairs(texts_df, "text")
    assert len(pairs_df.collect()) == 45
    assert "Broadcast" not in physical_plan(pairs_df)


def test_only_recent_lines_are_prorated(spark, samples):
    sales_df = named_queries()["recent_sales"](spark, str(samples / "sf0.001"))
    assert spark.read.parquet(*sales_df.inputFiles()).count() == sales_df.count() > 0


def test_repartition_by_key_respects_large_shuffle_partition_count(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert ", 20000)" in physical_plan(repartition_by_key(spark.range(9), "id"))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, samples):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(
            named_queries()["call_counts"](spark, str(samples / "sf0.001"))
        )
    filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "In(campaign_id" in filters and "GreaterThanOrEqual(start_agent_date" in filters
    )
    assert read_schema.count(":") == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    stored_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        scratch_files = materialize(spark.range(3)).inputFiles()
    assert not any(Folder(spark, path).exists() for path in scratch_files)
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
