"""Tests for physical plan properties that only matter on large or skewed data."""

import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from poolpulse import scratch
from poolpulse.ml.matrix import repartition_deterministically
from poolpulse.operators import activity, network
from poolpulse.operators.skew import first_n_per_group
from poolpulse.plans import features
from poolpulse.plans.stages import PipelineStages
from poolpulse.session import overridden
from poolpulse.sources.tables import ACTIVITY_TABLES, read_tables


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def execute_and_explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def test_pool_size_join_splits_skewed_partition(spark, configure, final_plan):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    members = spark.range(90_000).selectExpr(
        "id AS user_id", "IF(id % 3 = 0, 0, id) AS pool_id"
    )
    result_df = network.with_pool_size(members)
    assert "skew=true" in final_plan(result_df.selectExpr("sum(user_id + pool_size)"))


def test_feature_plan_uses_three_joins_and_splits_skewed_partition(
    spark, medium_dir, configure, final_plan
):
    features_df = PipelineStages.read(spark, medium_dir).featured
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    plan = final_plan(features_df)
    joins = re.findall(r"\w+Join.*", plan)
    assert len(joins) == 3 and plan.count("Exchange hashpartitioning") == 2 * 3
    assert (
        "skew=true" in joins[0] and "pool_id" in joins[0] and "user_id" not in joins[0]
    )


def test_first_n_per_group_applies_limit_before_shuffle(spark, final_plan):
    df = spark.range(1000).selectExpr("id % 3 AS k", "id")
    pre_shuffle_plan = final_plan(first_n_per_group(df, ["k"], ["id"], 2)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_cohort_filter_pushdown_and_column_pruning_in_all_scans(
    spark, small_dir, final_plan
):
    tables = read_tables(spark, small_dir, ACTIVITY_TABLES)
    plan = final_plan(
        activity.build_memberships(*activity.filter_cohort(*tables, 9999))
    )
    scans = [
        line.split("PushedFilters")[1]
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 3 and all(
        "id,9999)" in scan and "note" not in scan for scan in scans
    )


def test_lifetime_spend_shuffles_each_table_once_and_builds_no_lists(
    spark, small_dir, final_plan
):
    plan = final_plan(features.lifetime_spend(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2 and "collect_" not in plan


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_session)


def test_overlapping_overrides_restore_config_after_last_exit(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(overridden(spark, {key: "77"}))
    first.close()
    assert spark.conf.get(key) == "77"
    second.close()
    assert spark.conf.get(key) == original_value


def test_temporary_tables_are_cleaned_up_on_job_failure(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda session: str(tmp_path))
    with pytest.raises(InterruptedError), scratch.passing_tables() as materialize:
        retained = scratch.ScratchTable(
            materialize(materialize(spark.range(5)).where("id > 1"))
        )
        assert len(list(tmp_path.iterdir())) == 3
        raise InterruptedError
    assert (
        list(map(str, tmp_path.iterdir())) == [retained.folder]
        and retained.rows.count() == 3
    )


def test_training_partition_size_is_bounded_for_large_input(spark):
    df = repartition_deterministically(
        spark.range(1_000_000).toDF("user_id"), 1_000_000
    )
    sizes = (
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count().collect()
    )
    assert sum(n for _, n in sizes) == 1_000_000 and max(n for _, n in sizes) < 105_000
