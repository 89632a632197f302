"""Tests for physical plan properties that determine scalability on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when

from cartloom.layers.marts import MART_INPUTS
from cartloom.layers.staging import build_staging_table
from cartloom.operators.facts import build_order_facts
from cartloom.operators.relational import lookup_join
from cartloom.plans import discover_jobs
from cartloom.runtime.scratch import (
    materialize,
    materialize_step,
    new_scratch_path,
    get_shared_folder,
)
from cartloom.runtime.session import RECOMMENDED_SETTINGS, recommended_settings
from cartloom.sources.exports import read_export
from tests.support import get_physical_plan, settings, stored_plans

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_order_facts_shuffle_each_input_once_and_prune_unused_columns(
    spark, sample_dir
):
    inputs = (
        build_staging_table(name, lambda t: read_export(spark, sample_dir, t))
        for name in MART_INPUTS
    )
    plan = get_physical_plan(build_order_facts(*inputs))
    assert (
        plan.count("Exchange hashpartitioning(order_id") == plan.count("Exchange") == 4
    )
    assert "review_comment_title" not in plan and "product_id" not in plan


@pytest.mark.parametrize("name", ["check_not_null", "check_types", "check_primary_key"])
def test_quality_checks_scan_records_once_for_all_entities(spark, sample_dir, name):
    with stored_plans() as plans:
        plans.append(get_physical_plan(discover_jobs()[name](spark, sample_dir)))
    assert len(re.findall("FileScan.*record_text", "".join(plans))) == 1


@pytest.mark.parametrize("name", ["top_values", "top_products_by_category"])
def test_top_n_jobs_apply_a_partial_limit_before_the_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(discover_jobs()[name](spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lookup_join_allows_aqe_skew_handling(spark):
    key = when(rand(1) < 1 / 3, 0).otherwise(col("id"))
    df = spark.range(200_000, numPartitions=16).select(
        key.alias("key"), rand(2).alias("load")
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_settings):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key").agg(
            F.max("count"), F.sum("load")
        )
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_materialize_writes_to_the_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    folder = get_shared_folder(spark).removeprefix("file:")
    assert files and all(folder in file for file in files)


def test_cluster_without_a_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_recommended_settings_keep_overrides_and_restore_session_config(spark):
    overridden_key, *other_keys = RECOMMENDED_SETTINGS
    with settings(spark, {overridden_key: "false"}), recommended_settings(spark):
        assert spark.conf.get(overridden_key) == "false"
        assert all(
            spark.conf.get(key) == RECOMMENDED_SETTINGS[key] for key in other_keys
        )
    assert all(spark.conf.get(key, None) is None for key in other_keys)


def test_materialize_step_cleans_up_intermediate_and_failed_outputs(spark):
    def double_rows(n_times: int):
        def step():
            df = double_rows(n_times - 1) if n_times > 1 else spark.range(3)
            return df.union(materialize(df))

        return materialize_step(spark, step)

    scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    result_df = double_rows(2)
    with pytest.raises(AnalysisException):
        materialize_step(spark, lambda: materialize(result_df).select("absent"))
    assert result_df.count() == 12
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1
    assert Path(new_scratch_path(spark).removeprefix("file:")).parent == scratch_dir
