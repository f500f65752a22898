"""Tests for query plan properties that matter on a cluster but go unnoticed on small data."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lapsewise.execution import collect_at_most, run_concurrently, tuned
from lapsewise.operators.gaps import number_purchases
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.point_in_time import build_point_in_time_dataset
from lapsewise.plans import customers, saved_models
from lapsewise.sources.scratch import materialize, scratch_space, ensure_checkpoint_dir
from tests.support import make_sale, make_sales_df


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_churn_labels_use_column_pruning_and_filter_pushdown(spark, odd_dir, capsys):
    plan = get_query_plan(customers.churn_labels(spark, odd_dir), capsys, "formatted")

    schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert schemas == {"sale_ts:timestamp_ntz,customer_id:string"}
    assert "PushedFilters: [IsNotNull(sale_ts), IsNotNull(customer_id)]" in plan


def test_customer_features_use_one_shuffle(spark, like_a_cluster, odd_dir, capsys):
    plan = get_query_plan(
        customers.customer_profile(spark, odd_dir).drop("purchase_days"), capsys
    )

    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(("splits", "tasks"), [(1, 8), (5, 15), (20, 60)])
def test_multiple_cutoffs_avoid_joins_and_scale_partitions_for_exploded_rows(
    spark, capsys, splits, tasks
):
    sales_df = make_sales_df(
        spark, [make_sale("house", days_ago) for days_ago in range(400)]
    )

    plan = get_query_plan(
        build_point_in_time_dataset(sales_df.repartition(splits), [90, 180, 270]),
        capsys,
    )

    partitioning_pattern = (
        rf"rangepartitioning\(customer_id[^,]*, sale_ts[^,]*, seq[^,]*, {tasks}\)"
    )
    assert re.search(rf"Generate explode.*{partitioning_pattern}", plan, re.DOTALL)
    assert "Join" not in plan


def test_single_cutoff_uses_one_shuffle(spark, capsys):
    plan = get_query_plan(
        build_point_in_time_dataset(make_sales_df(spark, [make_sale("a", 0)]), [90]),
        capsys,
    )
    assert len(re.findall(r"Exchange (hash|range)partitioning", plan)) == 1


def test_churn_reasons_add_no_shuffle_and_score_once(spark, odd_dir, capsys):
    plan = get_query_plan(saved_models.top_churn_reasons(spark, odd_dir), capsys)

    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("ArrowEvalPython [leaf_sum") == 1


def test_call_list_applies_group_limit_before_shuffle(spark, odd_dir, capsys):
    plan = get_query_plan(saved_models.retention_call_list(spark, odd_dir), capsys)
    assert re.search(r"WindowGroupLimit .* 25, Partial", plan)


def test_purchase_numbering_spreads_hot_key_with_tied_timestamps_across_tasks(
    spark, like_a_cluster, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 24)
    sales_df = spark.range(30_000).selectExpr(
        "id AS seq", "'house' AS customer_id", "TIMESTAMP_NTZ '2024-01-01' AS sale_ts"
    )

    numbered_df = number_purchases(sales_df)

    assert numbered_df.where("purchase_no <> seq + 1").isEmpty()
    partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if("is_last"), F.count("*")
    )
    assert max(row[-1] for row in partition_counts_df.collect()) < 30_000 / 15


def test_shuffled_lookup_join_splits_skewed_partition(
    spark, like_a_cluster, set_conf, capsys
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(rand(1) < 0.6, 0, id) AS key", "rand(2)"
    )
    lookup_df = spark.range(90_000).groupBy((F.col("id") + 0).alias("key")).count()

    joined_df = join_lookup(skewed_df, lookup_df, "key")

    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_collect_at_most_enforces_row_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


def test_tuned_preserves_explicit_settings_and_restores_config(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.openCostInBytes"]

    with tuned(spark, dict.fromkeys(keys, "3")):
        assert [spark.conf.get(key) for key in keys] == ["8", "3"]

    assert [spark.conf.get(key, None) for key in keys] == ["8", None]


def test_scratch_space_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "kept")

    with scratch_space(spark):
        (scratch_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "passing")]
        )
        scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)

    assert scratch_file.is_relative_to(urlparse(ensure_checkpoint_dir(spark)).path)
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
