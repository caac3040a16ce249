"""Tests for the generic operators, using plain Python reference results and skewed keys."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from loanbook.operators.chains import find_roots
from loanbook.operators.frames import create_local_df
from loanbook.operators.levels import Levels
from loanbook.operators.lookup import lookup_join
from loanbook.operators.numbering import (
    checkpoint_with_ids,
    add_running_sums,
    add_surrogate_keys,
)
from loanbook.operators.ranking import get_top_n_values
from tests.books import collect_as_dict, session_conf
from tests.comparison import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("string(id) AS code")
    ids = collect_as_dict(
        add_surrogate_keys(df, ["code"], "key", after=10), "code", "key"
    )
    assert sorted(ids.values()) == list(range(11, 3011))
    with session_conf(spark, {"spark.sql.shuffle.partitions": "3", **NO_COALESCE_CONF}):
        repartitioned_df = add_surrogate_keys(
            df.repartition(5), ["code"], "key", after=10
        )
        assert collect_as_dict(repartitioned_df, "code", "key") == ids


def test_checkpoint_ids_are_consecutive_and_independent_of_row_order(spark):
    def assign_ids(df):
        return collect_as_dict(
            checkpoint_with_ids(df, ["owner", "id"], "key"), "id", "key"
        )

    df = spark.range(500).selectExpr("id % 5 AS owner", "id")
    original_ids = assign_ids(df)
    assert sorted(original_ids.values()) == list(range(1, 501))
    assert assign_ids(df.orderBy(F.desc("id"))) == original_ids


def test_running_sums_accumulate_across_buckets_of_skewed_group(spark):
    rng = Random(3)
    groups = ["hot"] * 40 + [None] * 20 + [f"small {i}" for i in range(30)]
    rows = [(rng.choice(groups), step, rng.randint(-5, 9)) for step in range(2000)]
    running_totals, expected = defaultdict(int), {}
    for group, step, amount in rows:
        running_totals[group] += amount
        expected[step] = running_totals[group]
    df = create_local_df(spark, rows, "owner string, step int, amount int")
    with session_conf(spark, NO_COALESCE_CONF):
        summed_df = add_running_sums(
            df, ["owner"], ["step"], {"so_far": F.col("amount")}
        )
        assert collect_as_dict(summed_df, "step", "so_far") == expected
        rows_with_partition_id = summed_df.select(
            "*", F.spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in rows_with_partition_id if row.owner == "hot"}) > 1


def test_top_n_values_keep_all_ties_at_cutoff(spark):
    rows = [("a", 9), ("a", 9), *[("a", 5)] * 500, ("a", 4), (None, -1), (None, 0)]
    top_df = get_top_n_values(
        create_local_df(spark, rows, "owner string, size int"), ["owner"], "size", 3
    )
    assert collect_as_dict(top_df, "owner size", "holders rank") == {
        ("a", 9): (2, 1),
        ("a", 5): (500, 3),
        (None, 0): (1, 1),
        (None, -1): (1, 2),
    }


def test_level_masks_match_sql_cube_grouping_ids(spark):
    df = spark.range(60).selectExpr("nullif(id % 3, 0) AS a", "id % 4 AS b")
    actual_df = Levels.cube("a", "b").spread(df).groupBy("a", "b", "total_mask").count()
    mask = F.grouping_id().cast("int").alias("total_mask")
    assert_same_rows(
        actual_df, df.cube("a", "b").agg(mask, F.count("*").alias("count"))
    )


def test_find_roots_handles_deep_and_wide_trees(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    fan_out_edges = [(node, 100) for node in range(101, 400)]
    edges_df = create_local_df(
        spark, [(0, None), *chain_edges, *fan_out_edges], "node int, parent int"
    )
    assert collect_as_dict(
        find_roots(edges_df, "node", "parent"), "node", "root depth"
    ) == {
        **{node: (0, node) for node, _ in chain_edges},
        **{node: (100, 1) for node, _ in fan_out_edges},
    }


def test_find_roots_raises_on_cycle(spark):
    edges_df = create_local_df(
        spark, [(1, 2), (2, 3), (3, 1), (5, 4)], "node int, parent int"
    )
    with pytest.raises(ValueError, match="3 nodes never reach a root"):
        find_roots(edges_df, "node", "parent")


def test_lookup_join_on_aggregated_table_allows_aqe_skew_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 < 8, 0, id) AS code", "sha1(string(id)) AS payload"
    )
    lookup_df = spark.range(60_000).groupBy(F.col("id").alias("code")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_conf(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, "code")
        assert joined_df.toArrow()["count"].to_pylist() == [1] * 60_000
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_preserves_columns_regardless_of_name(spark):
    df = spark.range(2).selectExpr("id", "'north' AS _route")
    lookup_df = spark.range(1).selectExpr("id", "7 AS size")
    assert sorted(lookup_join(df, lookup_df, "id").collect()) == [
        (0, "north", 7),
        (1, "north", None),
    ]
