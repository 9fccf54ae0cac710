"""Tests that skew-aware operators match baseline results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    floor,
    lead,
    nullifzero,
    row_number,
    sqrt,
    when,
    zeroifnull,
)

from reelmood.skew.components import find_connected_components
from reelmood.skew.keyed import top_n_per_group, join_skewed, latest_per_key
from reelmood.skew.ordered import SLICE_COL, order_within_groups, order_globally
from tests.compare import assert_same


def window_by_key():
    return Window.partitionBy("key").orderBy("id")


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: key 0 has a third of the rows, other keys have one to a few dozen."""
    key = when(col("id") % 3 == 0, 0).otherwise(floor(sqrt("id")))
    amount = nullifzero(F.hash("id") % 5)
    return spark.range(3000, numPartitions=6).select(
        "id", key.alias("key"), amount.alias("amount")
    )


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_latest_per_key_returns_entire_row_including_nulls(rows):
    latest = rows.withColumn(
        "last", F.max("id").over(Window.partitionBy("key"))
    ).filter("id = last")
    assert_same(
        latest_per_key(rows, ["key"], ["id"]), latest.select("key", "id", "amount")
    )


@pytest.mark.parametrize("limit", [0, 3, 100, 1500])
def test_top_n_per_group_matches_row_number_window(rows, limit):
    ranked = rows.withColumn("place", row_number().over(window_by_key()))
    expected = ranked.filter(col("place") <= limit)
    assert_same(top_n_per_group(rows, ["key"], ["id"], limit), expected)


def test_top_n_limit_is_applied_before_shuffle(rows, capsys):
    plan = get_final_plan(top_n_per_group(rows, ["key"], ["id"], 3), capsys)
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    rows, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        }
    )
    means = rows.groupBy("key").agg(avg("id").alias("mean"))
    max_deviation = F.max(col("id") - col("mean"))
    baseline_df = rows.join(means, "key").groupBy("key").agg(max_deviation)
    skew_join_df = join_skewed(rows, means, ["key"]).groupBy("key").agg(max_deviation)
    assert "skew=true" not in get_final_plan(baseline_df, capsys)
    assert "skew=true" in get_final_plan(skew_join_df, capsys)
    assert_same(skew_join_df, baseline_df)


def test_only_large_groups_are_sliced(rows):
    groups = order_within_groups(rows, ["key"], ["id"])
    slice_counts = dict(
        groups.sliced.groupBy("key").agg(count_distinct(SLICE_COL)).collect()
    )
    assert slice_counts[0] > 1
    assert 1 not in slice_counts
    assert max(size for _, size in groups.whole.groupBy("key").count().collect()) == 10


@pytest.mark.parametrize("reach", [1, 9, 400])
def test_sliced_windows_match_standard_windows(rows, reach):
    def build_window_columns(window):
        return {
            "ahead": lead("amount", reach).over(window),
            "recent": F.sum("amount").over(window.rowsBetween(-reach, 0)),
        }

    groups = order_within_groups(rows, ["key"], ["id"]).with_neighbors(
        reach, build_window_columns
    )
    actual = groups.with_totals_before(before=col("amount")).numbered("number").rows
    expected = rows.withColumns(build_window_columns(window_by_key())).withColumns(
        {
            "before": zeroifnull(F.sum("amount").over(window_by_key()))
            - zeroifnull("amount"),
            "number": count("*").over(window_by_key()),
        }
    )
    assert_same(actual, expected)


def test_global_row_numbers_follow_sort_order(rows):
    numbered = order_globally(rows, [desc("id")]).numbered("place").rows
    assert_same(numbered, rows.withColumn("place", 3000 - col("id")))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(900), 900)
    edges = list(zip(nodes[:299], nodes[1:300], strict=True))
    edges += [(nodes[300], leaf) for leaf in nodes[301:600]]
    edges += [rng.sample(nodes[600:], 2) for _ in range(180)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))

    unique_edges = list({tuple(sorted(edge)) for edge in edges})
    edges_df = spark.createDataFrame(unique_edges, "low INT, high INT")
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert sorted(map(tuple, find_connected_components(edges_df).collect())) == sorted(
        expected
    )
