"""Tests that skew handling spreads hot keys across partitions without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changewatch.operators import framing, graphs, replica
from changewatch.operators.ordered import running_max, apply_ordered_by_key, total
from changewatch.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    skew_join,
    with_group_totals,
)
from changewatch.session import temporary_settings
from tests.support import rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key 0, with auto-broadcast joins and AQE disabled."""
    settings = {
        HOT_KEY_ROWS_SETTING: "500",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    row_id = F.col("id")
    with temporary_settings(spark, settings):
        yield spark.range(NUM_ROWS).select(
            F.when(row_id % 3 == 0, 0).otherwise(row_id % 1000 + 1).alias("key"),
            (row_id * row_id).alias("position"),
            F.when(row_id % 5 > 0, row_id % 2).alias("part"),
            F.when(row_id % 7 > 0, row_id % 101).alias("amount"),
        )


def max_partition_fraction(df):
    return max(rows(df.groupBy(F.spark_partition_id()).count(), "count"))[0] / NUM_ROWS


def test_detects_only_the_hot_key(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    assert rows(skewed.filter(hot_keys.holds_row()).select("key").distinct()) == [(0,)]
    assert not HotKeys.find(skewed.filter(F.col("key") > 0), ["key"])


def test_default_hot_key_threshold_is_two_partitions_and_salt_count_scales_with_frequency(
    spark,
):
    bucket = F.col("id") % 100
    key = (
        F.when(bucket < 40, 0)
        .when(bucket < 49, 1)
        .when(bucket < 54, 2)
        .otherwise(bucket)
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        hot_keys = HotKeys.find(
            spark.range(4_000_000).select(key.alias("key")), ["key"]
        )
    salt_counts_df = (
        spark.range(100)
        .toDF("key")
        .select("key", F.size(hot_keys.all_lanes()).alias("lanes"))
    )
    assert rows(salt_counts_df.filter(F.col("lanes") > 1)) == [(0, 64), (1, 16)]


def test_group_totals_match_window_function(skewed):
    totals_df = with_group_totals(
        skewed, ["key"], {"sum": F.sum("amount")}, HotKeys.find(skewed, ["key"])
    )
    expected_df = skewed.select(
        "position", F.sum("amount").over(Window.partitionBy("key"))
    )
    assert rows(totals_df, "position", "sum") == rows(expected_df)
    assert max_partition_fraction(totals_df) < 0.2


def test_hot_connection_is_framed_across_partitions(skewed):
    messages_df = skewed.select(
        "key", "position", F.timestamp_micros("position"), F.lit("text\n")
    )
    lines_df = framing.frame_lines(messages_df.toDF("conn_id", "seq", "ts", "msg"))
    line_numbers = rows(lines_df.filter(F.col("conn_id") == 0), "first_seq", "line_no")
    assert line_numbers == [((3 * n) ** 2, n) for n in range(NUM_ROWS // 3)]
    assert max_partition_fraction(lines_df) < 0.15


@pytest.mark.parametrize(
    "is_one_column", [True, False], ids=["one_column", "many_columns"]
)
def test_hot_row_writes_are_distributed_and_delete_applies_across_partitions(
    spark, skewed, is_one_column
):
    qualifier = F.lit("q") if is_one_column else F.col("position").cast("string")
    row_key = F.col("key").cast("string")
    descending_ts = -F.col("position")
    writes_df = skewed.select(
        F.lit("update"),
        row_key,
        F.lit("f"),
        qualifier,
        F.lit(""),
        descending_ts,
        "position",
    )
    delete_df = spark.createDataFrame(
        [("delete", "0", None, None, None, None, 300**2 - 1)], replica.EVENT_SCHEMA
    )
    retained_df = replica.drop_superseded_events(
        delete_df.union(writes_df), delete_df.union(writes_df)
    ).filter(replica.is_write())
    assert retained_df.count() == NUM_ROWS - 100
    assert max_partition_fraction(retained_df) < 0.2


def test_skew_join_distributes_hot_key_with_duplicate_rows(spark, skewed):
    duplicates_df = skewed.select("key")
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = skew_join(duplicates_df, lookup_df, ["key"])
    assert rows(joined_df) == rows(duplicates_df.join(lookup_df, "key", "left"))
    assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("backwards", [False, True])
def test_ordered_scan_matches_window_function(skewed, exclusive, backwards):
    def add_running_aggregates(df, scan):
        aggregates = {
            "sum": total("amount", within=["part"]),
            "max": running_max("amount", within=["part"]),
        }
        return scan.running(df, aggregates, exclusive=exclusive, backwards=backwards)

    result_df = apply_ordered_by_key(
        skewed, ["key"], "position", add_running_aggregates
    )
    window = Window.partitionBy("key", "part").orderBy(
        F.desc("position") if backwards else "position"
    )
    window = window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    expected_df = skewed.select(
        "position",
        F.sum("amount").over(window).alias("sum"),
        F.max("amount").over(window),
    )
    assert rows(result_df, "position", "sum", "max") == rows(expected_df)
    assert max_partition_fraction(result_df.filter(F.col("sum") >= 0)) < 0.15


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_of_long_paths_in_random_order(spark):
    nodes = random.Random(1).sample(range(300), 300)
    paths = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = [edge for path in paths for edge in zip(path, path[1:], strict=False)] + [
        (999, 999)
    ]
    components_df = graphs.find_connected_components(
        spark.createDataFrame(edges, "one INT, other INT")
    )
    assert rows(components_df) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


def test_find_roots_has_no_depth_limit_and_excludes_cycles(spark):
    edges = [(node, node - 1) for node in range(3000)] + [
        (-5, -6),
        (-6, -5),
        (-7, -6),
        (-8, -8),
    ]
    roots_df = graphs.find_roots(spark.createDataFrame(edges, "node INT, parent INT"))
    assert rows(roots_df) == [(node, 0, node) for node in range(3000)]
