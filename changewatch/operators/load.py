"""Write load metrics for the change feed: hot rows, changed rows, replication lag and key range split points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewatch.functions import calls
from changewatch.functions.ticks import DAY_MS, MINUTE_MS, SlidingWindow, period_start
from changewatch.operators import sketches
from changewatch.operators.ordered import OrderedScan, total
from changewatch.operators.skew import HotKeys, skew_join

_LAG_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def mutations(changes: DataFrame) -> DataFrame:
    """Return ``(change_id, conn_id, ts, row_key, is_delete)`` for each delivered mutation with a known row key."""
    is_delete = calls.op_in(*calls.DELETE_OPS).alias("is_delete")
    return changes.filter(calls.is_keyed_mutation()).select(
        "change_id", "conn_id", "ts", "row_key", is_delete
    )


def explode_by_tick(mutations_df: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode each mutation into one row per ``tick`` whose window contains it."""
    return mutations_df.withColumn("tick", F.explode(window.ticks_holding(F.col("ts"))))


def hot_rows(mutations_by_tick: DataFrame, threshold: int) -> DataFrame:
    """Return the row keys with more than ``threshold`` mutations at a tick. Expects one row per mutation and tick."""
    return (
        mutations_by_tick.groupBy("row_key", "tick")
        .agg(
            F.count("*").alias("mutations"),
            F.count_if("is_delete").alias("deletes"),
            F.count_distinct("conn_id").alias("conn_count"),
        )
        .filter(F.col("mutations") > threshold)
    )


def changed_rows(changes: DataFrame, origins: DataFrame) -> DataFrame:
    """Estimate the distinct rows changed per site and minute, per site, per minute and overall.

    The rollups merge the finest-grained sketches, so one scan of the feed covers all four levels.
    """
    sites = origins.select("conn_id", "site")
    with_site = skew_join(
        mutations(changes).distinct(),
        sites,
        ["conn_id"],
        "left",
        HotKeys.find(changes, ["conn_id"]),
    )
    return (
        with_site.groupBy(
            F.coalesce("site", F.lit("unknown")).alias("site"),
            period_start(F.col("ts"), MINUTE_MS).alias("minute_start"),
        )
        .agg(
            F.count("*").alias("mutations"),
            sketches.build_distinct_sketch("row_key").alias("sketch"),
        )
        .cube("site", "minute_start")
        .agg(
            F.sum("mutations").alias("mutations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("changed_rows"),
        )
    )


def compute_replication_lag(changes: DataFrame, connections: DataFrame) -> DataFrame:
    """Return percentiles of the lag from a cell's version timestamp to its call, per gateway and minute.

    Writers set their own version timestamps, so a lag that is negative or over a day is only counted as implausible.
    """
    updates = changes.filter(calls.op_in(calls.UPDATE))
    versions = updates.select(
        "change_id", "conn_id", "ts", F.col("cells.ts_ms").alias("versions")
    ).distinct()
    gateway_lookup = connections.select("conn_id", "gateway_id")
    lag = F.try_subtract(F.unix_millis("ts"), "ts_ms")
    summary = (
        skew_join(
            versions,
            gateway_lookup,
            ["conn_id"],
            "left",
            HotKeys.find(updates, ["conn_id"]),
        )
        .withColumn("ts_ms", F.explode("versions"))
        .filter(F.col("ts_ms").isNotNull())
        .withColumn("lag", F.when(lag.between(0, DAY_MS), lag))
        .groupBy(
            "gateway_id", period_start(F.col("ts"), MINUTE_MS).alias("minute_start")
        )
        .agg(
            F.count("lag").alias("plausible"),
            F.count_if(F.col("lag").isNull()).alias("implausible"),
            F.max("lag").alias("max_ms"),
            F.percentile_approx("lag", list(_LAG_PERCENTILES.values())).alias(
                "percentiles"
            ),
        )
    )
    percentiles = {
        name: F.col("percentiles")[i] for i, name in enumerate(_LAG_PERCENTILES)
    }
    return summary.withColumns(percentiles).drop("percentiles")


def compute_split_points(changes: DataFrame, num_ranges: int) -> DataFrame:
    """Return the row keys that split the mutations evenly into ``num_ranges`` key ranges.

    Split ``n`` is the exact key at which the cumulative mutation count reaches ``n / num_ranges`` of the total,
    so a hot key can be returned for several splits.
    """
    deduplicated = mutations(changes).select("change_id", "row_key").distinct()
    key_counts = deduplicated.groupBy(F.col("row_key").alias("split_key")).agg(
        F.count("*").alias("key_mutations")
    )
    scan = OrderedScan([], "split_key", block=F.spark_partition_id())
    cumulative = scan.running(
        key_counts.repartitionByRange("split_key"), {"so_far": total("key_mutations")}
    )
    total_count = cumulative.agg(F.sum("key_mutations")).scalar()

    def get_split_number(count: Column) -> Column:
        return F.least(
            F.call_function("div", count * num_ranges, total_count),
            F.lit(num_ranges - 1),
        ).cast("int")

    first_split = get_split_number(F.col("so_far") - F.col("key_mutations")) + 1
    return (
        cumulative.withColumns(
            {"first": first_split, "last": get_split_number(F.col("so_far"))}
        )
        .filter(F.col("first") <= F.col("last"))
        .select(
            F.explode(F.sequence("first", "last")).alias("split_no"),
            "split_key",
            "key_mutations",
        )
    )
