"""Feed health reports: connections, data loss, lag and load."""

from pyspark.sql import DataFrame, SparkSession

from changewatch.operators import delivery, load, quality
from changewatch.sources.inputs import read_table


def _read_connection_origins(spark: SparkSession, source: str) -> DataFrame:
    connections = read_table(spark, source, "sink_connections")
    gateways = read_table(spark, source, "gateways")
    return delivery.get_connection_origins(connections, gateways)


def call_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the calls lost through unacknowledged delivery, as ranges to request again."""
    return delivery.find_call_gaps(read_table(spark, source, "change_events"))


def connection_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each connection's traffic, its origin and whether it ended cleanly."""
    return delivery.summarize_connections(
        read_table(spark, source, "change_events"),
        _read_connection_origins(spark, source),
    )


def flush_batches(spark: SparkSession, source: str) -> DataFrame:
    """Group each connection's mutations into batches ended by a flush or close, including unflushed batches."""
    return delivery.group_flush_batches(read_table(spark, source, "change_events"))


def first_line_loss(spark: SparkSession, source: str) -> DataFrame:
    """Measure per gateway how much of the feed is lost by reading only one line per connection."""
    messages = read_table(spark, source, "wire_messages")
    connections = read_table(spark, source, "sink_connections")
    return delivery.compute_first_line_loss(messages, connections)


def reconcile_log_and_wire(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the sink's two outputs: compare each collected log with the messages sent over the socket."""
    return delivery.reconcile_logs(
        read_table(spark, source, "sink_logs"),
        read_table(spark, source, "wire_messages"),
    )


def reconnect_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace reconnects back to their root connection, to identify gateways that disconnect repeatedly."""
    return delivery.resolve_reconnect_chains(
        read_table(spark, source, "sink_connections")
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Discover the feed's schema: profile each family and qualifier, and flag those new since the export."""
    changes = read_table(spark, source, "change_events")
    export = read_table(spark, source, "source_cells")
    return quality.profile_columns(changes, export)


def approx_replication_lag(spark: SparkSession, source: str) -> DataFrame:
    """Report approximate replication lag percentiles per gateway and minute."""
    changes = read_table(spark, source, "change_events")
    connections = read_table(spark, source, "sink_connections")
    return load.compute_replication_lag(changes, connections)


def approx_changed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct changed rows per site and minute, with totals that avoid double counting."""
    return load.changed_rows(
        read_table(spark, source, "change_events"),
        _read_connection_origins(spark, source),
    )


def row_key_split_points(
    spark: SparkSession, source: str, *, ranges: int = 16
) -> DataFrame:
    """Compute row key split points that balance the feed's write load across a new replica's ranges."""
    return load.compute_split_points(read_table(spark, source, "change_events"), ranges)
