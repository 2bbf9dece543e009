"""A micro-batch costs what it brings, however much state the batches before it have left."""

import pytest

from changewatch.streaming import receiver, replication, watch
from tests.support import (
    append_parquet_file,
    make_change_event,
    cell,
    second,
    write_source,
)


def update(number):
    return make_change_event(
        number,
        "update",
        cells=[cell(f"row{number}", "trade", "stage", f"word{number}", 1)],
        conn_id=-number,
    )


def message(number):
    return (-number, 0, second(number), f"word{number}\nrest")


INPUT_BY_JOB = {
    replication.stream_apply_changes: ("change_events", update),
    replication.stream_table_totals: ("change_events", update),
    watch.stream_feed_anomalies: ("change_events", update),
    watch.stream_wire_anomalies: ("wire_messages", message),
    receiver.stream_receive_first_line: ("wire_messages", message),
}


def records_read_by_stage(spark):
    """Return how many records each recent stage has read, from Spark's own record of its stages."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._gateway.jvm
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = context.statusStore().stageList(
        None, False, False, no_quantiles, jvm.java.util.ArrayList()
    )
    newest = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages.take(300))
    return {stage.stageId(): stage.inputRecords() for stage in newest}


@pytest.mark.parametrize("job", INPUT_BY_JOB, ids=lambda job: job.__name__)
def test_one_row_reads_no_more_with_ten_times_the_state(spark, tmp_path, job):
    table, make_row = INPUT_BY_JOB[job]

    def cost_after(earlier_rows):
        source = write_source(
            tmp_path / f"source-{earlier_rows}",
            **{table: list(map(make_row, range(earlier_rows)))},
        )
        target = str(tmp_path / f"target-{earlier_rows}")
        job(spark, source, target)
        last_stage = max(records_read_by_stage(spark))
        append_parquet_file(source, table, [make_row(earlier_rows + 60)])
        job(spark, source, target)
        return sum(
            records
            for stage, records in records_read_by_stage(spark).items()
            if stage > last_stage
        )

    assert 0 < cost_after(3000) <= cost_after(300)
