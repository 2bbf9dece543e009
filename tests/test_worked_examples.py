"""Small cases whose results were worked out by hand, so that no job is judged by its own SQL alone."""

import pytest

from changewatch.plans import health, replication, sink, tuning, watch
from changewatch.streaming.tail import stream_feed_tail
from tests.support import (
    make_change_event,
    cell,
    line,
    rows,
    second,
    format_update,
    write_source,
)


def write(change_id, value, ts_ms, row_key="k", conn_id=1):
    return make_change_event(
        change_id,
        "update",
        row_key,
        cells=[cell(row_key, "f", "q", value, ts_ms)],
        conn_id=conn_id,
    )


def compare(change_id, value, ts_ms):
    return make_change_event(
        change_id, "compare", "k", cells=[cell("k", "f", "q", value, ts_ms)]
    )


# A call is made as many seconds after midnight as its id says, and its id is also its number on the connection.
CHANGE_EVENTS = [
    write(1, "one", 10),
    write(2, "stale", 5),
    write(3, "one", 10),
    compare(4, "one", 10),
    make_change_event(5, "flush"),
    write(8, "a|b", 10),
    make_change_event(9, "deleteColumnFamily", "k", "f"),
    compare(10, "a|b", 10),
    write(11, "back", 1),
    make_change_event(12, "delete", "gone", conn_id=2),
    make_change_event(13, "close", conn_id=2),
]
EXPORTED_CELLS = [
    ("k", "f", "q", "older", 1),
    ("k", "f", "q", "old", 2),
    ("gone", "f", "q", "é|", 1),
]
CHANGE_FEED_TABLES = {
    "change_events": [*CHANGE_EVENTS, CHANGE_EVENTS[0]],
    "source_cells": EXPORTED_CELLS,
    "sink_connections": [(1, 7, second(0), None, None)],
    "gateways": [(7, "north", "sink.invalid", 9)],
    "wire_messages": [
        (1, 1, second(0), "a\nupdate:=|\r"),
        (1, 2, second(0), "\né"),
        (2, 1, second(0), "flush"),
    ],
    "sink_logs": [
        (1, second(0), "connected to host:port sink.invalid:9a\né"),
        (3, second(0), ""),
    ],
}
NULL_IN_NEW_COLUMN = make_change_event(
    4, "update", cells=[cell(None, "f", "Q", None, 1)]
)
KEYED_LINE = "update:=|Key:k| " + "x " * 5 + "y " * 11
FEED_LINE_TABLES = {
    "feed_lines": [
        line(1, 1, "x " * 6),
        line(2, 6, KEYED_LINE, gateway_id=2),
        line(3, 11, "z " * 11),
    ]
}
SPIKE_TABLES = {
    "feed_lines": [
        line(1, 0, None),
        line(2, 20, "x " * 21 + "y " * 22),
        line(3, 71, "x y " * 11),
    ]
}


def sent(value, ts_ms, row_key="k"):
    return format_update((row_key, "f", "q", value, ts_ms))


EXAMPLES = {
    replication.cell_history: (
        CHANGE_FEED_TABLES,
        [
            ("k", "f", "q", 1, "one", 10, 8, "update"),
            ("k", "f", "q", 8, "a|b", 10, 9, "deleteColumnFamily"),
            ("k", "f", "q", 11, "back", 1, None, None),
        ],
    ),
    replication.answer_compares: (
        CHANGE_FEED_TABLES,
        [(4, "k", 1, 1, True), (10, "k", 1, 0, False)],
    ),
    replication.stale_writes: (
        CHANGE_FEED_TABLES,
        [
            (2, 0, "k", "f", "q", 1, 10, "stale"),
            (3, 0, "k", "f", "q", 1, 10, "replay"),
            (8, 0, "k", "f", "q", 3, 10, "conflict"),
            (11, 0, "k", "f", "q", 8, 10, "stale"),
        ],
    ),
    replication.cells_changed_between: (
        CHANGE_FEED_TABLES,
        [
            ("gone", "f", "q", "deleted", "é|", 1, None, None),
            ("k", "f", "q", "updated", "old", 2, "back", 1),
        ],
    ),
    health.flush_batches: (
        CHANGE_FEED_TABLES,
        [
            (1, 0, 3, 1, 1, "flush", 4_000_000),
            (1, 1, 3, 1, 8, None, None),
            (2, 0, 1, 1, 12, "close", 1_000_000),
        ],
    ),
    health.call_gaps: (
        CHANGE_FEED_TABLES,
        [(1, 0, 0, 1, second(1)), (1, 6, 7, 2, second(8)), (2, 0, 11, 12, second(12))],
    ),
    health.connection_summary: (
        CHANGE_FEED_TABLES,
        [
            (1, 7, "north", 9, 5, 1, 5, 1, second(1), second(11), "cut"),
            (2, None, None, 2, 0, 1, 0, 1, second(12), second(13), "closed"),
        ],
    ),
    health.first_line_loss: (
        CHANGE_FEED_TABLES,
        [(None, 1, 1, 0, 0, 0, 0.0), (7, 1, 3, 2, 1, 11, 2 / 3)],
    ),
    health.reconcile_log_and_wire: (
        CHANGE_FEED_TABLES,
        [(1, 2, 3, 0, 1, 1), (3, 0, 0, 0, 0, None)],
    ),
    health.row_key_split_points: (
        CHANGE_FEED_TABLES,
        [(1, "gone", 1), (2, "gone", 1), *((n, "k", 6) for n in range(3, 16))],
    ),
    health.column_profile: (
        {
            "change_events": [
                write(1, "-1.5", 1),
                write(2, "", 1, "j"),
                write(3, "é 1 ", 1),
                NULL_IN_NEW_COLUMN,
            ],
            "source_cells": EXPORTED_CELLS,
        },
        [
            ("f", "Q", 1, 0, 1, 0, 0, None, second(4), True),
            ("f", "q", 3, 2, 0, 1, 1, 5, second(1), False),
        ],
    ),
    sink.unsafe_cell_audit: (
        {
            "change_events": [
                *CHANGE_EVENTS,
                make_change_event(20, "deleteColumn", "a b\n", None, "|"),
                make_change_event(21, "delete", "a b|"),
            ]
        },
        [
            (8, "value", "pipe", "update", 1),
            (20, "family", "missing", "deleteColumn", 1),
            (20, "row_key", "line_break", "deleteColumn", 1),
            (20, "row_key", "space", "deleteColumn", 1),
        ],
    ),
    sink.bootstrap_feed: (
        CHANGE_FEED_TABLES,
        [
            ("gone", sent("é|", 1, "gone") + "\n", 1, 62, False),
            ("k", sent("old", 2) + "\n", 1, 59, True),
        ],
    ),
    sink.write_sink_logs: (
        CHANGE_FEED_TABLES,
        [
            (1, 0, "connected to host:port sink.invalid:9" + sent("one", 10)),
            (1, 1, sent("stale", 5)),
            (1, 2, sent("one", 10)),
            (1, 3, "compare: kflush" + sent("a|b", 10)),
            (1, 4, "deleteColumnFamily: k fcompare: k" + sent("back", 1)),
            (2, 0, "delete: goneclose: "),
        ],
    ),
    stream_feed_tail: (
        CHANGE_FEED_TABLES,
        [
            (second(5), 1, 1, sent("one", 10), 1),
            (second(15), 1, 2, "delete: goneclose: ", 1),
        ],
    ),
    watch.alert_evidence: (
        FEED_LINE_TABLES,
        [
            ("x", 1, second(10), 1, 6, None),
            ("x", 2, second(10), 2, 5, "k"),
            ("y", 2, second(10), 2, 11, "k"),
            ("z", 3, second(15), 1, 11, None),
        ],
    ),
    watch.alert_groups: (
        FEED_LINE_TABLES,
        [
            ("x", second(10), "x", 2, second(10)),
            ("y", second(10), "x", 2, second(10)),
            ("z", second(15), "z", 1, second(15)),
        ],
    ),
    tuning.state_growth: (
        FEED_LINE_TABLES,
        [
            (second(5), 1, 1, 1, 0, 1, 6),
            (second(10), 3, 2, 3, 2, 17, 29),
            (second(15), 4, 1, 4, 3, 18, 57),
            (second(20), 4, 0, 1, 3, 18, 68),
        ],
    ),
    tuning.burst_episodes: (
        FEED_LINE_TABLES,
        [
            ("x", second(10), second(10), 11, second(10)),
            ("y", second(10), second(15), 11, second(10)),
            ("z", second(15), second(20), 11, second(15)),
        ],
    ),
    tuning.token_spikes: (
        SPIKE_TABLES,
        [("x", second(75), 11, 21, 66 / 21), ("x", second(80), 11, 21, 66 / 21)],
    ),
    tuning.top_tokens_per_window: (
        {"feed_lines": [line(1, 1, "z z  j i h g f e d c b B")]},
        [
            (second(tick), place, token, count, count / 13)
            for tick in (5, 10)
            for place, (token, count) in enumerate(
                [("z", 2), ("", 1), *((letter, 1) for letter in "Bbcdefgh")], 1
            )
        ],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_worked_example(check_job, tmp_path):
    def check(spark, job):
        tables, expected = EXAMPLES[job]
        assert (
            rows(job(spark, write_source(tmp_path / job.__name__, **tables)))
            == expected
        )

    check_job(check)
