"""Generators for small random tables of edge cases. All data, including the malformed text, is synthetic.

Names, versions and timestamps have low cardinality, so that ties, collisions, boundary values and deletes that
match existing cells are common. The data is skewed toward one connection, one row key and one token.
"""

import random

from tests.support import make_change_event, cell, second, format_update

ROW_KEYS = ["hot"] * 6 + [
    "a",
    "A",
    "a b",
    "a|b",
    "",
    "é+😀",
    "\uffff",
    "sum#all",
    "sum#alx",
]
FAMILIES = ["meter", "meter", "meter", "tally", "log", "", "two words"]
QUALIFIERS = ["temp", "temp", "temp", "logins", "msg", "", "Temp"]
VALUES = ["1", "1", "-2.50", "3.141", " 4", "5\n", "", "x|y", "a\r\nb"]
VALUES += ["up\rdate:=|", "flush", '"\\\0', "😀", "\uffff"]
VERSIONS = [0, 1, 2, 2, 3, 3, 1738626590000, 1738626600000, -5]
OPS = ["update"] * 14 + ["compare"] * 4 + ["flush"] * 3 + ["deleteColumn"] * 2
OPS += ["delete", "deleteColumnFamily", "close", "UPDATE", ""]
WORDS = ["hot"] * 8 + [
    "a",
    "A",
    "b",
    "c",
    "é",
    "😀",
    "\uffff",
    "a\xa0b",
    "a b",
    "a\x85b",
    "x|y",
    "",
]
MARKERS = [
    "flush",
    "close: ",
    "close:",
    "delete: k 1",
    "compare: ",
    "deleteColumnFamily: k",
    "deleteColumn: k f",
]
MARKERS += [
    "deleteColumnFamily: a b f",
    "deleteColumn: a b f ",
    "deleteColumn:   ",
    "delete: k\n",
    "delete: reflush",
]
LINE_BREAKS = ["\n", "\r", "\r\n", "\n\r", "x\r", "\ny", "\n\n", "\r\r\n"]


def tables(seed):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    lines = _generate_lines(rng)
    export = _generate_export(rng)
    return {
        "change_events": _with_duplicates(rng, _changes(rng)),
        "raw_cells": _with_duplicates(rng, _generate_raw_cells(rng)),
        "wire_messages": _with_duplicates(rng, messages),
        "sink_logs": _generate_logs(rng, messages),
        "feed_lines": lines,
        "line_labels": [(row[0], rng.random() < 0.3) for row in lines[::3]]
        + [(-1000, True)],
        "source_cells": _with_duplicates(rng, export),
        "replica_cells": _with_duplicates(rng, _generate_drifted_cells(rng, export)),
        "sink_connections": _generate_connections(rng),
        "gateways": [
            (1, "north", "one.invalid", 7400),
            (2, "unknown", "two\n", 1),
            (9, "idle", "nine.invalid", 9),
        ],
        "column_families": [
            ("meter", 2, None),
            ("tally", 3, 10),
            ("log", 0, None),
            ("unused", 1, 2**62),
        ],
        "watch_rules": [
            (1, 10_000, 5_000, 0, 10, None),
            (2, 25_000, 10_000, -1_500, 7, None),
            (3, 3_000, 3_000, 7_001, 0, 1),
            (4, 90_000, 700, 0, 900, 2),
            (5, 10_000, 5_000, 0, 10, 77),
            (6, 10_000, 0, 0, 10, None),
            (7, 1_000, 2_000, 0, 10, None),
            (8, 10_000, 5_000, 0, -1, None),
        ],
    }


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 20
    return rng.sample(all_rows, len(all_rows))


def _maybe_null(rng, value, null_probability=0.03):
    return None if rng.random() < null_probability else value


def _random_timestamp(rng):
    """Return a timestamp in one of a few bursts, often exactly on a tick boundary or one microsecond off."""
    burst_start = rng.choice([-320, -180, -110, -20, -20, 45, 290])
    return second(
        burst_start + 5 * rng.randrange(7) + rng.choice([0, 0, -1e-6, 1e-6, 1.5, 3.25])
    )


def _random_cell_fields(rng):
    return tuple(
        rng.choice(choices)
        for choices in (ROW_KEYS, FAMILIES, QUALIFIERS, VALUES, VERSIONS)
    )


def _changes(rng):
    changes = []
    cell_history = [_random_cell_fields(rng)]
    for change_id in sorted(rng.sample(range(-50, 5000), 300)):
        op = rng.choice(OPS)
        cell_tuples = [_random_cell_fields(rng) for _ in range(rng.randrange(5))]
        if op == "compare" or rng.random() < 0.2:
            cell_tuples = rng.choices(cell_history[-8:], k=len(cell_tuples))
        cell_history += cell_tuples
        cells = [
            _maybe_null(rng, cell(*(_maybe_null(rng, field, 0.01) for field in fields)))
            for fields in cell_tuples
        ]
        key_fields = [
            _maybe_null(rng, field, 0.1) for field in _random_cell_fields(rng)[:3]
        ]
        conn_id = 1 if rng.random() < 0.35 else rng.randrange(2, 90)
        ts = second(2) if rng.random() < 0.3 else _random_timestamp(rng)
        changes.append(
            (
                change_id,
                conn_id,
                rng.randrange(-2, 150),
                ts,
                op,
                *key_fields,
                _maybe_null(rng, cells),
            )
        )
    return [
        *changes,
        make_change_event(
            5000,
            "update",
            "a",
            cells=[cell("a", "log", "msg", "go " * 9, -(2**63))],
            conn_id=500,
        ),
    ]


def _generate_raw_cells(rng):
    fragments = [
        b"",
        b"a",
        b"\0",
        b"\n",
        b"\x7f",
        b"\x80",
        b"\xff",
        b"\xc3",
        b"\xc3\xa9",
        b"\xe2\x82",
        b"\xf0\x9f\x98",
    ]
    fragments += [
        b"\xf0\x9f\x98\x80",
        b"\xc0\xaf",
        b"\xe0\x80",
        b"\xf4\x90",
        b"\xef\xbf\xbd",
    ]

    def random_bytes(update_id):
        return b"".join(
            rng.choices(
                fragments[:5] if update_id % 2 else fragments, k=rng.randrange(4)
            )
        )

    update_ids = rng.choices(range(60), k=200)
    return [
        (
            n,
            random_bytes(n),
            random_bytes(n),
            random_bytes(n),
            _maybe_null(rng, random_bytes(n)),
            rng.choice(VERSIONS),
        )
        for n in update_ids
    ]


def _random_update_text(rng):
    text = format_update(*(_random_cell_fields(rng) for _ in range(rng.randrange(3))))
    return text[: rng.randrange(len(text))] if rng.random() < 0.1 else text


def _random_text(rng):
    return "".join(
        rng.choice(WORDS) + rng.choice("    +\t\x0b\f\r\n")
        for _ in range(rng.randrange(6))
    )[:-1]


def _generate_messages(rng):
    def random_message():
        update = _random_update_text(rng) + "\n"
        return rng.choice(
            [
                update,
                update,
                rng.choice(MARKERS),
                rng.choice(MARKERS),
                rng.choice(LINE_BREAKS),
                _random_text(rng),
            ]
        )

    conn_ids = [1 if rng.random() < 0.5 else rng.randrange(2, 40) for _ in range(400)]
    seqs = sorted(rng.sample(range(-100, 10_000), len(conn_ids)))
    messages = [
        (n, seq, _random_timestamp(rng), _maybe_null(rng, random_message()))
        for n, seq in zip(conn_ids, seqs, strict=True)
    ]
    split_crlf = ["a\r", "", None, "\n", "\nb\r"] * 8
    return (
        messages
        + [(50, seq, _random_timestamp(rng), msg) for seq, msg in enumerate(split_crlf)]
        + [(51, 0, second(0), "")]
    )


def _generate_logs(rng, messages):
    banners = ["connected to host:port one.invalid:7400"] * 3 + [
        "",
        "connected to host:port bad_host:1",
    ]

    def build_log_body(conn_id):
        return "".join(
            msg or ""
            for msg_conn_id, _, _, msg in messages
            if msg_conn_id == conn_id and rng.random() < 0.93
        )

    logs = [
        (conn_id, second(600), rng.choice(banners) + build_log_body(conn_id))
        for conn_id in [*range(1, 30), 50, 51, 52]
    ]
    return [*logs, (53, second(600), ""), (54, second(600), "\r\n")]


def _generate_lines(rng):
    def random_line():
        markers = "".join(rng.choices(MARKERS, k=rng.randrange(3)))
        rare_tokens = f"r{rng.randrange(25)} " * rng.randrange(1, 7)
        return rng.choice(
            [
                markers + _random_update_text(rng),
                markers,
                _random_text(rng),
                rare_tokens + _random_text(rng),
                rare_tokens + "s " * 3,
                " + ",
            ]
        )

    lines = []
    for line_id in rng.sample(range(-20, 5000), 400):
        ts = _random_timestamp(rng)
        sent_at = rng.choice(
            [ts] * 12
            + [min(ts, _random_timestamp(rng))] * 3
            + [None, ts + (second(20) - second(0))]
        )
        lines.append(
            (
                line_id,
                ts,
                sent_at,
                rng.choice([1] * 8 + [2, 2, 3, None]),
                _maybe_null(rng, random_line()),
            )
        )
    return [*lines, (5000, second(400), None, None, None)]


def _generate_export(rng):
    versions = (_random_cell_fields(rng) for _ in range(200))
    return list({(*fields[:3], fields[4]): fields for fields in versions}.values())


def _generate_drifted_cells(rng, export):
    retained_cells = [
        row
        for row in export
        if row[0] != "a" and (row[0].startswith("sum") or rng.random() < 0.85)
    ]
    extra_cells = [_random_cell_fields(rng) for _ in range(60)]
    extra_cells = [
        (*key_fields, _maybe_null(rng, value, 0.2), ts_ms)
        for *key_fields, value, ts_ms in extra_cells
        if key_fields[0][:3] != "sum"
    ]
    return (
        retained_cells
        + extra_cells
        + [("leftover", "meter", "temp", "1", 1), ("hot", "leftover", "", "1", 1)]
    )


def _generate_connections(rng):
    """Generate connections whose resume links form a long chain, a fan-out, a cycle, a self-loop and random edges."""
    parents = (
        {n: n - 1 for n in range(1, 45)}
        | dict.fromkeys(range(45, 60), 20)
        | {60: 61, 61: 62, 62: 60, 63: 63}
    )
    parents |= {n: rng.choice([None, 999, rng.randrange(80)]) for n in range(64, 80)}
    return [
        (conn_id, rng.choice([1, 1, 2, 3]), _random_timestamp(rng), None, parent_id)
        for conn_id, parent_id in parents.items()
    ]
