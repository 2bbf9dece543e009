"""Tests for the guarantees of the trained models, evaluated on held-out data."""

import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from changewatch.learning.forecast import gateway_load_forecast
from changewatch.learning.incidents import incident_line_classifier
from changewatch.learning.templates import line_templates, template_spikes
from changewatch.learning.thresholds import (
    learned_token_thresholds,
    stream_learned_anomalies,
)
from changewatch.plans import recovery_sql, watch_sql
from changewatch.plans.recovery import salvage_broken_updates
from tests.support import (
    BASE_TIME,
    append_parquet_file,
    remove_last_commit,
    line,
    rows,
    second,
    fetch_sql_rows,
    format_update,
    write_source,
)

CUTOFF = second(300)


@pytest.mark.parametrize("source_name", ["large_source", "awkward_source"])
def test_thresholds_are_rarely_exceeded_in_training_and_applied_exactly(
    spark, request, source_name
):
    source = request.getfixturevalue(source_name)
    train_counts = defaultdict(list)
    test_counts = defaultdict(list)
    for token, tick, count in fetch_sql_rows(watch_sql.WINDOW_COUNTS, source):
        (train_counts if tick <= BASE_TIME else test_counts)[token].append(count)
    ((first_ts,),) = fetch_sql_rows("SELECT min(ts) FROM feed_lines", source)
    training_ticks = -((first_ts - BASE_TIME).total_seconds() // 5)
    history_sql = f"SELECT token FROM ({watch_sql.TOKENS}) WHERE ts < '2025-02-04'"
    frequent_tokens_sql = f"SELECT token, count(*) AS n FROM ({history_sql}) GROUP BY token HAVING n >= 20"

    thresholds = rows(learned_token_thresholds(spark, source))
    assert (
        [row[:2] for row in thresholds]
        == sorted(fetch_sql_rows(frequent_tokens_sql, source))
        != []
    )
    for token, _, threshold, alert_ticks in thresholds:
        assert 10 <= threshold <= max(10, 2 * max(train_counts[token]))
        assert (
            sum(count > threshold for count in train_counts[token])
            <= 0.02 * training_ticks
        )
        assert alert_ticks == sum(count > threshold for count in test_counts[token])


@pytest.mark.parametrize(
    "is_saved", [True, False], ids=["saved", "learned_at_first_start"]
)
def test_stream_applies_learned_thresholds_across_crash_recovery(
    spark, awkward_tables, tmp_path, target, is_saved
):
    lines = [
        *awkward_tables["feed_lines"],
        *(line(6000 + n, 47, "hot hot hot hot newcomer") for n in range(20)),
    ]
    train_lines = [row for row in lines if row[1] < BASE_TIME]
    live_lines = [row for row in lines if row[1] >= BASE_TIME]
    source = write_source(tmp_path / "source", feed_lines=train_lines + live_lines[::2])
    thresholds = dict(
        rows(
            learned_token_thresholds(spark, source, str(tmp_path / "learned")),
            "token",
            "threshold",
        )
    )
    thresholds_path = str(tmp_path / "learned" / "thresholds") if is_saved else None

    stream_learned_anomalies(spark, source, target, saved_thresholds=thresholds_path)
    remove_last_commit(target)
    append_parquet_file(source, "feed_lines", live_lines[1::2])
    actual = rows(
        stream_learned_anomalies(
            spark, source, target, saved_thresholds=thresholds_path
        ).drop("message")
    )

    candidates = [
        (*row, thresholds.get(row[0], 10))
        for row in fetch_sql_rows(watch_sql.WINDOW_COUNTS, source)
        if row[1] > BASE_TIME
    ]
    assert actual == sorted(row for row in candidates if row[2] > row[3])
    assert {"hot", "newcomer"} <= {row[0] for row in actual}


def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, large_source, tmp_path
):
    lines = [
        row
        for row in fetch_sql_rows("SELECT * FROM feed_lines", large_source)
        if row[3] is not None
    ]
    batch_counts = defaultdict(lambda: defaultdict(int))
    for _, ts, _, gateway_id, _ in lines:
        batch_counts[gateway_id][(ts - CUTOFF).total_seconds() // 5] += 1
    means = {
        gateway_id: mean(counts[n] for n in range(-180, 0))
        for gateway_id, counts in batch_counts.items()
    }

    forecast = rows(gateway_load_forecast(spark, large_source))
    assert [
        (gateway_id, batch_end, actual) for gateway_id, batch_end, _, actual in forecast
    ] == [
        (gateway_id, second(305 + 5 * n), batch_counts[gateway_id][n])
        for gateway_id in sorted(means)
        for n in range(60)
    ]
    squared_error = sum(
        (predicted - actual) ** 2 for _, _, predicted, actual in forecast
    )
    assert squared_error <= 0.5 * sum(
        (means[gateway_id] - actual) ** 2 for gateway_id, _, _, actual in forecast
    )
    assert min(predicted for _, _, predicted, _ in forecast) >= 0

    train_source = write_source(
        tmp_path, feed_lines=[row for row in reversed(lines) if row[1] < CUTOFF]
    )
    assert [row[:3] for row in rows(gateway_load_forecast(spark, train_source))] == [
        row[:3] for row in forecast
    ]


def test_forecast_includes_idle_gateways_and_excludes_those_without_history(
    spark, tmp_path
):
    source = write_source(
        tmp_path,
        feed_lines=[
            line(1, -86_400, None, gateway_id=1),
            line(2, 300, "", gateway_id=2),
        ],
    )
    forecast = rows(
        gateway_load_forecast(spark, source), "gateway_id", "actual", "predicted"
    )
    assert [row[:2] for row in forecast] == [(1, 0)] * 60
    assert 0 < max(row[2] for row in forecast) < 0.001


def test_forecast_weights_history_equally_unless_half_life_is_set(spark, tmp_path):
    # One line per batch for the first 30 minutes of the hour before the cutoff.
    source = write_source(
        tmp_path, feed_lines=[line(n, -3300 + 5 * n, None) for n in range(360)]
    )
    for half_life, expected_level in {None: 1 / 2, 30: 1 / 3}.items():
        forecast_df = gateway_load_forecast(spark, source, half_life_minutes=half_life)
        assert [
            predicted for (predicted,) in rows(forecast_df, "predicted")
        ] == pytest.approx([expected_level] * 60)


def test_classifier_logs_non_convergence(spark, sample_source, caplog):
    incident_line_classifier(spark, sample_source)
    assert "not converged" not in caplog.text
    incident_line_classifier(spark, sample_source, max_iterations=3)
    assert "not converged in 3 iterations" in caplog.text


def test_classifier_achieves_high_test_auc_without_label_leakage(
    spark, large_source, tmp_path
):
    scored_rows = rows(incident_line_classifier(spark, large_source))
    positive_scores, negative_scores = (
        [row[3] for row in scored_rows if row[1:3] == ("test", label)]
        for label in (True, False)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.95
    )

    lines = sorted(fetch_sql_rows("SELECT * FROM feed_lines", large_source))
    assert [row[0] for row in scored_rows] == [row[0] for row in lines]
    assert len(
        {
            (feed_line[4], row[3])
            for feed_line, row in zip(lines, scored_rows, strict=True)
        }
    ) == len({row[4] for row in lines})

    flipped_labels = [
        (line_id, label != (split == "test"))
        for line_id, split, label, _ in scored_rows
        if label is not None
    ]
    rescored_df = incident_line_classifier(
        spark, write_source(tmp_path, feed_lines=lines, line_labels=flipped_labels)
    )
    assert [row[3] for row in rows(rescored_df)] == pytest.approx(
        [row[3] for row in scored_rows]
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(1, True), (2, True), (4, False), (99, False)]],
    ids=["none", "one_class"],
)
def test_classifier_returns_constant_score_without_both_classes(
    spark, tmp_path, labels
):
    lines = [
        line(1, 0, "disk full"),
        line(2, 0, None),
        line(3, 0, ""),
        line(4, 300, "all well"),
    ]
    source = write_source(tmp_path, feed_lines=lines, line_labels=labels)
    assert rows(incident_line_classifier(spark, source), "score") == [(0.5,)] * 4


def test_templates_mask_frequent_names_and_free_text(spark, tmp_path):
    # The log messages are synthetic.
    rng = random.Random(2)
    names = [
        prefix + suffix
        for prefix in "bdfgklmn"
        for suffix in ("ato", "eku", "iri", "osa", "ule")
    ]

    def sample_name():
        return rng.choices(names, [1 / rank for rank in range(1, len(names) + 1)])[0]

    values_by_template = {
        "disk <*> is <*> full": [
            f"disk {sample_name()} is {rng.randrange(100)}% full" for _ in range(300)
        ],
        "user <*> logged in again": [
            f"user {sample_name()}  logged\tin again" for _ in range(200)
        ],
        "lease lost": ["lease lost"] * 20,
        "<*>": [
            " ".join(sample_name() for _ in range(rng.randrange(6, 12)))
            for _ in range(200)
        ],
    }
    texts = [
        format_update(("k", "log", "msg", value, 1))
        for examples in values_by_template.values()
        for value in examples
    ]
    source = write_source(
        tmp_path,
        feed_lines=[line(n, n, text) for n, text in enumerate([*texts, None, "flush"])],
    )
    actual = dict(rows(line_templates(spark, source), "template", "line_count"))
    assert actual == {
        template: len(examples) for template, examples in values_by_template.items()
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_every_value_has_one_template(spark, awkward_source):
    counts_df = (
        line_templates(spark, awkward_source)
        .groupBy("family", "qualifier")
        .sum("value_count")
    )
    decoded_cells = fetch_sql_rows(
        f"SELECT line_id, family, qualifier FROM ({recovery_sql.DECODED_CELLS})",
        awkward_source,
    )
    salvaged_df = salvage_broken_updates(spark, awkward_source).filter(
        "origin = 'line' AND condition <> 'partial_value'"
    )
    valid_line_ids = {row[0] for row in decoded_cells}
    salvaged_cells = [
        row
        for row in rows(salvaged_df, "origin_id", "family", "qualifier")
        if row[0] not in valid_line_ids
    ]
    assert {row[:2]: row[2] for row in rows(counts_df)} == Counter(
        row[1:] for row in decoded_cells + salvaged_cells
    )


@pytest.mark.parametrize("others", [20_000, 200_000])
def test_rare_template_is_retained_regardless_of_history_size(spark, tmp_path, others):
    # The log messages are synthetic.
    texts = [f"sync ok in {n} ms" for n in range(others)] + [
        f"disk {n} is full" for n in range(30)
    ]
    lines = [
        line(n, 0, format_update(("k", "log", "msg", text, 1)))
        for n, text in enumerate(texts)
    ]
    actual = rows(
        line_templates(spark, write_source(tmp_path, feed_lines=lines)),
        "template",
        "line_count",
    )
    assert actual == [("disk <*> is full", 30), ("sync ok in <*> ms", others)]


def test_template_spikes_flag_bursts_but_not_steady_traffic(spark, tmp_path):
    # The log messages are synthetic.
    steady = [(n / 2, f"sync ok in {n} ms") for n in range(300)]
    burst = [(101, f"disk {n} is full") for n in range(30)]
    lines = [
        line(n, offset, format_update(("k", "log", "msg", text, 1)))
        for n, (offset, text) in enumerate(steady + burst)
    ]
    source = write_source(
        tmp_path,
        feed_lines=[*lines, line(998, 101, None), line(999, 101, "update:=|Key:")],
    )
    assert rows(template_spikes(spark, source)) == [
        ("log", "msg", "disk <*> is full", second(tick), 30, 0, None)
        for tick in (105, 110)
    ]


@pytest.mark.parametrize(
    "job",
    [
        learned_token_thresholds,
        stream_learned_anomalies,
        gateway_load_forecast,
        incident_line_classifier,
        line_templates,
        template_spikes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert rows(job(spark, empty_source)) == []
