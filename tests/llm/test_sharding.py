"""Tests for hierarchical hash sharding: load balance and data movement after layout changes."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest

from changewatch import cli
from changewatch.llm import jobs
from changewatch.llm.sharding import (
    assign_shards,
    even_layout,
    shard_for_key,
    with_added_shard,
    write_shards,
)
from tests.llm.support import assert_extra_columns_preserved, read_table_rows
from tests.support import rows

LAYOUT = even_layout(regions=2, racks_per_region=3, shards_per_rack=2)
NUM_KEYS = 120_000


def count_shard_moves(spark, layout):
    """Return key counts per (old shard, new shard) pair when resharding from ``LAYOUT`` to ``layout``."""
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(
            shard_for_key("id", LAYOUT).alias("old"),
            shard_for_key("id", layout).alias("new"),
        )
        .count()
    )
    return {
        (old_shard, new_shard): count for old_shard, new_shard, count in rows(counts_df)
    }


def reweight_layout(weights):
    return [replace(shard, weight=weights.get(shard.number, 1.0)) for shard in LAYOUT]


def assert_contiguous_slots(assignments):
    assert sorted(assignments) == [
        (shard, slot)
        for shard, size in sorted(Counter(shard for shard, _ in assignments).items())
        for slot in range(size)
    ]


def test_shard_load_is_proportional_to_weight(spark):
    layout = reweight_layout({0: 3.0, 5: 0.0, 11: 0.5})
    loads = Counter()
    for (_, new_shard), count in count_shard_moves(spark, layout).items():
        loads[new_shard] += count
    assert [loads[shard.number] for shard in layout] == pytest.approx(
        [NUM_KEYS * shard.weight / 12.5 for shard in layout], rel=0.05
    )


def test_keys_move_only_within_reweighted_subtree(spark):
    assert {
        move
        for move in count_shard_moves(spark, reweight_layout({0: 1.5, 1: 0.5}))
        if move[0] != move[1]
    } == {(1, 0)}
    assert {
        shard
        for move in count_shard_moves(spark, reweight_layout({0: 1.5, 2: 0.5}))
        if move[0] != move[1]
        for shard in move
    } <= set(range(6))


def test_adding_shard_moves_only_its_share_of_keys(spark):
    move_counts = {
        move: count
        for move, count in count_shard_moves(
            spark, with_added_shard(LAYOUT, "region-0", "rack-1")
        ).items()
        if move[0] != move[1]
    }
    assert set(move_counts) == {(old_shard, 12) for old_shard in range(12)}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 13, rel=0.05)


def test_writes_all_edge_case_rows_with_contiguous_slots(
    spark, odd_documents, documents, target
):
    write_shards(odd_documents, LAYOUT, target)
    written_df = spark.read.parquet(target)
    assert rows(written_df, "doc_id", "text") == rows(odd_documents, "doc_id", "text")
    assert_contiguous_slots(rows(written_df, "shard", "slot"))
    assert_extra_columns_preserved(written_df, ["shard", "slot"])
    assert rows(assign_shards(documents([]), LAYOUT)) == []


@pytest.mark.parametrize("layout", [[], LAYOUT * 2])
def test_rejects_invalid_layout(layout):
    with pytest.raises(ValueError, match="a layout needs"):
        shard_for_key("id", layout)


def test_cli_assigns_sample_documents_to_shards(spark, sample_source, target):
    cli.main(
        ["shard_placement", "--source", sample_source, "--target", target],
        cli.get_module_jobs(jobs),
    )
    actual = rows(spark.read.parquet(f"{target}/shard_placement"))
    texts = sorted(read_table_rows(sample_source, "documents", "doc_id", "text"))
    assert [row[:4] for row in actual] == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts
    ]
    assert_contiguous_slots([row[4:6] for row in actual])
    assert {row[4] for row in actual} == set(range(40))
    assert {new_shard for *_, shard, _, new_shard in actual if new_shard != shard} == {
        40
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_slot_numbering_splits_skewed_ids_across_buckets(spark, documents, losses):
    docs = documents([((None, 7, n)[n % 3], f"text {n % 50}") for n in range(900)])
    sharded_df = assign_shards(docs, LAYOUT)
    assert rows(sharded_df, "doc_id", "text", "shard") == rows(
        docs.select("doc_id", "text", shard_for_key("doc_id", LAYOUT))
    )
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert max(
        rows(
            spark.read.parquet(*losses).groupBy("shard", "run", "lane").count(), "count"
        )
    ) < (50,)
