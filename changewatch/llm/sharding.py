"""Assign documents to shards by weighted hashing over a hierarchy of regions, racks and shards.

At each level, every child gets a score from the hash of the document id and its own name, scaled by its weight, and
the highest score is selected, as in Weil et al., "CRUSH" (2006). A child's score is independent of its siblings, so
when weights change, documents move only into or out of the subtrees whose weights changed.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.llm.corpus import hash_to_uniform
from changewatch.operators.skew import HotKeys
from changewatch.session import get_shuffle_partitions
from changewatch.sources.folders import materialize

_LEVELS = 3
_CHILDREN_TYPE = "array<array<struct<name: string, weight: double, place: int>>>"
_RUNS_PER_PARTITION = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the hierarchy that receives documents in proportion to its ``weight``.

    Shards added together form a ``generation``, and each generation of a region is scored as a separate node.
    Documents reassigned because of the added weight therefore go to a new shard and never between existing ones.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple[str, str, str]:
        return f"{self.region}@{self.generation}", self.rack, str(self.number)


def even_layout(
    regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Return shards of equal weight, numbered from 0."""
    racks = [
        (f"region-{region}", f"rack-{rack}")
        for region in range(regions)
        for rack in range(racks_per_region)
    ]
    return [
        Shard(number, *racks[number // shards_per_rack])
        for number in range(len(racks) * shards_per_rack)
    ]


def with_added_shard(
    layout: Sequence[Shard], region: str, rack: str, weight: float = 1.0
) -> list[Shard]:
    """Return ``layout`` plus a new shard that takes a proportional share from all others; no other documents move."""
    number = max(shard.number for shard in layout)
    generation = max(shard.generation for shard in layout)
    return [*layout, Shard(number + 1, region, rack, weight, generation + 1)]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is a valid key, and a weight of 0 drains a shard."""
    active_shards = [shard for shard in layout if shard.weight > 0]
    if not active_shards or len({shard.number for shard in layout}) < len(layout):
        raise ValueError(
            "a layout needs distinct shard numbers and a shard of positive weight"
        )

    def score_child(child: Column) -> Column:
        score = F.ln(hash_to_uniform(key, child["name"])) / child["weight"]
        return F.struct(score.alias("straw"), child["place"].alias("place"))

    node_index = F.lit(0)
    for level in range(_LEVELS):
        children = F.from_json(
            F.lit(json.dumps(_children_by_parent(active_shards, level))), _CHILDREN_TYPE
        )
        node_index = F.array_max(F.transform(children[node_index], score_child))[
            "place"
        ]
    return node_index


def assign_shards(docs: DataFrame, layout: Sequence[Shard]) -> DataFrame:
    """Add or replace ``shard``, derived only from ``doc_id``, and ``slot``, a contiguous 0-based index per shard.

    Slots are ordered by a hash of the id, so a shard is read in shuffled order. Rows are numbered within hash ranges
    and offset by the row count of the preceding ranges, so no task sorts a whole shard. Rows with a duplicate id,
    including null, share a shard and get slots in nondeterministic order. Hot ids are salted across several buckets.
    """
    range_bits = max(
        1,
        (
            _RUNS_PER_PARTITION
            * get_shuffle_partitions(docs.sparkSession)
            // len(layout)
        ).bit_length(),
    )
    hot_ids = HotKeys.find(docs, ["doc_id"])
    sharded = docs.select(
        F.struct(docs.drop("shard", "slot")["*"]).alias("row"),
        shard_for_key("doc_id", layout).alias("shard"),
        F.xxhash64("doc_id").alias("position"),
        hot_ids.any_lane(docs).alias("lane"),
    ).withColumn("run", F.shiftright("position", 64 - range_bits))
    if hot_ids:
        # The salt ("lane") depends on where the row was read. Materialize it so counting and numbering agree.
        sharded = materialize(sharded, "placed-rows")

    bucket_cols = ["shard", "run", "lane"]
    offset_window = Window.partitionBy("shard").orderBy("run", "lane")
    first_slot = (F.sum("count").over(offset_window) - F.col("count")).alias(
        "first_slot"
    )
    offsets = sharded.groupBy(bucket_cols).count().select(*bucket_cols, first_slot)
    ranked = sharded.withColumn(
        "rank", F.row_number().over(Window.partitionBy(bucket_cols).orderBy("position"))
    )
    slot = F.col("first_slot") + F.col("rank") - 1
    return ranked.join(offsets, bucket_cols).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, layout: Sequence[Shard], path: str) -> None:
    """Write ``docs`` as Parquet to a new directory, partitioned by shard, with a range of slots in each file."""
    sharded = (
        assign_shards(docs, layout)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sharded.write.partitionBy("shard").parquet(path)


def _children_by_parent(shards: Sequence[Shard], level: int) -> list[list[dict]]:
    """Group the nodes at ``level`` by parent. ``place`` is a node's index in its level, or a leaf's shard number."""
    weights = defaultdict(float)
    for shard in sorted(shards, key=lambda shard: shard.path):
        weights[shard.path[: level + 1]] += shard.weight
    children = defaultdict(list)
    for index, (path, weight) in enumerate(weights.items()):
        node_index = int(path[-1]) if len(path) == _LEVELS else index
        children[path[:-1]].append(
            {"name": "/".join(path), "weight": weight, "place": node_index}
        )
    return list(children.values())
