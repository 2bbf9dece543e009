"""Near-duplicate detection by SimHash (Charikar, 2002) and an exact self-join of a binary trie of the fingerprints.

Fingerprints are deduplicated before they enter the trie, so a text may have any number of copies.
Spark traverses the top of the trie as a table of node pairs, splitting every node that is too large for one task.
Each remaining pair of subtries is then traversed to its leaves within a task. Both stages prune a pair of nodes as
soon as their prefixes exceed the maximum Hamming distance, so no match is missed.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changewatch.llm.corpus import NARROW_ROWS_PER_TASK, join_by_id, materialize_narrow
from changewatch.llm.hamming import BinaryTrie, to_star_edges
from changewatch.llm.textarrays import map_texts, lengths_to_offsets, expand_ranges
from changewatch.operators.graphs import find_connected_components
from changewatch.operators.skew import skew_join
from changewatch.sources.folders import materialize

_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_BITS_PER_LEVEL = 4
_SUBTRIE_LEAVES_PER_TASK = 1 << 15
_EDGE_TYPE = "one bigint, other bigint"


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_subtrie_leaves: int = 1 << 16,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``(doc_id, text)``.

    The fingerprint is a signed 64-bit integer. A bit is set if it is set in over half of the XXH64 hashes of the full
    text's shingles, after lowercasing A to Z and splitting on ASCII whitespace. A text with fewer words than a
    shingle counts as one shingle, and a text that is null or has no words gets the fingerprint 0.

    Fingerprints within ``max_distance`` bits of each other are connected, and ``component_id`` is the minimum id in
    the connected component. Duplicate rows are preserved. A row with a null id adds no edges: it gets the component of
    its exact fingerprint, or null. ``max_subtrie_leaves`` bounds task memory and does not affect the result.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words))

    hashed = docs.select(
        F.col("doc_id").cast("bigint"),
        map_texts(docs, simhash, "bigint").alias("fingerprint"),
    )
    hashed = materialize(hashed, "fingerprints")
    row_count = hashed.count()
    root_cols = dict.fromkeys(["prefix", "mask"], F.lit(0).cast("bigint"))
    leaves = hashed.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    leaves = materialize_narrow(leaves.withColumns(root_cols), "classes", row_count)

    components = _connected_components(
        _build_similarity_edges(leaves, row_count, max_distance, max_subtrie_leaves)
    )
    labelled = leaves.join(components, "node", "left")
    labelled = labelled.select(
        "fingerprint", F.coalesce("least", "node").alias("component_id")
    )
    return skew_join(hashed, labelled, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each component of ``near_duplicate_components``.

    Rows that share an id count as one document. All are dropped if any is a near duplicate of a smaller id; otherwise
    the row whose text sorts last is kept. Rows with a null id cannot be identified and are dropped.
    """
    components = near_duplicate_components(docs, shingle_words, max_distance)
    row_count = docs.count()
    is_near_duplicate = F.bool_or(F.col("doc_id") != F.col("component_id")).alias(
        "is_follower"
    )
    ids = (
        components.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(is_near_duplicate, F.count("*").alias("rows"))
    )
    dup_ids = materialize_narrow(
        ids.filter(F.col("is_follower") | (F.col("rows") > 1)),
        "near-duplicates",
        row_count,
    )
    unique_docs = join_by_id(docs.dropna(subset="doc_id"), dup_ids, "left_anti").select(
        docs["*"]
    )

    repeated_ids = dup_ids.filter(~F.col("is_follower"))
    if repeated_ids.isEmpty():
        return unique_docs
    max_text_row = F.max_by(F.struct(docs["*"]), F.struct("text"))
    deduplicated = (
        join_by_id(docs, repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row.alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the SimHash fingerprints of a chunk of non-null texts."""
    shingles, text_idx = _shingles(texts, shingle_words)
    shingle_bytes = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingle_bytes, repeat(_HASH_SEED)),
        "<u8",
        len(shingle_bytes),
    )

    # Derive bit counts from per-text histograms of each hash byte to avoid unpacking every hash.
    byte_cols = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx << 8 | col, minlength=len(texts) << 8).reshape(-1, 256)
        for col in byte_cols
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    is_set = 2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[pa.Array, np.ndarray]:
    """Return all shingles, including duplicates, and the index of each shingle's source text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word)
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    sizes = np.diff(offsets)
    starts, text_idx = expand_ranges(
        offsets[:-1], np.maximum(sizes - shingle_words + 1, sizes > 0)
    )
    columns = [
        words.take(pa.array(starts + shift, mask=(sizes <= shift)[text_idx]))
        for shift in range(shingle_words)
    ]
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip"), text_idx


def _build_similarity_edges(
    trie_leaves: DataFrame, max_rows: int, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return edges with the same connected components as the graph of fingerprints within ``max_distance`` bits."""

    def join_subtries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(
                batch["left_leaves"], batch["right_leaves"], strict=True
            ):
                is_self_join = not left.is_valid
                leaves = (
                    right.values
                    if is_self_join
                    else pa.concat_arrays([left.values, right.values])
                )
                hashes = leaves.field("fingerprint").to_numpy().view(np.uint64)
                order = np.argsort(hashes)
                # Two different subtries have different prefixes, so they are the children of the root.
                pairs = BinaryTrie.over(hashes[order]).close_pairs(
                    *((0, 0) if is_self_join else (1, 2)), max_distance
                )
                yield _to_edge_batch(
                    to_star_edges(leaves.field("node").to_numpy()[order][pairs])
                )

    members, pairs = _partition_trie(trie_leaves, max_rows, max_distance, max_leaves)
    subtries = members.groupBy("prefix").agg(
        F.collect_list(F.struct("fingerprint", "node"))
    )
    left_leaves_or_null = F.when(
        F.col("left") != F.col("right"), F.col("left_leaves")
    ).alias("left_leaves")
    with_left = pairs.join(subtries.toDF("left", "left_leaves"), "left").select(
        "right", left_leaves_or_null
    )
    with_both = with_left.join(subtries.toDF("right", "right_leaves"), "right")
    return with_both.coalesce(1 + max_rows // _SUBTRIE_LEAVES_PER_TASK).mapInArrow(
        join_subtries, _EDGE_TYPE
    )


def _partition_trie(
    members: DataFrame, max_rows: int, max_distance: int, max_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprints with their subtrie ``prefix``, and the candidate prefix pairs that may contain matches.

    Each pass splits nodes with over ``max_leaves`` leaves on the next few bits. Other nodes carry over unchanged.
    """
    nodes = (
        members.sparkSession.range(1, numPartitions=1)
        .toDF("prefix")
        .withColumn("count", F.lit(max_rows))
    )
    pairs = nodes.select(F.col("prefix").alias("left"), F.col("prefix").alias("right"))
    for depth in range(_BITS_PER_LEVEL, 64 + 1, _BITS_PER_LEVEL):
        longer_mask = F.lit(-1 << (64 - depth)).alias("longer_mask")
        oversized_nodes = nodes.filter(F.col("count") > max_leaves).select(
            "prefix", longer_mask
        )
        if oversized_nodes.isEmpty():
            break
        mask = F.coalesce("longer_mask", "mask")
        members = skew_join(members, oversized_nodes, ["prefix"]).select(
            "fingerprint",
            "node",
            F.col("prefix").alias("parent"),
            F.col("fingerprint").bitwiseAND(mask).alias("prefix"),
            mask.alias("mask"),
        )
        members = materialize_narrow(members, "trie-members", max_rows)
        nodes = materialize_narrow(
            members.groupBy("parent", "prefix", "mask").count(), "trie-nodes", max_rows
        )

        for side in ("left", "right"):
            children = nodes.select(
                "parent",
                F.col("prefix").alias(side),
                F.col("mask").alias(f"{side}_mask"),
            )
            pairs = (
                pairs.withColumnRenamed(side, "parent")
                .join(children, "parent")
                .drop("parent")
            )
        distance = F.bit_count(F.expr("(left ^ right) & left_mask & right_mask"))
        pairs = pairs.filter(
            (F.col("left") <= F.col("right")) & (distance <= max_distance)
        ).select("left", "right")
    return members, pairs


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, least)`` for every node in ``edges`` except the minimum node of each component.

    Bounded blocks of edges are first contracted within tasks to reduce the number of shuffle rounds.
    """

    def contract_edges(block: pa.Table) -> pa.Table:
        return pa.table(
            _to_edge_batch(
                to_star_edges(
                    np.stack([block["one"].to_numpy(), block["other"].to_numpy()])
                )
            )
        )

    edges = materialize(edges, "links")
    num_blocks = max(1, math.ceil(edges.count() / NARROW_ROWS_PER_TASK))
    contracted = edges.groupBy(F.pmod(F.xxhash64("one"), num_blocks)).applyInArrow(
        contract_edges, _EDGE_TYPE
    )
    return find_connected_components(
        materialize(contracted.coalesce(num_blocks), "contracted-links")
    )


def _to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"one": edges[0], "other": edges[1]})
