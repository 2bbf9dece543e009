"""Approximate maximum inner product search using a forest of random-projection trees.

The forest is fitted on a bounded sample, and every row is then assigned to one leaf per tree. A query probes leaves
from a priority queue shared by all trees. Rows and queries are cogrouped by leaf into bounded blocks, where the
candidates are reranked exactly. The number of probes per query is calibrated to reach the target recall by
comparing a sample of the queries against an exact scan.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewatch.llm.corpus import hash_to_uniform
from changewatch.llm.forest import Forest
from changewatch.llm.textarrays import lengths_to_offsets, expand_ranges
from changewatch.sources.folders import materialize

_RESULT_TYPE = (
    "query_id bigint, rank int, vec_id bigint, score double, measured_recall double"
)
_HITS_TYPE = "query_id bigint, hits array<struct<cost: double, vec_id: bigint>>"
_MIN_DEPTH = 3
_SAMPLES_PER_LEAF = 8
_QUERIES_PER_MATMUL = 256
_HITS_PER_MERGE = 1 << 16


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    target_recall: float = 0.95,
    trees: int = 8,
    leaf_rows: int = 1024,
    block_rows: int = 4096,
    max_sample_values: int = 1 << 22,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return the approximate top ``k`` rows per query as ``(query_id, rank, vec_id, score, measured_recall)``.

    Both inputs are ``(vec_id, embedding)``. A query never matches the row with its own id, and gets fewer than ``k``
    rows only if no more are available. ``score`` is the inner product, summed in double precision in coordinate
    order; ties are broken by the smaller id.

    ``measured_recall`` is measured on ``calibration_queries`` sampled queries and is at least ``target_recall``. The
    trees are fitted on a sample of about ``max_sample_values`` coordinates, and target ``leaf_rows`` rows per leaf.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite value, are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    rows = materialize(_limit_duplicate_vectors(_clean_vectors(vectors), k), "vectors")
    queries = materialize(_clean_vectors(queries), "queries")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    row_count, row_dim, max_sq_norm = rows.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    (query_dim,) = queries.agg(F.max(F.size("vector"))).first()
    if not row_count or not query_dim:
        return vectors.sparkSession.createDataFrame([], _RESULT_TYPE)

    dimensions = max(row_dim, query_dim)
    sample = _sample_matrix(
        rows, max(max_sample_values // dimensions, 1024) / row_count, dimensions
    )
    target_depth = max(_MIN_DEPTH, round(math.log2(row_count / leaf_rows)))
    depth = min(target_depth, max(len(sample) // _SAMPLES_PER_LEAF, 1).bit_length() - 1)
    forest = Forest.fit(sample, math.sqrt(max_sq_norm), trees, depth)

    query_sample = (
        queries.orderBy(hash_to_uniform("vec_id")).limit(calibration_queries).toArrow()
    )
    probe_counts = np.sort(_count_required_probes(forest, rows, query_sample, k))
    n_probes = max(
        trees,
        (
            int(probe_counts[math.ceil(target_recall * len(probe_counts)) - 1])
            if len(probe_counts)
            else 0
        ),
    )
    recall = float(np.mean(probe_counts <= n_probes)) if len(probe_counts) else 1.0

    n_shards = math.ceil(row_count / 2**depth / block_rows)
    hits = _search_leaves(
        _assign_to_leaves(rows, forest),
        _route_queries(queries, forest, n_probes, k),
        dimensions,
        k,
        n_shards,
        block_rows,
    )
    return _merge_top_k(hits, k, n_probes * n_shards * k, trees).withColumn(
        "measured_recall", F.lit(recall)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector. Ties go to smaller ids, so the rest are never in an exact result.

    Spark applies the limit within each task before the shuffle, so heavily duplicated vectors are safe.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        rows.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _sample_matrix(rows: DataFrame, fraction: float, dimensions: int) -> np.ndarray:
    sample_df = rows.select(hash_to_uniform("vec_id").alias("draw"), "vector").filter(
        F.col("draw") <= fraction
    )
    return _to_matrix(sample_df.toArrow().sort_by("draw")["vector"], dimensions)


def _count_required_probes(
    forest: Forest, rows: DataFrame, queries: pa.Table, k: int
) -> np.ndarray:
    """Find the exact neighbours of ``queries`` by a full scan, and return the number of probes needed to reach each."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_hits(
                pa.table(batch), queries, forest.dimensions, k
            ).to_batches()

    # Small enough to broadcast: at most k rows per calibration query.
    ground_truth = F.broadcast(
        _merge_top_k(rows.mapInArrow(scan_partition, _HITS_TYPE), k, rows.count(), 1)
    )
    ground_truth = (
        rows.join(ground_truth, "vec_id").select("query_id", "vector").toArrow()
    )
    leaf_ids = forest.leaves_of(_to_matrix(ground_truth["vector"], forest.dimensions))
    query_ids = ground_truth["query_id"].to_numpy()
    probe_counts = np.zeros(len(leaf_ids), np.int64)
    query_matrix = _to_matrix(queries["vector"], forest.dimensions)
    for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix, strict=True):
        pending = {
            row: set(leaf_ids[row].tolist())
            for row in np.flatnonzero(query_ids == query_id).tolist()
        }
        probe_order = enumerate(forest.visiting_order(query), 1)
        while pending:
            n_probes, leaf = next(probe_order)
            for row in [row for row, leaves in pending.items() if leaf in leaves]:
                probe_counts[row] = n_probes
                del pending[row]
    return probe_counts


def _assign_to_leaves(rows: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per vector and tree, with its assigned ``leaf``."""

    def get_leaf_ids(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(forest.leaves_of(_to_matrix(vectors, forest.dimensions))),
            pa.list_(pa.int32()),
        )

    return rows.withColumn(
        "leaf", F.explode(F.arrow_udf(get_leaf_ids, "array<int>")("vector"))
    )


def _route_queries(
    queries: DataFrame, forest: Forest, n_probes: int, k: int
) -> DataFrame:
    """Return one row per query and probed ``leaf``. A query's leaves cover at least ``k`` rows besides its own."""

    def get_probe_leaves(vectors: pa.Array) -> pa.Array:
        routes = [
            np.int32(forest.route(query, n_probes, k + 1))
            for query in _to_matrix(vectors, forest.dimensions)
        ]
        return pa.array(routes, pa.list_(pa.int32()))

    routes = materialize(
        queries.withColumn(
            "leaf", F.arrow_udf(get_probe_leaves, "array<int>")("vector")
        ),
        "routes",
    )
    return routes.withColumn("leaf", F.explode("leaf"))


def _search_leaves(
    indexed_rows: DataFrame,
    routed_queries: DataFrame,
    dimensions: int,
    k: int,
    n_shards: int,
    block_rows: int,
) -> DataFrame:
    """Rerank candidates per leaf, splitting its rows into ``n_shards`` and its queries into bounded blocks."""

    def rerank(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return _top_k_hits(rows, queries, dimensions, k)

    def hash_salt(n_salts: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n_salts).cast("int")

    def explode_salts(n_salts: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_salts.cast("int") - 1))

    # Small enough to broadcast: one row per leaf, and the sample size bounds the number of leaves.
    block_counts = materialize(
        routed_queries.groupBy("leaf").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        ),
        "leaf-demand",
    )
    rows = indexed_rows.join(F.broadcast(block_counts), "leaf")
    rows = rows.select(
        "vec_id",
        "vector",
        "leaf",
        hash_salt(F.lit(n_shards)).alias("lane"),
        explode_salts(F.col("blocks")).alias("block"),
    )
    queries = routed_queries.join(F.broadcast(block_counts), "leaf")
    queries = queries.select(
        "vec_id",
        "vector",
        "leaf",
        explode_salts(F.lit(n_shards)).alias("lane"),
        hash_salt(F.col("blocks")).alias("block"),
    )
    group_keys = ["leaf", "lane", "block"]
    return (
        rows.groupBy(*group_keys)
        .cogroup(queries.groupBy(*group_keys))
        .applyInArrow(rerank, _HITS_TYPE)
    )


def _top_k_hits(rows: pa.Table, queries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's top ``k`` rows as ``(cost, vec_id)``, where the cost is the negated inner product."""
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    row_matrix = _to_matrix(rows["vector"], dimensions)
    query_matrix = _to_matrix(queries["vector"], dimensions)
    hits = []
    for start in range(0, max(len(query_ids), 1), _QUERIES_PER_MATMUL):
        batch_ids, batch_matrix = (
            array[start : start + _QUERIES_PER_MATMUL]
            for array in (query_ids, query_matrix)
        )
        query_idx, row_idx = _select_candidates(
            batch_matrix, row_matrix, batch_ids[:, None] == row_ids, k
        )
        scores = np.zeros(len(query_idx))
        for query_values, row_values in zip(
            batch_matrix.T.copy(), row_matrix.T.copy(), strict=True
        ):
            scores += query_values[query_idx] * row_values[row_idx]
        counts = np.bincount(query_idx, minlength=len(batch_ids))
        top_positions, _ = expand_ranges(
            lengths_to_offsets(counts)[:-1], np.minimum(counts, k)
        )
        top_idx = np.lexsort((row_ids[row_idx], -scores, query_idx))[top_positions]
        batch_hits = pa.StructArray.from_arrays(
            [-scores[top_idx], row_ids[row_idx[top_idx]]], ["cost", "vec_id"]
        )
        hits.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.minimum(counts, k)), batch_hits
            )
        )
    return pa.table({"query_id": query_ids, "hits": pa.concat_arrays(hits)})


def _select_candidates(
    queries: np.ndarray, rows: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the (query, row) indices that may be in the top ``k``, allowing for matrix product rounding error."""
    if len(rows) <= k:
        return np.nonzero(~is_self_match)
    scores = queries @ rows.T
    scores[is_self_match] = -np.inf
    score_bound = np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
    cutoff = (
        np.partition(scores, -k, axis=1)[:, -k]
        - 4 * rows.shape[1] * np.finfo(float).eps * score_bound
    )
    return np.nonzero(scores >= cutoff[:, None])


def _merge_top_k(
    hits: DataFrame, k: int, max_hits: int, max_occurrences: int
) -> DataFrame:
    """Merge each query's hit lists into a deduplicated top ``k``, in stages if they are too large for one group.

    A query has at most ``max_hits`` hits in total, among which a row appears at most ``max_occurrences`` times.
    """
    sorted_hits = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, k * max_occurrences
    )
    top_hits = F.slice(F.array_distinct(sorted_hits), 1, k).alias("hits")
    n_groups = None
    while n_groups != 1:
        n_groups = math.ceil(max_hits / max(_HITS_PER_MERGE, 2 * k))
        hits = hits.groupBy("query_id", F.pmod(F.xxhash64("hits"), n_groups)).agg(
            top_hits
        )
        max_hits = n_groups * k
    return hits.select("query_id", F.posexplode("hits").alias("place", "hit")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0.0 - F.col("hit.cost")).alias("score"),
    )
