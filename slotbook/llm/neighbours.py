"""Approximate maximum inner product search (MIPS) over rows of ``vec_id`` and ``embedding``.

A k-means tree is fitted on a sample, and every row is assigned to a leaf. The leaves are
concatenated and split into equal-sized shards, so a skewed leaf spans several shards. A query is
routed once to each shard that contains a leaf it visits. The number of leaf visits is calibrated
to a target recall.

A vector is excluded from both the index and the queries if it is null or zero, has a null or
non-finite component, has a null id, or does not match the index's most common dimension. Rows are
deduplicated by id, keeping the lexicographically greatest vector.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    expr,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from slotbook.llm.arrays import (
    to_list_array,
    flatten_lists,
    lists_to_matrix,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    find_runs,
)
from slotbook.llm.kmeans_tree import KMeansTree
from slotbook.operators.frames import empty_frame
from slotbook.operators.joins import broadcast_if_small
from slotbook.scratch import materialize

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = (
    "query_id long, found array<struct<vec_id: long, leaf: int, score: double>>"
)
_ROUTED_QUERY_SCHEMA = (
    "vec_id long, vector array<double>, shard long, leaves array<int>"
)
_QUERY_BATCH_SIZE = 256


class VectorIndex(NamedTuple):
    """A k-means tree, its ``rows`` (``vec_id``, ``vector``, ``leaf``) and row counts per leaf."""

    tree: KMeansTree
    dimension: int
    rows: DataFrame
    leaf_sizes: np.ndarray


class Calibration(NamedTuple):
    """The number of leaves to visit and the resulting recall, measured against brute force."""

    visits: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = 0.95
) -> DataFrame:
    """Build, calibrate and ``search`` an index. The result is empty if no vector is valid."""
    index = build_index(vectors)
    if index is None:
        return empty_frame(vectors.sparkSession, StructType.fromDDL(_RESULT_SCHEMA))
    return search(index, queries, k, calibrate(index, queries, k, target_recall).visits)


def build_index(
    vectors: DataFrame,
    sample_values: int = 2**21,
    branching: int = 8,
    leaf_rows: int = 96,
) -> VectorIndex | None:
    """Index all valid vectors, or return None if there are none.

    The tree is fitted on a sample of at most ``sample_values`` vector components, and split until
    each leaf contains at most ``leaf_rows`` sampled rows.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("vector").alias("dimension"))
        .count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "dimension").first()
    if most_common is None:
        return None
    rows = _deduplicate_vectors(vectors, most_common.dimension)
    sample = _sample_by_hash(rows, max(sample_values // most_common.dimension, 1))
    tree = KMeansTree(lists_to_matrix(sample["vector"]), branching, leaf_rows)

    def assign_leaves(vector_batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(lists_to_matrix(vector_batch)))

    indexed_rows = materialize(
        rows.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector")), "vectors"
    )
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, count in indexed_rows.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = count
    return VectorIndex(tree, most_common.dimension, indexed_rows, leaf_sizes)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_size: int = 256,
) -> Calibration:
    """Increase leaf visits until mean recall minus two standard errors reaches ``target_recall``.

    Recall is measured on up to ``sample_size`` queries. Their ground-truth neighbours come from
    one brute-force pass over all rows.
    """
    sample = _sample_by_hash(
        _deduplicate_vectors(queries, index.dimension), sample_size
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _local_top_k(k, sample, batch)

    ground_truth = _global_top_k(
        index.rows.mapInArrow(brute_force_search, _CANDIDATES_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    neighbour_leaf_ranks = [
        np.argsort(list(index.tree.best_bins(np.array(vector))))[
            leaves[query_ids == query_id]
        ]
        for query_id, vector in zip(
            sample["vec_id"].to_pylist(), sample["vector"].to_pylist()
        )
        if query_id in query_ids
    ]
    visits = 1
    while True:
        recalls = np.array(
            [(ranks < visits).mean() for ranks in neighbour_leaf_ranks] or [1.0]
        )
        lower_bound = recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls))
        if lower_bound >= target_recall or visits >= index.tree.n_leaves:
            return Calibration(visits, float(recalls.mean()))
        visits = math.ceil(visits * 1.1)


def search(
    index: VectorIndex, queries: DataFrame, k: int, visits: int, task_rows: int = 8192
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    A query never matches its own id. More than ``visits`` leaves are searched if those contain too
    few rows. Scores are exact double-precision inner products, with ties broken by the smaller id.
    Each task processes about ``task_rows`` rows and at most about as many queries.
    """
    routed_queries, sharded_rows = partition_search_inputs(
        index, queries, k, visits, task_rows
    )

    def search_shard(shard_queries: pa.Table, shard_vectors: pa.Table) -> pa.Table:
        result_batches = list(_local_top_k(k, shard_queries, shard_vectors))
        return pa.Table.from_batches(result_batches) if result_batches else pa.table({})

    cogrouped = routed_queries.groupBy("shard", "lane").cogroup(
        sharded_rows.groupBy("shard", "lane")
    )
    return _global_top_k(
        cogrouped.applyInArrow(search_shard, _CANDIDATES_SCHEMA), k
    ).drop("leaf")


def partition_search_inputs(
    index: VectorIndex, queries: DataFrame, k: int, visits: int, task_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and index rows, replicated to each ``shard`` and ``lane`` that needs them.

    ``lane`` is a salt for hot shards: a shard gets one lane per ``task_rows`` queries routed to it.
    Its rows are replicated once per lane, and dropped if no query is routed to the shard.
    """
    route = partial(_route_queries, index.tree, index.leaf_sizes, k, visits, task_rows)
    routed_queries = _deduplicate_vectors(queries, index.dimension).mapInArrow(
        route, _ROUTED_QUERY_SCHEMA
    )
    routed_queries = materialize(routed_queries, "visits", "zstd")
    lane_counts = routed_queries.groupBy("shard").agg(
        ceil(F.count("*") / task_rows).alias("lanes")
    )
    lane_counts = broadcast_if_small(
        lane_counts, math.ceil(index.leaf_sizes.sum() / task_rows)
    )

    leaf_offsets = lit(counts_to_offsets(index.leaf_sizes))
    leaf_sizes = lit(index.leaf_sizes)
    position = leaf_offsets[col("leaf")] + pmod(
        xxhash64("vec_id"), leaf_sizes[col("leaf")]
    )
    sharded_rows = index.rows.withColumn("shard", floor(position / task_rows))

    def assign_lanes(df: DataFrame, lane_expr: str) -> DataFrame:
        return (
            df.join(lane_counts, "shard")
            .withColumn("lane", expr(lane_expr))
            .drop("lanes")
        )

    return (
        assign_lanes(routed_queries, "pmod(xxhash64(vec_id), lanes)"),
        assign_lanes(sharded_rows, "explode(sequence(0, lanes - 1))"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return typed_vectors.where(
        "vec_id IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).where(F.size("vector") == dimension)
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _sample_by_hash(df: DataFrame, size: int) -> pa.Table:
    """Sample the rows with the smallest hashes, prefiltering so tasks don't each send ``size``."""
    hash_fraction = pmod(xxhash64("vec_id", lit(size)), lit(2**53)) / 2**53
    candidates = df.where(hash_fraction * df.count() < 1.2 * size + 50)
    return candidates.orderBy(hash_fraction, "vec_id").limit(size).toArrow()


def _route_queries(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    k: int,
    visits: int,
    shard_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, listing the leaves to search in that shard."""
    offsets = counts_to_offsets(leaf_sizes)
    sizes = leaf_sizes.tolist()
    first_shard = offsets[:-1] // shard_rows
    n_shards = ((offsets[1:] - 1) // shard_rows - first_shard + 1) * (leaf_sizes > 0)

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, n_rows = [], 0
        for leaf in tree.best_bins(query):
            leaves.append(leaf)
            n_rows += sizes[leaf]
            if len(leaves) >= visits and n_rows > k:
                break
        return sorted(leaves)

    for batch in batches:
        for batch_start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch.slice(batch_start, _QUERY_BATCH_SIZE)
            leaves_per_query = [
                select_leaves(query) for query in lists_to_matrix(queries["vector"])
            ]
            leaves = np.concatenate(leaves_per_query, dtype=np.int32)
            shard_counts = n_shards[leaves]
            query_indices = counts_to_group_ids(
                [len(query_leaves) for query_leaves in leaves_per_query]
            ).repeat(shard_counts)
            shards = ranges(first_shard[leaves], shard_counts)
            starts, counts = find_runs(query_indices, shards)
            yield (
                queries.take(query_indices[starts])
                .append_column("shard", pa.array(shards[starts]))
                .append_column(
                    "leaves", to_list_array(leaves.repeat(shard_counts), counts)
                )
            )


def _local_top_k(
    k: int, queries: pa.Table, rows: pa.Table | pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches in ``rows``, restricted to its ``leaves`` if given."""
    if not len(rows):
        return
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = lists_to_matrix(rows["vector"])
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries.slice(batch_start, _QUERY_BATCH_SIZE)
        query_ids, query_vectors = query_batch["vec_id"].to_numpy(), lists_to_matrix(
            query_batch["vector"]
        )
        if "leaves" in query_batch.column_names:
            approx_scores = _products_in_leaves(
                query_vectors, query_batch["leaves"], vectors, leaves
            )
        else:
            approx_scores = query_vectors @ vectors.T
        approx_scores[query_ids[:, None] == ids] = -np.inf

        # Matrix multiplication may round identical rows differently; use it only to find candidates.
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
        query_indices, row_indices = np.nonzero(
            (approx_scores >= (kth_score - tolerance)[:, None])
            & (approx_scores > -np.inf)
        )
        scores = sum(
            a[query_indices] * b[row_indices]
            for a, b in zip(query_vectors.T, vectors.T)
        )
        counts = np.bincount(query_indices, minlength=len(query_vectors))
        top_k = np.lexsort((ids[row_indices], -scores, query_indices))[
            ranges(0, counts) < k
        ]
        candidates = pa.StructArray.from_arrays(
            [ids[row_indices[top_k]], leaves[row_indices[top_k]], scores[top_k]],
            ["vec_id", "leaf", "score"],
        )
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "found": to_list_array(candidates, counts.clip(0, k)),
            }
        )


def _products_in_leaves(
    query_vectors: np.ndarray,
    leaves_per_query: pa.ChunkedArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return inner products for the rows in each query's leaves, and ``-inf`` elsewhere."""
    products = np.full((len(query_vectors), len(vectors)), -np.inf)
    query_indices = counts_to_group_ids(
        pc.list_value_length(leaves_per_query).to_numpy()
    )
    visited_leaves = flatten_lists(leaves_per_query)
    for leaf in np.unique(visited_leaves):
        queries_in_leaf = query_indices[visited_leaves == leaf]
        rows_in_leaf = np.flatnonzero(leaves == leaf)
        products[np.ix_(queries_in_leaf, rows_in_leaf)] = (
            query_vectors[queries_in_leaf] @ vectors[rows_in_leaf].T
        )
    return products


def _global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.select("query_id", inline("found"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score", "leaf")
    )
