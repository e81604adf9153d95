import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from slotbook.llm.kmeans_tree import KMeansTree
from slotbook.llm.neighbours import (
    build_index,
    calibrate,
    partition_search_inputs,
    nearest_neighbours,
    search,
)
from tests.support import row_multiset, make_df

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 9,
    *([x] + [9.0] * 7 for x in (None, math.nan, -math.inf)),
]


def clustered_vectors():
    """Generate vectors of varying norm around a few centroids. A quarter are identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 8))[rng.integers(20, size=1600)]
    vectors = (vectors + 0.3 * rng.normal(size=vectors.shape)) * rng.uniform(
        1, 2, (1600, 1)
    )
    vectors[::4] = vectors[0]
    return vectors


def brute_force_neighbours(vectors, k):
    for query_id in range(0, len(vectors), 25):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [int(i) for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        yield from (
            (query_id, rank, i, float(scores[i])) for rank, i in enumerate(top_k, 1)
        )


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        *enumerate(clustered_vectors().tolist()),
        (None, [9.0] * 8),
        (1, clustered_vectors()[1].tolist()),
    ]
    rows += [(5000 + 25 * i, vector) for i, vector in enumerate(INVALID_EMBEDDINGS)]
    return make_df(spark, SCHEMA, rows).withColumns(
        {"leaf": lit("x"), "vector": lit("x")}
    )


@pytest.fixture(scope="module")
def index(table):
    return build_index(table, sample_values=8000, branching=4, leaf_rows=20)


def test_best_bin_first_visits_every_leaf_once():
    tree = KMeansTree(clustered_vectors(), 4, 20)
    assert sorted(tree.best_bins(clustered_vectors()[1])) == list(range(tree.n_leaves))
    assert set(tree.leaves_of(clustered_vectors())) == set(range(tree.n_leaves))


def test_exhaustive_search_matches_brute_force(table, index):
    result_df = search(
        index, table.where("vec_id % 25 = 0"), 5, index.tree.n_leaves, task_rows=50
    )
    assert index.leaf_sizes.sum() == 1600
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_neighbours(clustered_vectors(), 5)
    )


def test_calibrated_search_meets_target_recall_with_subset_of_leaves(table, index):
    queries_df = table.where("vec_id % 25 = 0")
    n_probes, recall = calibrate(index, table.where("vec_id % 25 <> 0"), 10, 0.95)
    actual = {
        (row.query_id, row.vec_id)
        for row in search(index, queries_df, 10, n_probes).collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(clustered_vectors(), 10)
    }
    assert recall >= 0.95 and n_probes < index.tree.n_leaves / 2
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, [1.0])], []),
        ([(0, [1.0])], []),
        ([(0, [2.0]), (2, [-1.0]), (1, [-1.0])], [(0, 1, 1, -2.0), (0, 2, 2, -2.0)]),
    ],
)
def test_handles_fewer_than_k_vectors(spark, rows, expected):
    vectors_df = make_df(spark, SCHEMA, rows)
    assert row_multiset(
        nearest_neighbours(vectors_df, vectors_df.where("vec_id = 0"))
    ) == row_multiset(expected)


def test_rows_are_replicated_only_for_queries_that_probe_them(spark):
    vectors = np.random.default_rng(0).normal(np.eye(16).repeat(100, axis=0), 0.01)
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df)

    def compute_replication_factor(queries_df):
        routed_df, replicated_df = partition_search_inputs(
            index, queries_df, k=5, visits=2, task_rows=50
        )
        assert routed_df.groupBy("shard", "lane").count().where("count > 100").isEmpty()
        return replicated_df.count() / len(vectors)

    assert compute_replication_factor(vectors_df) < 4
    assert compute_replication_factor(vectors_df.where("vec_id < 10")) < 0.25
