"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates are collapsed into one *node* per distinct text.
2. Nodes are shuffled by band hash. Nodes with the same hash form a bucket, whose smallest node
   is its *leader*. Candidate pairs are not materialized.
3. A node's text is sent once to each of its leaders, however many bands they share. Large leader
   groups are split into tiles of bounded size.
4. Each tile uses the full n-gram sets to verify the pairs whose first shared bucket belongs to its
   leader, so every candidate pair is verified exactly once. It returns one row per linked node.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from slotbook.llm.arrays import (
    to_list_array,
    lists_to_matrix,
    counts_to_offsets,
    counts_to_group_ids,
    find_runs,
    splitmix64_mix,
    whole,
)
from slotbook.llm.columns import (
    ROW_KEY,
    select_id_and_text,
    null_to_empty,
    row_key,
    lookup_rows_by_key,
    with_group_totals,
)
from slotbook.llm.texts import ngram_hashes, slices_by_size, split_tokens, text_batches
from slotbook.operators.components import component_roots
from slotbook.operators.joins import broadcast_if_small, splittable_join
from slotbook.scratch import materialize

_SIGNATURE_SCHEMA = f"key {ROW_KEY}, digest binary, size long, bands array<long>"
_TILE_NGRAMS = 2**20
_MATRIX_COLUMNS = 2048
_MATMUL_PAIRS_PER_NODE_THRESHOLD = 8


class Banding(NamedTuple):
    """LSH parameters: a MinHash signature has ``bands`` bands of ``rows`` hashes each."""

    bands: int
    rows: int

    def recall(self, similarity: float | np.ndarray) -> float | np.ndarray:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int = 128) -> Banding:
    """Choose the banding that reaches ``recall`` at ``threshold`` with the fewest false positives."""
    options = [
        Banding(bands, rows)
        for rows in range(1, max_hashes + 1)
        for bands in range(1, max_hashes // rows + 1)
        if Banding(bands, rows).recall(threshold) >= recall
    ]
    if not options:
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at {threshold}"
        )
    low_similarities = np.linspace(0, threshold, 100)
    return min(options, key=lambda option: option.recall(low_similarities).mean())


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    tile_nodes: int = 1024,
) -> DataFrame:
    """Link documents whose ``n``-word shingle sets have Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows linked to it, including exact duplicates) and
    ``class_size``. Text is lowercased and split on whitespace, and shingles are compared by 64-bit
    hash. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability.

    A text with fewer than ``n`` words is a single shingle, so null, empty and blank texts are all
    linked to each other. Rows with null or duplicate ids are included; ``class_id`` is null only
    if every id in the component is null. Empty input produces empty output.
    """
    signatures, clusters = _cluster_documents(docs, n, threshold, recall, tile_nodes)
    return splittable_join(
        signatures.select("key", "digest"), clusters, ["digest"]
    ).select(
        "key.doc_id", col("first.key.doc_id").alias("class_id"), "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    tile_nodes: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``jaccard_join`` cluster, unchanged."""
    _, clusters = _cluster_documents(docs, n, threshold, recall, tile_nodes)
    representative_keys = clusters.where("own = first").select("first.key")
    return lookup_rows_by_key(
        docs, row_key(null_to_empty("text")), representative_keys
    ).select("row.*")


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _cluster_documents(
    docs: DataFrame, n: int, threshold: float, recall: float, tile_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the signature of each row, and the link count and cluster of each distinct text."""
    docs = select_id_and_text(docs)
    banding = choose_banding(threshold, recall)
    keyed = docs.select(row_key("text").alias("key"), _text_digest(), "text")
    signatures = materialize(
        keyed.mapInArrow(
            partial(_compute_minhash_signatures, n, banding), _SIGNATURE_SCHEMA
        ),
        "minhash",
    )
    nodes = signatures.groupBy("digest", "size", "bands").agg(
        F.min(struct(isnull("key.doc_id").alias("no_id"), "key")).alias("own"),
        count("*").alias("copies"),
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    tiles = _build_tiles(docs, _find_lsh_candidates(nodes, banding), tile_nodes)
    verified = tiles.groupBy("leader", "left", "right").applyInArrow(
        lambda tile: _verify_candidates(n, threshold, tile),
        "node long, root long, links long",
    )
    verified = materialize(verified, "verified")

    clusters = (
        nodes.select("node", "digest", "own", "copies")
        .join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(component_roots(verified.select("node", "root")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
    )
    aggregates = F.min("own").alias("first"), F.sum("copies").alias("class_size")
    return signatures, with_group_totals(
        materialize(clusters, "classes"), "root", *aggregates
    )


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    return ngram_hashes(split_tokens(pc.utf8_lower(texts)), n)


def _compute_minhash_signatures(
    n: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seeds = splitmix64_mix(np.arange(1, banding.bands * banding.rows + 1)).reshape(
        banding
    )
    for batch in text_batches(batches):
        shingles, counts = _hash_shingles(batch["text"], n)
        shingles = shingles.astype(np.uint32)
        starts = counts_to_offsets(counts)[:-1]
        permuted = np.empty_like(shingles)
        bands = np.tile(seeds[:, 0], (len(batch), 1))
        for (band, _), seed in np.ndenumerate(seeds):
            np.bitwise_xor(
                shingles, (seed >> np.uint64(32)).astype(np.uint32), out=permuted
            )
            permuted *= seed.astype(np.uint32) | np.uint32(1)
            bands[:, band] = splitmix64_mix(
                bands[:, band] ^ np.minimum.reduceat(permuted, starts)
            )
        band_hashes = to_list_array(
            bands.view(np.int64).ravel(), np.full(len(batch), banding.bands)
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": batch["digest"],
                "size": counts,
                "bands": band_hashes,
            }
        )


def _find_lsh_candidates(nodes: DataFrame, banding: Banding) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their bucket leader per band in ``leaders``."""
    entries = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("band", "bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    collisions = splittable_join(
        entries, buckets.where("members > 1"), ["bucket", "band"]
    )
    node_leaders = collisions.groupBy("node").agg(
        map_from_entries(collect_list(struct("band", "leader"))).alias("by_band")
    )
    leaders = array(
        *(
            coalesce(node_leaders.by_band[band], node_leaders.node)
            for band in range(banding.bands)
        )
    )
    candidates = node_leaders.select("node", leaders.alias("leaders")).join(
        nodes.drop("bands", "own"), "node"
    )
    return materialize(candidates, "candidates")


def _build_tiles(docs: DataFrame, candidates: DataFrame, tile_nodes: int) -> DataFrame:
    """Attach texts and split each leader's candidates into parts, with one tile per pair of parts."""
    candidate_digests = broadcast_if_small(candidates.select("digest"))
    texts = docs.select(_text_digest(), "text").join(
        candidate_digests, "digest", "semi"
    )
    texts = texts.distinct()

    members = candidates.withColumn("leader", explode(array_distinct("leaders")))
    n_parts = ceil(greatest(count("*") / tile_nodes, F.sum("size") / _TILE_NGRAMS))
    return (
        with_group_totals(members, "leader", n_parts.alias("parts"))
        .join(texts.hint("merge"), "digest")
        .withColumn("part", pmod(xxhash64("digest"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .selectExpr(
            "leader",
            "least(part, other) AS left",
            "greatest(part, other) AS right",
            *("part", "node", "copies", "leaders", "text"),
        )
    )


def _verify_candidates(n: int, threshold: float, tile: pa.Table) -> pa.Table:
    """Verify a tile's pairs and return each linked node's link count and smallest connected node."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    a, b = _get_tile_pairs(tile)
    shingle_sets = _shingle_sets(whole(tile["text"]), n)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _intersection_sizes(shingle_sets, a, b)
    is_match = intersections / (sizes[a] + sizes[b] - intersections) >= threshold
    a, b = np.append(a[is_match], b[is_match]), np.append(b[is_match], a[is_match])

    link_counts = np.bincount(a, copies[b], len(nodes)).astype(np.int64)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, a, root[b])
        root = root[root]
    return pa.table({"node": nodes, "root": nodes[root], "links": link_counts}).filter(
        link_counts > 0
    )


def _get_tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the left/right row index pairs whose first shared bucket has the tile's leader."""
    leader, left_part, right_part = (
        tile[name][0].as_py() for name in ("leader", "left", "right")
    )
    part = tile["part"].to_numpy()
    leaders = lists_to_matrix(tile["leaders"])
    left = np.flatnonzero(part == left_part)
    right = np.flatnonzero(part == right_part)
    same_bucket = leaders[left, None] == leaders[right]
    first_leader = np.take_along_axis(leaders[left], same_bucket.argmax(axis=2), axis=1)
    in_tile = same_bucket.any(axis=2) & (first_leader == leader)
    a, b = np.nonzero(np.triu(in_tile, 1) if left_part == right_part else in_tile)
    return left[a], right[b]


def _shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    shingle_sets = []
    for offset, length in slices_by_size(texts):
        shingles, counts = _hash_shingles(texts.slice(offset, length), n)
        for doc_shingles in map(
            np.sort, np.split(shingles, counts_to_offsets(counts)[1:-1])
        ):
            shingle_sets.append(doc_shingles[find_runs(doc_shingles)[0]])
    return shingle_sets


def _intersection_sizes(
    sets: list[np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size, using matrix multiplication if there are many pairs."""
    if len(a) <= _MATMUL_PAIRS_PER_NODE_THRESHOLD * len(sets):
        pairs = zip(a, b)
        return np.array(
            [len(np.intersect1d(sets[i], sets[j], True)) for i, j in pairs], np.int64
        )
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    _, doc_freqs = find_runs(shingles[order])
    rows = counts_to_group_ids([len(shingle_set) for shingle_set in sets])[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    columns = counts_to_group_ids(doc_freqs[doc_freqs > 1])
    (left, a), (right, b) = np.unique(a, return_inverse=True), np.unique(
        b, return_inverse=True
    )
    intersections = np.zeros((len(left), len(right)))
    for chunk in range(math.ceil((doc_freqs > 1).sum() / _MATRIX_COLUMNS)):
        start, end = np.searchsorted(
            columns, np.array([chunk, chunk + 1]) * _MATRIX_COLUMNS
        )
        incidence = np.zeros((len(sets), _MATRIX_COLUMNS), np.float32)
        incidence[rows[start:end], columns[start:end] % _MATRIX_COLUMNS] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections[a, b].astype(np.int64)
