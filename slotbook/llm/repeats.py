"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of the minimum length that counts as a duplicate. A suffix array over
the whole corpus would not fit in memory, so windows are partitioned such that equal windows land
in the same shard, and each shard builds its own:

1. The corpus is stored in blocks. A window's *anchor* is its minimizer: the smallest hash among
   its substrings of about half its length. Equal windows have equal anchors, and adjacent windows
   usually do.
2. Each block emits its distinct anchors. An anchor that occurs in only one document cannot be
   part of a duplicate. Every other anchor is assigned a shard based on one of its locations, so a
   duplicated passage is shuffled in one piece rather than as overlapping windows.
3. Within a shard, equal windows are adjacent in the suffix array. All except those with the
   smallest ``doc_id`` are sent back to their blocks and removed.
4. A hot anchor would skew its shard, so it is salted across several shards (*lanes*). The windows
   retained in each lane are repartitioned by the hash of the whole window and deduplicated again
   in another round.

Hashes are only used for partitioning. Duplicates are detected by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from slotbook.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_array,
    to_list_array,
    sliding_uint64,
    flatten_lists,
    group_sums,
    list_sizes,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    find_runs,
    splitmix64_mix,
)
from slotbook.llm.columns import select_id_and_text
from slotbook.llm.suffix_array import lcp_array, suffix_array
from slotbook.llm.texts import raw_bytes, text_batches
from slotbook.scratch import materialize

_BLOCK_SCHEMA = (
    "doc_ids array<long>, sizes array<long>, n_bytes long, compressed binary"
)
_ANCHOR_SCHEMA = (
    "block long, bucket long, anchors array<int>, zones array<short>, uses array<short>,"
    " in_several array<boolean>"
)
_ROUTE_SCHEMA = (
    "block long, bucket long, anchors array<int>, shards array<int>, lanes array<int>"
)
_PASSAGE_SCHEMA = "shard long, lanes long, block long, doc_id long, size long, bytes binary, starts array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_CACHE_CHUNK_SIZE = 2**15
_BLOCKS_PER_BUCKET = 4
_SHARDS_PER_BLOCK = 4

# Passages are routed by zone (a fixed byte range of a block). Rare anchors use larger zones,
# since their few copies add little load to a shard.
_ZONE_BYTES = 256
_RARE_USES, _RARE_ZONES = 32, 16
_PASSAGE_WINDOWS = 4096


class _Layout(NamedTuple):
    window: int
    buckets: int
    shards: int
    uses_per_lane: int


class _Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    data: np.ndarray

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 2**22
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes`` (UTF-8 length of the text),
    ``removed`` (the maximal removed spans, as byte offsets with exclusive ends) and ``kept`` (the
    remaining bytes, which may split a multi-byte character). Substrings are matched against the
    original input and never cross document boundaries. ``block_bytes`` is the amount of text that
    a task processes at a time.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with the
    same id are not deduplicated against each other, and null ids sort last. Empty input yields
    empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    packed = select_id_and_text(docs).mapInArrow(
        partial(_pack_blocks, block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize(
        packed.withColumn("block", monotonically_increasing_id()), "blocks"
    )
    n_blocks, n_bytes = blocks.selectExpr(
        "count(*)", "greatest(sum(n_bytes), 1)"
    ).first()
    full_blocks = n_bytes / block_bytes
    n_buckets = math.ceil(full_blocks / _BLOCKS_PER_BUCKET)
    n_shards = math.ceil(full_blocks * _SHARDS_PER_BLOCK)
    zones_per_shard = max(block_bytes // _SHARDS_PER_BLOCK // _ZONE_BYTES, _RARE_USES)
    layout = _Layout(min_bytes, n_buckets, n_shards, uses_per_lane=zones_per_shard)

    def cogroup_with_blocks(df: DataFrame, func, schema: str) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: func(layout, _unpack_block(left, 0), right), schema
        )

    block_anchors = blocks.mapInArrow(
        partial(_emit_block_anchors, layout), _ANCHOR_SCHEMA
    )
    routes = block_anchors.groupBy("bucket").applyInArrow(
        lambda t: _route_anchors(layout, t), _ROUTE_SCHEMA
    )
    passages = cogroup_with_blocks(routes, _emit_candidate_passages, _PASSAGE_SCHEMA)
    for _ in range(1 + math.ceil(math.log(max(n_blocks, 1), layout.uses_per_lane))):
        passages = passages.groupBy("shard").applyInArrow(
            lambda t: _deduplicate_shard(layout, t), _PASSAGE_SCHEMA
        )
    return cogroup_with_blocks(
        passages.select("block", "starts", "size"), _remove_spans, _RESULT_SCHEMA
    )


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, block_bytes):
        data, offsets = raw_bytes(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
                "sizes": to_list_array(np.diff(offsets), [len(batch)]),
                "n_bytes": [len(data)],
                "compressed": [pa.Codec("zstd", 3).compress(data, asbytes=True)],
            }
        )


def _unpack_block(blocks: pa.Table | pa.RecordBatch, row: int) -> _Block:
    offsets = counts_to_offsets(blocks["sizes"][row].values.to_numpy())
    data = pa.decompress(blocks["compressed"][row].as_buffer(), offsets[-1], "zstd")
    block_id = blocks["block"][row].as_py()
    doc_ids = blocks["doc_ids"][row].values
    return _Block(block_id, doc_ids, offsets, np.frombuffer(data, np.uint8))


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    words = sliding_uint64(data).copy()
    hashes = np.zeros(max(len(data) - size + 1, 0), np.uint64)
    for offset in [*range(0, size - 8, 8), size - 8]:
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset : offset + len(hashes)]
        hashes *= ODD_MULTIPLIER
    return hashes


def _anchor_runs(
    layout: _Layout, block: _Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of consecutive windows with the same anchor and document.

    Returns the anchor, start position and window count of each run. An anchor stores its bucket
    id above its low 32 bits.
    """
    window = layout.window
    gram_size = max(window // 16 * 8, 8)
    starts = [np.zeros(1, np.int64)]
    minimizers = [np.zeros(1, np.uint64)]
    for base in range(0, len(block.data) - window + 1, _CACHE_CHUNK_SIZE):
        min_hashes = _substring_hashes(
            block.data[base : base + _CACHE_CHUNK_SIZE + window - 1], gram_size
        )
        covered = 1
        while step := min(covered, window - gram_size + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        change_points, _ = find_runs(min_hashes)
        starts.append(base + change_points)
        minimizers.append(min_hashes[change_points])
    starts = np.concatenate(starts)
    minimizers = np.concatenate(minimizers)

    start_limits = np.maximum(block.offsets[1:] - window + 1, block.offsets[:-1])
    passage_bounds = np.arange(0, len(block.data), _PASSAGE_WINDOWS)
    boundaries = np.sort(
        np.concatenate([starts, block.offsets, start_limits, passage_bounds])
    )
    run_starts = boundaries[:-1]
    counts = np.diff(boundaries)
    run_starts = run_starts[counts > 0]
    counts = counts[counts > 0]
    in_bounds = run_starts < start_limits[block.rows_at(run_starts)]
    run_starts = run_starts[in_bounds]
    counts = counts[in_bounds]
    hashes = splitmix64_mix(
        minimizers[np.searchsorted(starts, run_starts, "right") - 1]
    )
    return (
        (hashes % np.uint64(layout.buckets << 32)).astype(np.int64),
        run_starts,
        counts,
    )


def _emit_block_anchors(
    layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct anchors, with one row per bucket."""
    for block in (
        _unpack_block(batch, row) for batch in batches for row in range(len(batch))
    ):
        anchors, run_starts, counts = _anchor_runs(layout, block)
        order = np.argsort(anchors)
        group_starts, _ = find_runs(anchors[order])
        distinct_anchors = anchors[order[group_starts]]
        rows = block.rows_at(run_starts)[order]
        zones = np.minimum.reduceat(run_starts[order], group_starts) // _ZONE_BYTES
        frequencies = np.add.reduceat(1 + counts[order] // layout.window, group_starts)
        in_multiple_docs = np.minimum.reduceat(
            rows, group_starts
        ) != np.maximum.reduceat(rows, group_starts)
        bucket_starts, sizes = find_runs(distinct_anchors >> 32)
        yield pa.record_batch(
            {
                "block": np.full(len(bucket_starts), block.number),
                "bucket": distinct_anchors[bucket_starts] >> 32,
                "anchors": to_list_array(distinct_anchors.astype(np.int32), sizes),
                "zones": to_list_array(zones.astype(np.int16), sizes),
                "uses": to_list_array(
                    frequencies.clip(max=2**15 - 1).astype(np.int16), sizes
                ),
                "in_several": to_list_array(in_multiple_docs, sizes),
            }
        )


def _route_anchors(layout: _Layout, block_anchors: pa.Table) -> pa.Table:
    """Return, per block, the shard and lane count of each shared anchor in this bucket."""
    sizes = list_sizes(block_anchors["anchors"])
    anchors = flatten_lists(block_anchors["anchors"])
    locations = np.repeat(
        splitmix64_mix(block_anchors["block"].to_numpy()) << np.uint64(16), sizes
    )
    locations |= flatten_lists(block_anchors["zones"]).astype(np.uint16)
    order = np.argsort(anchors)
    group_starts, n_blocks = find_runs(anchors[order])

    frequencies = np.add.reduceat(
        flatten_lists(block_anchors["uses"])[order], group_starts, dtype=np.int64
    )
    shard_keys = np.minimum.reduceat(locations[order], group_starts)
    shard_keys[frequencies <= _RARE_USES] //= np.uint64(_RARE_ZONES)
    shards = (splitmix64_mix(shard_keys) % np.uint64(layout.shards)).astype(np.int32)
    # Round down to a power of two so that a passage's anchors tend to get the same lane count
    # even when their frequencies differ.
    lanes = 2 ** np.log2(
        np.clip(2 * frequencies // layout.uses_per_lane, 1, n_blocks)
    ).astype(np.int32)

    group_ids = np.empty(len(anchors), np.int64)
    group_ids[order] = counts_to_group_ids(n_blocks)
    is_shared = (n_blocks > 1)[group_ids] | flatten_lists(block_anchors["in_several"])
    counts = group_sums(is_shared, counts_to_offsets(sizes))
    return pa.table(
        {
            "block": block_anchors["block"],
            "bucket": block_anchors["bucket"],
            "anchors": to_list_array(anchors[is_shared], counts),
            "shards": to_list_array(shards[group_ids[is_shared]], counts),
            "lanes": to_list_array(lanes[group_ids[is_shared]], counts),
        }
    ).filter(counts > 0)


def _salted_shards(
    layout: _Layout, shards: np.ndarray, lanes: np.ndarray, block_ids: np.ndarray
) -> np.ndarray:
    """Salt each shard id by block id, choosing one of ``lanes`` consecutive shards."""
    return (shards + splitmix64_mix(block_ids).view(np.int64) % lanes) % layout.shards


def _emit_candidate_passages(
    layout: _Layout, block: _Block, routes: pa.Table
) -> pa.Table:
    """Return the block's candidate duplicate passages with their target shards.

    A passage that occurs several times in a document is emitted once, with all its ``starts``.
    """
    anchors, run_starts, counts = _anchor_runs(layout, block)
    bucket_bits = np.repeat(
        routes["bucket"].to_numpy() << 32, list_sizes(routes["anchors"])
    )
    matches = pc.index_in(
        anchors,
        pa.array(bucket_bits | flatten_lists(routes["anchors"]).astype(np.uint32)),
    )
    is_shared = matches.is_valid().to_numpy(zero_copy_only=False)
    route_idx = matches.drop_null().to_numpy()
    run_starts = run_starts[is_shared]
    counts = counts[is_shared]
    shards, lanes = (
        flatten_lists(routes[name])[route_idx].astype(np.int64)
        for name in ("shards", "lanes")
    )

    first_runs, _ = find_runs(
        shards,
        lanes,
        run_starts - counts_to_offsets(counts)[:-1],
        run_starts // _PASSAGE_WINDOWS,
    )
    starts = run_starts[first_runs]
    sizes = np.add.reduceat(counts, first_runs) + layout.window - 1
    block_ids = np.full(len(starts), block.number)
    key_columns = {
        "shard": _salted_shards(
            layout, shards[first_runs], lanes[first_runs], block_ids
        ),
        "lanes": lanes[first_runs],
        "block": block_ids,
        "doc_id": block.doc_ids.fill_null(_NULL_ID_SENTINEL).take(
            block.rows_at(starts)
        ),
        "size": sizes,
        "bytes": to_binary_array(block.data[ranges(starts, sizes)], sizes),
    }
    grouped = pa.table({**key_columns, "start": starts}).group_by(
        list(key_columns), use_threads=False
    )
    return grouped.aggregate([("start", "list")]).rename_columns(
        {"start_list": "starts"}
    )


def _flag_duplicate_windows(passages: pa.Table, window: int) -> np.ndarray:
    """Return a mask of the windows that also occur in a passage with a smaller ``doc_id``."""
    data, offsets = raw_bytes(passages["bytes"])
    counts = np.diff(offsets) - window + 1
    window_starts = ranges(offsets[:-1], counts)
    doc_ids = np.full(len(data), _NULL_ID_SENTINEL)
    doc_ids[window_starts] = np.repeat(passages["doc_id"].to_numpy(), counts)

    order = suffix_array(data, window)
    group_starts = np.flatnonzero(lcp_array(data, order, window) < window)
    doc_ids = doc_ids[order]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[order] = min_doc_ids < doc_ids
    return is_duplicate[window_starts]


def _deduplicate_shard(layout: _Layout, shard: pa.Table) -> pa.Table:
    """Run one round of deduplication on a shard's passages.

    Returns the spans to remove, marked by empty ``bytes``, plus one row for each retained window
    that must still be compared with those from other lanes.
    """
    is_resolved = pc.equal(pc.binary_length(shard["bytes"]), 0)
    passages = shard.filter(pc.invert(is_resolved))
    data, offsets = raw_bytes(passages["bytes"])
    counts = np.diff(offsets) - layout.window + 1
    passage_idx = counts_to_group_ids(counts)
    window_offsets = ranges(0, counts)
    is_duplicate = _flag_duplicate_windows(passages, layout.window)
    lanes = passages["lanes"].to_numpy()
    block_ids = passages["block"].to_numpy()
    starts = flatten_lists(passages["starts"])
    n_copies = list_sizes(passages["starts"])

    def build_spans(
        window_idx: np.ndarray,
        shards: np.ndarray | int,
        sizes: np.ndarray,
        payload: pa.Array,
    ):
        rows = passage_idx[window_idx]
        next_lanes = -(-lanes[rows] // layout.uses_per_lane)
        span_starts = starts[ranges(counts_to_offsets(n_copies)[rows], n_copies[rows])]
        span_starts = to_list_array(
            span_starts + window_offsets[window_idx].repeat(n_copies[rows]),
            n_copies[rows],
        )
        routing_columns = (
            _salted_shards(layout, shards, next_lanes, block_ids[rows]),
            next_lanes,
            block_ids[rows],
        )
        columns = [
            *routing_columns,
            passages["doc_id"].take(rows),
            sizes,
            payload,
            span_starts,
        ]
        return pa.table(columns, schema=shard.schema)

    run_starts, sizes = find_runs(passage_idx, is_duplicate)
    run_starts, sizes = (
        run_starts[is_duplicate[run_starts]],
        sizes[is_duplicate[run_starts]] + layout.window - 1,
    )
    cuts = build_spans(
        run_starts, shard["shard"][0].as_py(), sizes, pa.repeat(b"", len(sizes))
    )
    results = [shard.filter(is_resolved), cuts]

    pending = np.flatnonzero(~is_duplicate & (lanes > 1)[passage_idx])
    if len(pending):
        positions, sizes = offsets[passage_idx[pending]] + window_offsets[
            pending
        ], np.full(len(pending), layout.window)
        hashes = splitmix64_mix(_substring_hashes(data, layout.window)[positions]).view(
            np.int64
        )
        windows = to_binary_array(
            sliding_window_view(data, layout.window)[positions].ravel(), sizes
        )
        results.append(build_spans(pending, hashes % layout.shards, sizes, windows))
    return pa.concat_tables(results).combine_chunks()


def _remove_spans(_: _Layout, block: _Block, cuts: pa.Table) -> pa.Table:
    starts = flatten_lists(cuts["starts"])
    ends = starts + cuts["size"].to_numpy().repeat(list_sizes(cuts["starts"]))
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = block.rows_at(starts)
    group_starts, group_sizes = find_runs(
        rows, np.cumsum(starts > np.roll(max_ends, 1))
    )
    starts = starts[group_starts]
    ends = max_ends[group_starts + group_sizes - 1]
    rows = rows[group_starts]

    boundaries = np.column_stack([starts, ends]).ravel()
    segment_sizes = np.diff(boundaries, prepend=0, append=len(block.data))
    kept_bytes = block.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    sizes = np.diff(block.offsets)
    counts = np.bincount(rows, minlength=len(sizes))
    doc_starts = block.offsets[rows]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "removed": to_list_array(spans, counts),
            "kept": to_binary_array(
                kept_bytes, sizes - group_sums(ends - starts, counts_to_offsets(counts))
            ),
        }
    )
