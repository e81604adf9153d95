"""Two-stage suffix sorting for one shard of text, based on Itoh and Tanaka (SPIRE 1999).

Suffixes are only compared up to a given depth, which is enough to find duplicate substrings of
that length. The text is treated as right-padded with zero bytes.
"""

import numpy as np

from slotbook.llm.arrays import sliding_uint64, counts_to_offsets, ranges, find_runs


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. They fill
    the end of their first byte's bucket. A single scan over the buckets then induces the order of
    the L-type suffixes: each is larger than its successor, so the successor is visited first.
    """
    run_starts, run_sizes = find_runs(data)
    run_bytes = data[run_starts]
    is_s_type = np.repeat(run_bytes < np.append(run_bytes[1:], np.uint8(0)), run_sizes)
    run_size_by_end = np.zeros(len(data), np.int64)
    run_size_by_end[run_starts + run_sizes - 1] = run_sizes

    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    s_bounds = counts_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    bounds = counts_to_offsets(np.bincount(data, minlength=256))
    order = np.empty(len(data), np.int64)
    next_free = bounds[:-1].copy()

    def induce(positions: np.ndarray) -> None:
        first_bytes = data[positions]
        counts = np.bincount(first_bytes, minlength=256)
        order[ranges(next_free, counts)] = positions[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    induce(np.arange(len(data))[-1:])
    for byte in np.flatnonzero(np.diff(bounds)):
        # Each position induced so far ends a run of this byte. The remaining positions in those
        # runs follow in order of distance from the run's end.
        run_ends = order[bounds[byte] : next_free[byte]]
        distances = ranges(0, run_size_by_end[run_ends])
        l_suffixes = np.repeat(run_ends, run_size_by_end[run_ends]) - distances
        bucket = order[bounds[byte] : bounds[byte + 1]]
        bucket[: len(l_suffixes)] = l_suffixes[np.argsort(distances, kind="stable")]
        bucket[len(l_suffixes) :] = s_suffixes[s_bounds[byte] : s_bounds[byte + 1]]
        predecessors = bucket[bucket > 0] - 1
        induce(predecessors[data[predecessors] > byte])
    return order


def _sort_directly(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only tied groups that are out of order."""
    words = sliding_uint64(data, depth).byteswap()
    positions = positions[np.argsort(words[positions])]
    keys = words[positions]
    is_tied = keys[1:] == keys[:-1]
    for offset in range(8, depth, 8):
        keys = words[offset:][positions]
        out_of_order = is_tied & (keys[1:] < keys[:-1])
        if out_of_order.any():
            group_ids = counts_to_offsets(~is_tied)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[1:][out_of_order]] = True
            idx = np.flatnonzero(needs_sort[group_ids])
            sorted_idx = idx[np.lexsort((keys[idx], group_ids[idx]))]
            positions[idx], keys[idx] = positions[sorted_idx], keys[sorted_idx]
        is_tied &= keys[1:] == keys[:-1]
    return positions


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths, capped at ``depth`` bytes.

    Each suffix is compared with the previous one in ``order``.
    """
    words = sliding_uint64(data, depth).copy()
    lcp = np.full(len(order), depth)
    lcp[:1] = 0
    is_tied = np.ones(len(order), bool)[1:]
    for offset in range(0, depth, 8):
        keys = words[offset:][order]
        mismatches = np.flatnonzero(is_tied & (keys[1:] != keys[:-1]))
        differences = (
            (keys[mismatches] ^ keys[mismatches + 1]).view(np.uint8).reshape(-1, 8)
        )
        lcp[mismatches + 1] = np.minimum(
            offset + (differences != 0).argmax(axis=1), depth
        )
        is_tied[mismatches] = False
    return lcp
