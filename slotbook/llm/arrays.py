"""NumPy and Arrow idioms for the work inside a task."""

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers: the finaliser of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these sizes, the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start .. start + count - 1``, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each stretch in which no key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each group between neighbouring offsets; 0 for an empty group."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=totals.dtype, out=totals[1:])
    return np.diff(totals[offsets])


def sliding_uint64(data: np.ndarray, overhang: int = 0) -> np.ndarray:
    """The 8 bytes from each position, as a little-endian integer. Zeros follow the data."""
    padded = np.concatenate([data, np.zeros(overhang + 8, np.uint8)])
    return np.ndarray(len(data) + overhang, "<u8", padded, strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists with these sizes."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow column that cuts the bytes of ``data`` into values of these sizes."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of a column of lists, one list after the other."""
    return whole(lists).flatten().to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list of a column."""
    return whole(lists).value_lengths().to_numpy()


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of one or more equally long lists, with a row for each."""
    return flatten_lists(lists).reshape(len(lists), -1)
