"""Vectorized byte access, tokenization and word n-gram hashing for text batches within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotbook.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    group_sums,
    counts_to_offsets,
    ranges,
    find_runs,
    splitmix64_mix,
    whole,
)

BATCH_BYTES = 2**20


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_WHITE_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")


def slices_by_size(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive (offset, length) slices of about ``target_bytes``. No text is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return zip(*find_runs(counts_to_offsets(sizes)[:-1] // target_bytes))


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's record batches by ``text`` size to bound a task's memory usage."""
    for batch in batches:
        for offset, length in slices_by_size(batch["text"], target_bytes):
            yield batch.slice(offset, length)


def raw_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    values = whole(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Tokens(NamedTuple):
    """The tokens of a batch as byte ranges in ``data``, with the token count of each text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all of its bytes."""
        n_chunks = (self.sizes + 7) // 8
        chunk_offsets = ranges(0, n_chunks) * 8
        excess_bytes = np.maximum(
            chunk_offsets + 8 - np.repeat(self.sizes, n_chunks), 0
        )
        chunks = sliding_uint64(self.data)[
            np.repeat(self.starts, n_chunks) + chunk_offsets
        ]
        chunks <<= (excess_bytes * 8).astype(np.uint64)
        chunks += (chunk_offsets + 8 - excess_bytes).astype(np.uint64) * ODD_MULTIPLIER
        return group_sums(splitmix64_mix(chunks), counts_to_offsets(n_chunks))


def split_tokens(texts: pa.Array, token_bytes: np.ndarray = NOT_WHITE_SPACE) -> Tokens:
    """Tokenize each text into maximal runs of ``token_bytes``. Splits on whitespace by default."""
    data, offsets = raw_bytes(texts)
    in_token = np.append(token_bytes.take(data), False)
    prev_in_token = np.append(False, in_token[:-1])
    continues_token = in_token & prev_in_token
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token ^ continues_token)
    ends = np.flatnonzero(prev_in_token ^ continues_token)
    return Tokens(
        data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
    )


def ngram_hashes(tokens: Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each token n-gram, and the n-gram count of each text.

    A text with fewer than ``n`` tokens is padded to produce a single n-gram.
    """
    padded_counts = np.maximum(tokens.counts, n)
    offsets = counts_to_offsets(padded_counts)
    padded = np.zeros(offsets[-1] + n, np.uint64)
    padded[ranges(offsets[:-1], tokens.counts)] = tokens.hashes()
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(n):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = padded_counts - n + 1
    return hashes[ranges(offsets[:-1], counts)], counts
