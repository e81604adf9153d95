"""Exact top-k search over sparse vectors with a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011).
"""

from typing import NamedTuple

import numpy as np

from slotbook.llm.arrays import counts_to_offsets, ranges

_BLOCK_ROWS = 64
_INITIAL_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-9


class SparseRows(NamedTuple):
    """Vectors with positive weights, as (row, term, weight) entries sorted by row, then term."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists partitioned into row blocks, with each term's maximum weight per block."""

    def __init__(self, vectors: SparseRows, n_terms: int):
        # Cluster rows by their highest-weighted term to tighten the per-block upper bounds.
        by_weight = np.lexsort((-vectors.weights, vectors.rows))
        nonempty_rows, row_starts = np.unique(
            vectors.rows[by_weight], return_index=True
        )
        top_entries = by_weight[row_starts]
        row_order = nonempty_rows[
            np.lexsort((vectors.weights[top_entries], vectors.terms[top_entries]))
        ]
        row_to_block = np.zeros(vectors.n_rows, np.int64)
        row_to_block[row_order] = np.arange(len(row_order)) // _BLOCK_ROWS

        self._maxima = np.zeros((n_terms, len(row_order) // _BLOCK_ROWS + 1))
        term_block_ids = (
            vectors.terms * self._maxima.shape[1] + row_to_block[vectors.rows]
        )
        np.maximum.at(self._maxima.ravel(), term_block_ids, vectors.weights)
        order = np.argsort(term_block_ids, kind="stable")
        self._starts = counts_to_offsets(
            np.bincount(term_block_ids, minlength=self._maxima.size)
        )
        self._rows = vectors.rows[order]
        self._weights = vectors.weights[order]

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, along with their scores.

        Blocks are scanned by descending upper bound until none can reach the k-th best score.
        Ties are broken by lowest row index.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            term_block_ids = (terms[:, None] * len(upper_bounds) + blocks).ravel()
            counts = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
            postings = ranges(self._starts[term_block_ids], counts)
            term_scores = self._weights[postings] * weights.repeat(len(blocks)).repeat(
                counts
            )
            candidates, inverse = np.unique(self._rows[postings], return_inverse=True)
            rows = np.append(rows, candidates)
            scores = np.append(scores, np.bincount(inverse, term_scores))
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - _ROUNDING_TOLERANCE
                ]
            batch_size *= 4
        return rows, scores
