"""Exact top-k search over sparse vectors with a block-max inverted index.

Based on Ding and Suel (2011) and Mallia, Suel and Tonellotto (2024): posting lists are split into blocks of consecutive
rows, and each block stores its maximum weight. These maxima give an upper bound on the score of any row in a block, so
a query visits blocks in descending order of bound and stops once no remaining block can reach its k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cratewise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_slices,
)

BOUNDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SparseVectors:
    """Vectors in CSR layout: vector ``i`` has the ``terms`` and positive ``weights`` at ``offsets[i]:offsets[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseVectors:
        """Return the vectors at the given row indices."""
        lengths = np.diff(self.offsets)[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return SparseVectors(
            self.terms[entries], self.weights[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and row. A cell is one block of one posting list, with id ``term * blocks + block``."""

    block_size: int
    blocks: int
    cells: np.ndarray
    cell_maxima: np.ndarray
    cell_offsets: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: SparseVectors, block_size: int = 64) -> BlockMaxIndex:
        """Build an index over ``vectors``. Bounds are tightest when similar vectors are adjacent."""
        num_blocks = -(-len(vectors) // block_size)
        term_order = np.argsort(vectors.terms, kind="stable")
        rows = offsets_to_row_indices(vectors.offsets)[term_order]
        weights = vectors.weights[term_order]
        posting_cells = (
            vectors.terms[term_order].astype(np.int64) * num_blocks + rows // block_size
        )
        cells, starts = np.unique(posting_cells, return_index=True)
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            block_size,
            num_blocks,
            cells,
            maxima,
            np.append(starts, len(rows)),
            rows.astype(np.int32),
            weights,
        )

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their dot-product scores for each query.

        Ties go to the lower row index. If fewer than ``k`` rows share a term with the query, the result is padded
        with row -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        lengths = np.diff(queries.offsets)
        nonempty = np.flatnonzero(lengths)
        for batch in iter_row_slices(
            lengths_to_offsets(lengths[nonempty] * max(self.blocks, self.block_size)),
            BOUNDS_PER_BATCH,
        ):
            rows[nonempty[batch]], scores[nonempty[batch]] = self._search_together(
                queries.take(nonempty[batch]), k
            )
        return rows, scores

    def _search_together(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        bounds = self._bounds(queries)
        active_queries = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[active_queries, next_blocks[active_queries]]
            active_queries = active_queries[
                (bound > 0) & (bound >= scores[active_queries, -1])
            ]
            if not len(active_queries):
                break
            block_scores = self._score_blocks(
                queries.take(active_queries), next_blocks[active_queries]
            )
            has_candidate = block_scores.max(axis=1) >= scores[active_queries, -1]
            to_update = active_queries[has_candidate]
            block_rows = next_blocks[to_update, None] * self.block_size + np.arange(
                self.block_size
            )
            merged_rows, merged_scores = np.hstack(
                [rows[to_update], block_rows]
            ), np.hstack([scores[to_update], block_scores[has_candidate]])
            top_k = np.lexsort((merged_rows, -merged_scores), axis=1)[:, :k]
            rows[to_update], scores[to_update] = (
                np.take_along_axis(array, top_k, axis=1)
                for array in (merged_rows, merged_scores)
            )
        return rows, scores

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Return the score upper bound for each query and block."""
        terms = queries.terms.astype(np.int64)
        starts = np.searchsorted(self.cells, terms * self.blocks)
        lengths = np.searchsorted(self.cells, (terms + 1) * self.blocks) - starts
        cells = concat_ranges(starts, lengths)
        return _accumulate_scores(
            queries,
            lengths,
            self.cells[cells] % self.blocks,
            self.cell_maxima[cells],
            self.blocks,
        )

    def _score_blocks(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Return the dot product of each query with every row in its block."""
        query_cells = (
            queries.terms.astype(np.int64) * self.blocks
            + blocks[offsets_to_row_indices(queries.offsets)]
        )
        starts = self.cell_offsets[np.searchsorted(self.cells, query_cells)]
        lengths = (
            self.cell_offsets[np.searchsorted(self.cells, query_cells, side="right")]
            - starts
        )
        postings = concat_ranges(starts, lengths)
        return _accumulate_scores(
            queries,
            lengths,
            self.rows[postings] % self.block_size,
            self.weights[postings],
            self.block_size,
        )


def _accumulate_scores(
    queries: SparseVectors,
    hit_counts: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Sum query weight times value per query and column; ``hit_counts`` is the number of values per query term.

    Bounds and scores are both summed here, in the same order, so rounding never puts a bound below its score.
    """
    flat_indices = (
        np.repeat(offsets_to_row_indices(queries.offsets) * width, hit_counts) + columns
    )
    totals = np.bincount(
        flat_indices,
        np.repeat(queries.weights, hit_counts) * values,
        minlength=len(queries) * width,
    )
    return totals.reshape(len(queries), width)
