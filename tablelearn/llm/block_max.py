"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Entries are partitioned into blocks, and each term's posting list stores its maximum weight per
block (Ding and Suel, 2011). These maxima give an upper bound on a query's cosine similarity to any
entry in a block. A query scans blocks in descending order of that bound and terminates early once
no remaining block can beat its k-th neighbour.
"""

from typing import NamedTuple

import numpy as np

from tablelearn.llm.batches import offsets, ragged_row_indices, concat_ranges

QUERIES_PER_TILE = 512

# Round cosines to this many decimals before comparing, so floating-point error does not break ties.
COSINE_DECIMALS = 12


class SparseVectors(NamedTuple):
    """Sparse vectors stored as a ragged array of terms with positive weights."""

    lengths: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseVectors":
        """Select the vectors at the given row indices."""
        indices = concat_ranges(offsets(self.lengths)[rows], self.lengths[rows])
        return SparseVectors(
            self.lengths[rows], self.terms[indices], self.weights[indices]
        )

    def normalized(self) -> "SparseVectors":
        """Return the L2-normalized vectors; empty vectors are unchanged."""
        rows = ragged_row_indices(self.lengths)
        return self._replace(
            weights=self.weights / np.sqrt(np.bincount(rows, self.weights**2))[rows]
        )


class Neighbours(NamedTuple):
    """The nearest entries per query, nearest first, padded with entry -1 and cosine 0."""

    entries: np.ndarray
    cosines: np.ndarray


class BlockMaxIndex:
    """A block-max inverted index over unit vectors with terms in 0..n_terms-1."""

    def __init__(self, vectors: SparseVectors, n_terms: int, block_size: int = 64):
        # Cluster entries by their highest-weighted term to keep the upper bounds tight.
        non_empty = np.flatnonzero(vectors.lengths)
        weight_order = np.lexsort(
            (-vectors.weights, ragged_row_indices(vectors.lengths))
        )
        top_term_indices = weight_order[offsets(vectors.lengths)[non_empty]]
        entries = non_empty[
            np.lexsort(
                (-vectors.weights[top_term_indices], vectors.terms[top_term_indices])
            )
        ]
        self.block_size = block_size
        self.n_blocks = -(-len(entries) // block_size)
        self.entries = np.pad(
            entries, (0, -len(entries) % block_size), constant_values=-1
        )

        lengths, terms, weights = vectors.take(entries)
        block_ids, block_positions = np.divmod(ragged_row_indices(lengths), block_size)
        term_block_keys = terms * self.n_blocks + block_ids
        posting_order = np.argsort(term_block_keys, kind="stable")
        self.places = block_positions[posting_order]
        self.weights = weights[posting_order]
        self.starts = offsets(
            np.bincount(term_block_keys, minlength=n_terms * self.n_blocks)
        )
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima, (terms, block_ids), weights)

    def _cosines(self, queries: SparseVectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each query `i` to the entries in block `block_ids[i]`."""
        query_ids = ragged_row_indices(queries.lengths)
        term_block_keys = queries.terms * self.n_blocks + block_ids[query_ids]
        posting_counts = self.starts[term_block_keys + 1] - self.starts[term_block_keys]
        postings = concat_ranges(self.starts[term_block_keys], posting_counts)
        output_indices = (
            np.repeat(query_ids, posting_counts) * self.block_size
            + self.places[postings]
        )
        products = np.repeat(queries.weights, posting_counts) * self.weights[postings]
        dot_products = np.bincount(
            output_indices, products, len(block_ids) * self.block_size
        )
        return dot_products.reshape(len(block_ids), self.block_size).round(
            COSINE_DECIMALS
        )

    def _search_tile(self, queries: SparseVectors, k: int) -> Neighbours:
        n_queries = len(queries.lengths)
        dense_queries = np.zeros((n_queries, len(self.maxima)))
        dense_queries[ragged_row_indices(queries.lengths), queries.terms] = (
            queries.weights
        )
        upper_bounds = np.minimum(
            1, (dense_queries @ self.maxima).round(COSINE_DECIMALS)
        )
        entries = np.full((n_queries, k), -1)
        cosines = np.zeros((n_queries, k))
        for block_ids in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            active = np.flatnonzero(
                upper_bounds[np.arange(n_queries), block_ids] > cosines[:, -1]
            )
            if not len(active):
                break
            candidates = self.entries.reshape(self.n_blocks, -1)[block_ids[active]]
            scores = self._cosines(queries.take(active), block_ids[active])
            candidates = np.hstack([entries[active], candidates])
            scores = np.hstack([cosines[active], scores])
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            entries[active] = np.take_along_axis(candidates, top_k, axis=1)
            cosines[active] = np.take_along_axis(scores, top_k, axis=1)
        return Neighbours(entries, cosines)

    def search(self, queries: SparseVectors, k: int) -> Neighbours:
        """Return each query's top-k entries by positive cosine, breaking ties by scan order."""
        shape = (len(queries.lengths), k)
        non_empty = np.flatnonzero(queries.lengths)
        entries = np.full(shape, -1)
        cosines = np.zeros(shape)
        for start in range(0, len(non_empty), QUERIES_PER_TILE):
            tile = non_empty[start : start + QUERIES_PER_TILE]
            entries[tile], cosines[tile] = self._search_tile(queries.take(tile), k)
        return Neighbours(entries, cosines)
