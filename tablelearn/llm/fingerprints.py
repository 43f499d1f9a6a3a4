"""Document fingerprints for paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of the
digests of a text's distinct paragraphs. Each digest is inserted into three cells, which store a
count, the XOR of their digests and the XOR of the digests' checksums. Subtracting two tables
cancels any number of shared paragraphs, and the difference is decoded by peeling pure cells, which
hold a single digest. Decoding succeeds while the number of differing digests is below about two
thirds of the cell count; larger differences need larger tables.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tablelearn.arrow import matrix_to_binary_array, column_to_matrix
from tablelearn.functions.columns import ColumnOrName
from tablelearn.llm.batches import to_list_array, to_struct_array, ragged_row_indices
from tablelearn.llm.frames import temp_column_name, expand_struct
from tablelearn.llm.text import split_paragraphs
from tablelearn.networks.layers import splitmix64

# Number of equal-width subtables per IBLT. Each digest hashes to one cell in each subtable.
NUM_SUBTABLES = 3
DEFAULT_WIDTH = 8
CELL_DTYPE = np.dtype([("count", "<i4"), ("digest", "<u8"), ("checksum", "<u4")])

DIFF_TYPE = (
    "struct<complete: boolean, likeness: double, removed: array<long>, added: array<long>, "
    "cells: long>"
)


class _IbltEntries(NamedTuple):
    """Parallel arrays of table row indices, digests and signed count increments."""

    rows: np.ndarray
    digests: np.ndarray
    signs: np.ndarray


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests, NUM_SUBTABLES).astype(np.uint32)


def _insert_entries(tables: np.ndarray, entries: _IbltEntries) -> None:
    checksums = _compute_checksums(entries.digests)
    for subtable in range(NUM_SUBTABLES):
        indices = (
            entries.rows,
            subtable,
            splitmix64(entries.digests, subtable) % tables.shape[2],
        )
        np.add.at(tables["count"], indices, entries.signs)
        np.bitwise_xor.at(tables["digest"], indices, entries.digests)
        np.bitwise_xor.at(tables["checksum"], indices, checksums)


def _build_iblts(digests: pa.Array, width: int) -> np.ndarray:
    """Build one IBLT per list of digests."""
    tables = np.zeros((len(digests), NUM_SUBTABLES, width), CELL_DTYPE)
    rows = ragged_row_indices(digests.value_lengths().to_numpy())
    flat_digests = digests.flatten().to_numpy().view(np.uint64)
    _insert_entries(
        tables, _IbltEntries(rows, flat_digests, np.ones(len(flat_digests), np.int32))
    )
    return tables


def _peel_iblts(tables: np.ndarray) -> _IbltEntries:
    """Repeatedly remove digests found in pure cells and return them. Mutates `tables`."""
    peeled = []
    for _ in range(NUM_SUBTABLES * tables.shape[2]):
        for subtable in range(NUM_SUBTABLES):
            rows, buckets = np.nonzero(np.abs(tables["count"][:, subtable]) == 1)
            cells = tables[rows, subtable, buckets]
            is_pure = cells["checksum"] == _compute_checksums(cells["digest"])
            peeled.append(
                _IbltEntries(
                    rows[is_pure], cells["digest"][is_pure], cells["count"][is_pure]
                )
            )
            _insert_entries(tables, peeled[-1]._replace(signs=-peeled[-1].signs))
        if not any(len(entries.rows) for entries in peeled[-NUM_SUBTABLES:]):
            break
    return _IbltEntries(*map(np.concatenate, zip(*peeled)))


def _diff_iblts(old: np.ndarray, new: np.ndarray) -> pa.Array:
    """Subtract each pair of IBLTs and decode the difference into a `DIFF_TYPE` struct."""
    residual = old.copy()
    residual["count"] -= new["count"]
    residual["digest"] ^= new["digest"]
    residual["checksum"] ^= new["checksum"]
    rows, digests, signs = _peel_iblts(residual)
    is_complete = (residual == np.zeros((), CELL_DTYPE)).all(axis=(1, 2))

    def collect_digests(mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        values = digests[mask].view(np.int64)
        counts = np.bincount(rows[mask], None, len(old))
        return to_list_array(values[np.lexsort((values, rows[mask]))], counts), counts

    (removed, n_removed), (added, n_added) = collect_digests(
        signs > 0
    ), collect_digests(signs < 0)
    union_size = old["count"][:, 0].sum(axis=1) + n_added
    jaccard = 1 - (n_removed + n_added) / np.maximum(1, union_size)
    return to_struct_array(
        complete=is_complete,
        likeness=pa.array(jaccard, mask=~is_complete),
        removed=removed,
        added=added,
        cells=np.full(len(old), NUM_SUBTABLES * old.shape[2]),
    )


def paragraph_digests(text: ColumnOrName, separator: str = "\n") -> Column:
    """Return the `xxhash64` of each distinct non-blank paragraph, or an empty array for null."""
    return array_distinct(
        transform(split_paragraphs(text, separator), lambda x: xxhash64(x))
    )


def fingerprint(digests: ColumnOrName, width: int = DEFAULT_WIDTH) -> Column:
    """Return the fixed-size, hex-encoded IBLT of a text's `paragraph_digests`."""

    @arrow_udf("binary")
    def encode_iblts(digest_lists: pa.Array) -> pa.Array:
        return matrix_to_binary_array(_build_iblts(digest_lists, width).view(np.uint8))

    return F.hex(encode_iblts(digests))


def diff_fingerprints(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Diff two texts using only their stored fingerprints, which must have the same width.

    Returns a struct with the `removed` and `added` digests in ascending order; `likeness`, the
    Jaccard similarity of the paragraph sets (1 if both are empty); and the number of `cells`. If
    the difference is too large to decode, `complete` is false, the digest lists are partial and
    `likeness` is null. The result is null if either fingerprint is null.
    """

    @arrow_udf(DIFF_TYPE)
    def compute_diffs(old_array: pa.Array, new_array: pa.Array) -> pa.Array:
        is_valid = np.array(old_array.is_valid()) & np.array(new_array.is_valid())
        cells = [
            column_to_matrix(side.filter(is_valid)).copy().view(CELL_DTYPE)
            for side in (old_array, new_array)
        ]
        shape = (
            is_valid.sum(),
            NUM_SUBTABLES,
            max(1, cells[0].shape[1] // NUM_SUBTABLES),
        )
        diffs = _diff_iblts(*(side.reshape(shape) for side in cells))
        return diffs.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return compute_diffs(unhex(old), unhex(new))


def diff_paragraphs(
    old: ColumnOrName, new: ColumnOrName, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two texts' `paragraph_digests`, returning the same struct as `diff_fingerprints`.

    The IBLT width starts at `width` and doubles until decoding succeeds, so the result is always
    complete.
    """

    @arrow_udf(DIFF_TYPE)
    def compute_diffs(old_array: pa.Array, new_array: pa.Array) -> pa.Array:
        pending, current_width, decoded_rows, results = (
            np.arange(len(old_array)),
            width,
            [],
            [],
        )
        while len(pending):
            diffs = _diff_iblts(
                *(
                    _build_iblts(side.take(pending), current_width)
                    for side in (old_array, new_array)
                )
            )
            is_complete = np.array(diffs.field("complete"))
            decoded_rows.append(pending[is_complete])
            results.append(diffs.filter(is_complete))
            pending, current_width = pending[~is_complete], 2 * current_width
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(decoded_rows)))

    # Deduplicate first: a digest that appears twice in a list could never be peeled.
    return compute_diffs(array_distinct(old), array_distinct(new))


def compare_versions(
    docs: DataFrame,
    version_cols: Sequence[str],
    text_col: str = "text",
    separator: str = "\n",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Fingerprint each full text and its other versions, and diff each version against the text.

    Adds `fingerprint`, plus `NAME_fingerprint` and `NAME_changes` (the `diff_paragraphs` struct)
    for each version column `NAME`. No shuffle is required.

    A null or blank text has no paragraphs. Paragraph order and duplicate paragraphs are ignored.
    Rows are processed independently, so duplicate rows are preserved and empty input produces no
    rows. Existing columns are kept unless an output column of the same name replaces them.
    """
    digest_cols = {column: temp_column_name() for column in (text_col, *version_cols)}
    digest_exprs = (
        paragraph_digests(column, separator).alias(name)
        for column, name in digest_cols.items()
    )
    output_cols = {"fingerprint": fingerprint(digest_cols[text_col], width)}
    for column in version_cols:
        output_cols[f"{column}_fingerprint"] = fingerprint(digest_cols[column], width)
        output_cols[f"{column}_changes"] = diff_paragraphs(
            digest_cols[text_col], digest_cols[column], width
        )
    return (
        expand_struct(docs, struct(*digest_exprs))
        .withColumns(output_cols)
        .drop(*digest_cols.values())
    )
