"""Near-duplicate detection with SimHash (Charikar, 2002) and blocking (Manku et al., 2007).

If 64 bits are split into `max_distance + KEY_BLOCKS` blocks, two fingerprints that differ in at
most `max_distance` bits match in at least `KEY_BLOCKS` blocks. Distinct fingerprints are therefore
joined on every such block combination, and candidate pairs are verified by Hamming distance.
With the defaults, join keys have at least 38 bits, so collisions are rare even in billions of rows.

Oversized buckets are subdivided by the same rule on the bits outside their key. At distance 2 that
leaves 11 free bits, which caps a bucket at 2,048 fingerprints without losing any matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from tablelearn.functions.columns import ColumnOrName, array_literal
from tablelearn.llm.batches import map_texts
from tablelearn.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_star_edges,
)
from tablelearn.llm.frames import SaltedGroups, temp_column_name
from tablelearn.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
KEY_BLOCKS = 3
LARGE_BUCKET_THRESHOLD = 64


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bitwise majority of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count each time. A shorter text forms a single shingle; null and blank texts return 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(doc, shingle_words)
            for doc in texts.cast("binary").tolist()
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(hash_batch, text, "long")


def _bucket_key_masks(base_mask: int, max_distance: int) -> list[int]:
    """Extend `base_mask` with each combination of `KEY_BLOCKS` free-bit blocks, as signed longs."""
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    n_blocks = max_distance + KEY_BLOCKS
    blocks = [sum(1 << bit for bit in free_bits[i::n_blocks]) for i in range(n_blocks)]
    masks = (
        base_mask | sum(key_blocks) for key_blocks in combinations(blocks, KEY_BLOCKS)
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def _assign_buckets(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per `bucket` that may contain a near duplicate."""
    masks = _bucket_key_masks(0, max_distance)
    sub_masks = array_literal(
        [_bucket_key_masks(mask, max_distance) for mask in masks], "array<long>"
    )
    bucket = xxhash64("choice", "mask", col("fingerprint").bitwiseAND(col("mask")))
    keyed_df = distinct_df.select(
        "*", posexplode(array_literal(masks, "long")).alias("choice", "mask")
    )
    groups = SaltedGroups(
        keyed_df.withColumn("bucket", bucket), "bucket", "fingerprint"
    )
    candidates_df = groups.attach(groups.agg(count("*").alias("n")).where(col("n") > 1))
    final_masks = when(
        col("n") > LARGE_BUCKET_THRESHOLD, sub_masks[col("choice")]
    ).otherwise(array("mask"))
    return candidates_df.withColumn("mask", explode(final_masks)).select(
        bucket.alias("bucket"), "fingerprint", "first_id"
    )


def _find_verified_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each bucket and yield the pairs within `max_distance`, reduced to star edges."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        buckets, hashes, ids = (column.to_numpy() for column in rows.columns)
        carryover = [rows[int(np.searchsorted(buckets, buckets[-1])) :]]
        right = np.arange(len(rows) - len(batch), len(rows))
        left, pairs = right - 1, []
        while len(right):
            same_bucket = (left >= 0) & (buckets[left] == buckets[right])
            left = left[same_bucket]
            right = right[same_bucket]
            is_match = (
                np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
                <= max_distance
            )
            pairs.append(np.stack([ids[left[is_match]], ids[right[is_match]]]))
            left = left - 1
        yield local_star_edges(*np.hstack(pairs))


def cluster_fingerprints(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add `component_id`, the smallest id in the cluster, to rows of `id` and `fingerprint`.

    Fingerprints are deduplicated first, so a group of exact duplicates costs one row per block
    combination. `df` is read twice.
    """
    groups = SaltedGroups(df, "fingerprint", "id")
    distinct_df = materialize(groups.agg(F.min("id").alias("first_id")))
    edges_df = (
        _assign_buckets(
            distinct_df.select("fingerprint", "first_id").dropna(), max_distance
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_verified_edges, max_distance), EDGE_SCHEMA)
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "first_id")
    joined_df = groups.attach(distinct_df.join(components_df, "first_id", "left"))
    return joined_df.select(
        "id", "fingerprint", coalesce("root", "first_id").alias("component_id")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's integer id, full-text `fingerprint` and `component_id`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, including the document's own.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. A row with a null id creates no edges; it gets the component of its fingerprint, or
    null if no row with an id shares it. Other columns are dropped. Empty input gives empty output.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    hashed_df = materialize(
        docs.select(col(id_col).cast("long").alias("id"), fingerprint)
    )
    return cluster_fingerprints(hashed_df, max_distance).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns.

    If several rows share that id, the first in text order is kept. All null-id rows are kept.
    """
    groups_df = near_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    )
    canonical_ids = groups_df.where(col(id_col) == col("component_id")).select(id_col)
    rank_col = temp_column_name()
    window = Window.partitionBy(id_col).orderBy(text_col)
    unique_df = (
        docs.withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )
    deduped_df = unique_df.join(
        canonical_ids, unique_df[id_col] == canonical_ids[id_col], "left_semi"
    )
    return deduped_df.union(docs.where(col(id_col).isNull()))
