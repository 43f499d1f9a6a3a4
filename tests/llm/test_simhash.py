import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count, spark_partition_id

from tablelearn.llm.components import connected_components
from tablelearn.llm.frames import SaltedGroups
from tablelearn.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tablelearn.session import temporary_defaults
from tablelearn.sources.tables import create_small_df
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Force small inputs to be shuffled across partitions and split into Arrow batches like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(1 << i for i in range(64) if 2 * (hashes >> i & 1).sum() > len(hashes))
    )


def reference_components(
    rows: list[tuple[int, int]], max_distance: int = 2
) -> dict[int, int]:
    """Map each fingerprint to its connected component ID by comparing all pairs."""
    ids, fingerprints = np.array(rows).T
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    while (
        ids != (min_neighbour_ids := np.where(adjacency, ids, ids.max()).min(axis=1))
    ).any():
        ids = min_neighbour_ids
    return dict(zip(fingerprints.tolist(), ids.tolist()))


@pytest.mark.parametrize("max_distance", [2, 3])
def test_blocking_matches_brute_force_on_chains_and_dense_clusters(spark, max_distance):
    rng = random.Random(max_distance)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    bit_flips = rng.sample(
        list(combinations([*range(0, 64, 5), *range(3, 64, 5)], 4)), 500
    )
    dense_cluster = [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    for _ in range(100):
        flipped_bits = rng.sample(range(64), rng.randint(0, 4))
        chain.append(chain[-1] ^ sum(1 << bit for bit in flipped_bits))
    rows = list(
        zip(rng.sample(range(-500, 500), 601), map(signed, dense_cluster + chain))
    )
    with temporary_defaults(spark, LARGE_INPUT_CONF):
        fingerprints_df = create_small_df(spark, rows, "id long, fingerprint long")
        actual = cluster_fingerprints(fingerprints_df, max_distance).collect()
    components = reference_components(rows, max_distance)
    assert sorted(actual) == sorted((i, bits, components[bits]) for i, bits in rows)


def test_long_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    with temporary_defaults(spark, LARGE_INPUT_CONF):
        components_df = connected_components(
            create_small_df(spark, pairwise(nodes), "a long, b long")
        )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 300)]


def test_salting_spreads_hot_key_across_partitions(spark):
    groups = SaltedGroups(
        spark.range(4000).withColumn("key", col("id") * 0), "key", "id"
    )
    with temporary_defaults(spark, LARGE_INPUT_CONF):
        joined_df = groups.attach(groups.agg(count("*").alias("n")))
        partition_counts = (
            joined_df.groupBy(spark_partition_id(), "n").count().collect()
        )
    assert {row.n for row in partition_counts} == {4000} and sum(
        row["count"] for row in partition_counts
    ) == 4000
    assert len(partition_counts) >= 4


def test_groups_and_deduplicates_edge_case_documents(spark):
    rows = [
        *make_edge_case_rows(),
        (50, generate_text(2, 30_000) + " postscript", "aa"),
        (None, "ONE", None),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    fingerprint_rows = [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    components = reference_components(
        [row for row in fingerprint_rows if row[0] is not None]
    )
    expected = [
        (doc_id, bits, components.get(bits)) for doc_id, bits in fingerprint_rows
    ]
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == Counter(
        expected
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and 50 not in components.values()
    expected_ids = Counter([*set(components.values()), None, None])
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids


def test_empty_input_produces_empty_output(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
