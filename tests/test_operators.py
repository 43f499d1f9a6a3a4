"""Unit tests for DataFrame operators, using small inputs with known results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tablelearn.functions.arrays import positive_mod, one_hot, to_vector
from tablelearn.functions.scores import argmax, softmax
from tablelearn.operators import batches, features, images, mapping, metrics, splits
from tablelearn.operators.ranking import rank_by
from tablelearn.sources.tables import create_small_df
from tests import brute_force
from tests.builders import LARGE_ID, make_noise, png


def test_ranks_are_exact_for_clustered_and_extreme_ids(spark):
    ids = [-(2**63), *range(50), *range(LARGE_ID, LARGE_ID + 200), 2**63 - 1]
    df = create_small_df(spark, [(i,) for i in reversed(ids)], "id long").repartition(5)
    ranking = rank_by(df, "id")
    assert sorted(ranking.numbered().collect()) == [
        (i, rank) for rank, i in enumerate(ids)
    ]
    assert ranking.keys_at([-1, 0, 60, len(ids)]) == [None, ids[0], ids[60], None]


def test_buckets_stay_balanced_with_skewed_ids(spark):
    ranking = rank_by(spark.range(20_000).select(expr("id * id * id * id AS id")), "id")
    assert np.diff(ranking.starts).max() < 20_000 / 10


@pytest.mark.parametrize(
    ("n_rows", "kept"), [(0, 0), (4, 0), (5, 1), (25, 3), (500, 50)]
)
def test_head_fraction_rounds_half_up(spark, n_rows, kept):
    head_df = splits.head_fraction(spark.range(n_rows), 0.1, "id")
    assert sorted(row.id for row in head_df.collect()) == list(range(kept))


@pytest.mark.parametrize(("n_rows", "n_train"), [(0, 0), (1, 0), (5, 4), (503, 402)])
def test_exact_split_has_exact_sizes(spark, n_rows, n_train):
    split = splits.exact_split(spark.range(n_rows))
    assert (split.n_train, split.n_validation) == (n_train, n_rows - n_train)
    assert split.side("train").count() == n_train


def test_random_split_respects_weights(spark):
    split_df = splits.random_split(
        spark.range(20_000), (3, 0, 1), names=("a", "never", "b")
    )
    counts = dict(split_df.groupBy("side").count().collect())
    assert counts == pytest.approx({"a": 15_000, "b": 5_000}, abs=300)


@pytest.mark.parametrize(
    "draw",
    [
        pytest.param(
            lambda df, seed: splits.random_split(df, seed=seed), id="random_split"
        ),
        pytest.param(
            lambda df, seed: splits.exact_split(df, seed=seed).rows, id="exact_split"
        ),
        pytest.param(
            lambda df, seed: batches.assign_batches(df, seed=seed), id="assign_batches"
        ),
        pytest.param(
            lambda df, seed: batches.repeat_epochs(df, 2, 8, 3, seed),
            id="repeat_epochs",
        ),
    ],
)
def test_sampling_depends_on_seed_not_partitioning_or_row_order(spark, draw):
    ascending_df = spark.range(0, 200, 1, 1)
    descending_df = spark.range(199, -1, -1, 7)
    rows = sorted(draw(ascending_df, 1).collect())
    assert (
        sorted(draw(descending_df, 1).collect())
        == rows
        != sorted(draw(ascending_df, 2).collect())
    )


def test_batch_weights_give_partial_batch_equal_total_weight(spark):
    batch_by_id = {
        row.id: row.batch_no
        for row in batches.assign_batches(spark.range(100)).collect()
    }
    sizes = Counter(batch_by_id.values())
    assert sizes == {0: 32, 1: 32, 2: 32, 3: 4}
    weights = dict(batches.with_batch_weights(spark.range(100), 32).collect())
    assert weights == {i: 1 / sizes[batch] for i, batch in batch_by_id.items()}


@pytest.mark.parametrize("n_rows", [0, 3, 103])
def test_equal_batches_split_ordered_rows_evenly(spark, n_rows):
    df = spark.range(n_rows)
    batched_df = df.select("id", batches.equal_batch_index(df, 10))
    assert dict(batched_df.collect()) == {i: 10 * i // n_rows for i in range(n_rows)}

    schedule = batches.repeat_epochs(df, 2).collect()
    for epoch, batch_col in batches.shuffled_equal_batch_indices(
        df, 10, epochs=2
    ).items():
        expected = {
            row.id: 10 * row.position // n_rows
            for row in schedule
            if row.epoch == epoch
        }
        assert dict(df.select("id", batch_col).collect()) == expected


def test_metrics_skip_nulls_and_are_null_for_empty_input(spark):
    df = create_small_df(
        spark, [(1, 1), (1, 2), (None, 1), (1, None)], "label int, prediction int"
    )
    assert metrics.accuracy(df).first() == (2, 1, 0.5)
    assert metrics.accuracy(df.limit(0)).first() == (0, 0, None)
    assert metrics.class_count(df.limit(0)).first() == (0, 0, 0, None)


def test_per_batch_and_per_example_mean_loss_differ_with_partial_batch(spark):
    rows = [(1, 0, 1.0), (1, 0, 1.0), (1, 1, 4.0)]
    losses_df = create_small_df(spark, rows, "epoch int, batch_no long, loss double")
    assert metrics.epoch_loss(losses_df).collect() == [(1, 2, 2.5, 2.0)]


def test_labeled_vectors_accept_mllib_vectors(spark):
    df = spark.range(1).select("id", to_vector(lit([0.5, 2.0])).alias("v"), lit(3.0))
    renamed_df = df.toDF("key", "v", "y")
    assert features.to_labeled_vectors(renamed_df, "key", "v", "y").collect() == [
        (0, [0.5, 2.0], 3)
    ]


def test_label_encoding_keeps_gaps_and_can_drop_the_last_class(spark):
    df = create_small_df(spark, [(0,), (2,)], "label int")
    assert sorted(features.encode_labels(df).collect()) == [
        (0, 3, [1, 0, 0]),
        (2, 3, [0, 0, 1]),
    ]
    drop_last_df = features.encode_labels(df, drop_last=True)
    assert sorted(drop_last_df.collect()) == [(0, 3, [1, 0]), (2, 3, [0, 0])]


def test_label_index_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="different labels"):
        features.LabelIndex(spark.range(features.MAX_CLASSES + 1), "id")


@pytest.mark.parametrize(
    ("fn", "kind", "expected"),
    [
        (lambda values: values + 1, "long", [LARGE_ID + 1, None, -2]),
        (np.vectorize(hex), "string", [hex(LARGE_ID), None, "-0x3"]),
        (
            lambda values: np.outer(values % 2, [1, 2]),
            "array<int>",
            [[1, 2], None, [1, 2]],
        ),
    ],
)
def test_map_column_preserves_precision_and_skips_nulls(spark, fn, kind, expected):
    df = create_small_df(
        spark, enumerate([LARGE_ID, None, -3]), "i int, x long"
    ).coalesce(1)
    rows = sorted(mapping.map_column(df, "x", fn, kind).collect())
    assert [row.result for row in rows] == expected


def test_non_vectorized_map_column_supports_nested_return_types(spark):
    def describe(value):
        return {"bits": value.bit_length(), "digits": list(str(value)[:2])}

    df = create_small_df(spark, [(LARGE_ID,), (None,)], "x long").coalesce(1)
    return_type = "struct<bits: int, digits: array<string>>"
    rows = mapping.map_column(
        df, "x", describe, return_type, vectorized=False
    ).collect()
    assert [row.result for row in rows] == [(63, ["4", "6"]), None]


def test_map_partitions_can_drop_and_add_records(spark):
    def repeat_records(records):
        for record in records:
            yield from [{"text": str(record["id"])}] * (record["id"] % 3)

    rows = mapping.map_partitions(
        spark.range(0, 1500, 1, 1), repeat_records, "text string"
    ).collect()
    assert Counter(row.text for row in rows) == {
        str(i): i % 3 for i in range(1500) if i % 3
    }


@pytest.mark.parametrize(
    ("line", "expected"), [([0, 100], [0, 25, 75, 100]), ([0, 80, 160, 240], [57, 183])]
)
def test_resize_interpolates_when_upscaling_and_averages_when_downscaling(
    spark, line, expected
):
    files_df = create_small_df(
        spark, [(png(np.array(line).reshape(1, -1, 1)),)], "content binary"
    )
    resized = images.resize_images(files_df, height=1, width=len(expected)).first()
    assert list(resized.pixels) == np.repeat(expected, 3).tolist()


def test_packed_tensors_preserve_values_across_output_batches(spark):
    photos = [make_noise(5, 9, 3, seed=i) for i in range(50)]
    files_df = create_small_df(
        spark, enumerate(map(png, photos)), "i int, content binary"
    ).coalesce(1)
    rows = sorted(images.to_packed_tensors(files_df).collect())
    assert [row.i for row in rows] == list(range(50))
    assert sum(len(row.tensor) for row in rows) > mapping.OUTPUT_BATCH_BYTES
    for row in rows[::7]:
        expected = brute_force.tensor(brute_force.resize(photos[row.i]))
        assert np.abs(images.unpack_tensor(row.tensor) - expected).max() < 1e-7


def test_large_labels_are_encoded_or_rejected_but_never_dropped(spark):
    df = create_small_df(spark, [(1500,)], "label int")
    assert features.encode_labels(df).first().encoded.index(1) == 1500
    with pytest.raises(ValueError, match="max_depth is 1000"):
        features.encode_labels(df, max_depth=1000)
