"""Test column functions against hand-computed examples and NumPy."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, concat, lit

from tablelearn.functions import arrays, draws, pixels, scores, validity
from tablelearn.functions.columns import utc_date
from tablelearn.sources.tables import create_small_df
from tests import brute_force
from tests.builders import INF, NAN


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates an expression for each given value of column `x`."""

    def evaluate(expression, values, data_type="array<double>"):
        df = create_small_df(spark, enumerate(values), f"i int, x {data_type}")
        return [row[1] for row in sorted(df.select("i", expression).collect())]

    return evaluate


def test_modulo_is_never_negative(apply):
    assert apply(arrays.positive_mod("x"), [-3, 0, 2**63 - 1, None], "long") == [
        1,
        0,
        1,
        None,
    ]
    with pytest.raises(ValueError):
        arrays.positive_mod("x", 0)


def test_flatten_and_rescale(apply):
    scaled = arrays.rescale(arrays.flatten_image("x"))
    actual = apply(scaled, [[[0, 51], [102, 255]], None], "array<array<int>>")
    assert actual == [[0, 0.2, 0.4, 1], None]


def test_reshape_splits_into_rows_and_rejects_wrong_length(apply):
    reshaped = arrays.reshape_image("x", 2, 3)
    assert apply(reshaped, [[1, 2, 3, 4, 5, 6], None]) == [[[1, 2, 3], [4, 5, 6]], None]
    with pytest.raises(PySparkException, match="expected 6 pixels"):
        apply(reshaped, [[1, 2]])


def test_channels_first_and_normalize(apply):
    channels_first = arrays.to_channels_first("x")
    actual = apply(channels_first, [[255, 0, 51, 0, 255, 102], [], None])
    assert actual == [[1, 0, 0, 1, 0.2, 0.4], [], None]
    assert apply(arrays.normalize("x"), [[0, 0.5, 1]]) == [[-1, 0, 1]]
    assert apply(arrays.normalize("x", (1, 2), (1, 4)), [[1, 2, 6, 10]]) == [
        [0, 1, 1, 2]
    ]


def test_one_hot_handles_unknown_labels_as_configured(apply):
    assert apply(arrays.one_hot("x", 4), [3, None], "int") == [[0, 0, 0, 1], None]
    assert apply(arrays.one_hot("x", 2, "zeros"), [-1, 2], "int") == [[0, 0], [0, 0]]
    assert apply(arrays.one_hot("x", 2, "null"), [-1, 2], "int") == [None, None]
    with pytest.raises(PySparkException, match="outside 0..3"):
        apply(arrays.one_hot("x", 4), [4], "int")


def test_from_one_hot_decodes_only_valid_vectors(apply):
    labels = list(range(10))
    assert apply(arrays.from_one_hot(arrays.one_hot("x")), labels, "int") == labels
    invalid_vectors = [[0, 0], [1, 1], [1, None], [1, NAN], [0, 2], [], None]
    assert apply(arrays.from_one_hot("x"), invalid_vectors) == [None] * len(
        invalid_vectors
    )


def test_pixel_conversions(apply):
    rows = [[0, 255, 0, 51], [0, 0, 0, 0], [102, 0, 0, 0]]
    assert apply(pixels.pack_pixels("x"), rows, "array<int>") == [
        bytes(row) for row in rows
    ]
    vectors = apply(pixels.pixel_vector("x"), rows, "array<int>")
    assert vectors == [
        Vectors.sparse(4, nonzeros) for nonzeros in ({1: 1.0, 3: 0.2}, {}, {0: 0.4})
    ]
    assert apply(pixels.pixel_sum(pixels.pack_pixels("x")), rows, "array<int>") == [
        306,
        0,
        102,
    ]


def test_pixel_sum_skips_nulls_and_does_not_overflow(apply):
    images = [None, [], [None, [1, None, 2]], [[2**31 - 1] * 2, [], [-4]]]
    assert apply(pixels.pixel_sum("x"), images, "array<array<int>>") == [
        0,
        0,
        3,
        2**32 - 6,
    ]


def test_dense_layer(apply):
    weights, bias = [[1, 2], [-1, -1]], [0.5, 1]
    assert apply(scores.dense("x", weights, bias), [[1, 1], None]) == [[3.5, -1], None]
    assert apply(scores.dense("x", weights, bias, "relu"), [[1, 1]]) == [[3.5, 0]]
    with pytest.raises(PySparkException, match="takes 2 features"):
        apply(scores.dense("x", weights, bias), [[1]])


def test_argmax_returns_first_index_on_ties(apply):
    assert apply(scores.argmax("x"), [[1, 3, 3], [-0.0, 0.0], [], None]) == [
        1,
        0,
        None,
        None,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.floats(-5000, 5000), min_size=3, max_size=3),
        min_size=1,
        max_size=30,
    )
)
def test_probabilities_and_losses_match_numpy_for_logits_of_any_magnitude(
    apply, logits
):
    label, target = lit(2), lit([0.0, 0.0, 1.0])
    metrics = array(
        scores.confidence("x"),
        scores.logit_loss("x", label),
        scores.logit_loss("x", label, classes=3),
        scores.one_hot_loss("x", target, from_logits=True),
        scores.clip_log_loss(scores.logit_loss("x", label)),
        scores.probability_loss(scores.softmax("x"), label),
        scores.one_hot_loss(scores.softmax("x"), target, from_logits=False),
    )
    log_probs = brute_force.log_softmax(np.array(logits))
    loss = -log_probs[:, 2]
    clipped_loss = np.minimum(-log_probs[:, 2], -math.log(1e-15))
    expected = np.column_stack(
        [
            np.exp(log_probs),
            np.exp(log_probs.max(axis=1)),
            *[loss] * 3,
            *[clipped_loss] * 3,
        ]
    )
    actual = apply(concat(scores.softmax("x"), metrics), logits)
    assert np.array(actual) == pytest.approx(expected, abs=1e-9)


def test_validity_checks_return_false_instead_of_null(apply):
    invalid_vectors = [None, [], [0, None], [0, NAN], [0, INF], [-INF, 0], [0, 1, 1]]
    expected = [True] + [False] * len(invalid_vectors)
    assert (
        apply(validity.is_valid_vector("x", 2), [[0, 1e300], *invalid_vectors])
        == expected
    )
    assert (
        apply(validity.is_valid_pixel_vector("x", 2), [[0, 255], *invalid_vectors])
        == expected
    )
    finite_flags = apply(validity.is_finite("x"), [1.0, None, NAN, -INF], "double")
    assert finite_flags == [True, False, False, False]


def test_uniform_depends_only_on_seed_purpose_and_key(apply):
    def sample_uniform(seed, purpose, keys):
        return apply(draws.uniform(seed, purpose, "x"), keys, "long")

    baseline = sample_uniform(1, "a", [1, 2, 3])
    assert sample_uniform(1, "a", [3, 2, 1]) == baseline[::-1]
    assert (
        len(
            {
                *baseline,
                *sample_uniform(2, "a", [1, 2, 3]),
                *sample_uniform(1, "b", [1, 2, 3]),
            }
        )
        == 9
    )


def test_utc_date_ignores_session_time_zone(apply):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert apply(utc_date("x"), timestamps, "timestamp") == [
        date(2025, 3, 3),
        date(1969, 12, 31),
    ]
