"""Test that column functions match the batched implementations that jobs use for performance."""

import numpy as np
from pyspark.sql.functions import col

from tablelearn.functions.arrays import (
    positive_mod,
    normalize,
    rescale,
    reshape_image,
    to_channels_first,
)
from tablelearn.functions.scores import dense
from tablelearn.operators.images import decode_images, to_image_tensors
from tablelearn.plans import features
from tablelearn.sources.digits import parse_digit_records
from tablelearn.sources.tables import create_small_df
from tests.builders import make_noise, png
from tests.comparing import assert_rows_equal


def test_positive_mod_matches_user_function_map(spark, odd_dir):
    mapped_df = features.user_function_map(spark, odd_dir)
    assert mapped_df.where(
        ~col("remainder").eqNullSafe(positive_mod("image_id"))
    ).isEmpty()


def test_reshape_image_matches_record_parser(spark):
    [parsed] = parse_digit_records(
        [{"record_id": 1, "pixels": make_noise(784), "label": 1}]
    )
    pixels_df = create_small_df(
        spark, [(make_noise(784).tolist(),)], "pixels array<int>"
    )
    assert_rows_equal(
        pixels_df.select(reshape_image(rescale("pixels"), 28, 28)), [(parsed["image"],)]
    )


def test_normalized_channels_match_image_tensors(spark):
    photo_df = create_small_df(spark, [(png(make_noise(5, 7, 3)),)], "content binary")
    rgb_df = create_small_df(
        spark, [(list(decode_images(photo_df).first().pixels),)], "rgb array<int>"
    )
    expected = to_image_tensors(photo_df).select("tensor").collect()
    assert_rows_equal(
        rgb_df.select(normalize(to_channels_first("rgb"))), expected, atol=1e-7
    )
