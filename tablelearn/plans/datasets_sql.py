"""DuckDB reference queries for the expected output of the jobs in `datasets`."""

from tablelearn.plans.shared_sql import DIGITS_CTE

DIGIT_SPLIT_STORE = """
    SELECT image_id, split, label, len(image)::INT AS height,
           coalesce(list_sum(flatten(image)), 0)::BIGINT AS pixel_sum
    FROM digit_images WHERE split IN ('train', 'test')
"""

DIGIT_SCHEMA_CHECK = """
    SELECT image_id, split,
           CASE WHEN image IS NULL THEN 'no_image'
                WHEN len(image) <> 28 OR len(list_filter(image, lambda r: len(r) = 28)) <> 28
                    THEN 'bad_shape'
                WHEN list_count(flatten(image)) < 784 THEN 'null_pixel'
                WHEN list_min(flatten(image)) < 0 OR list_max(flatten(image)) > 255
                    THEN 'pixel_range'
                WHEN label IS NULL THEN 'no_label'
                WHEN label NOT BETWEEN 0 AND 9 THEN 'label_range' END AS reason
    FROM digit_images WHERE reason IS NOT NULL
"""

DIGIT_EXAMPLE_TABLE = (
    f"WITH {DIGITS_CTE} SELECT image_id, split, features, label FROM usable"
)

SPLIT_CLASS_COUNTS = """
    SELECT dataset, split, count(*) AS n_rows,
           count(*) FILTER (label >= 0) AS n_labelled,
           count(DISTINCT label) FILTER (label >= 0) AS n_classes,
           max(label) FILTER (label >= 0) AS max_label
    FROM (SELECT 'digit_images' AS dataset, split, label FROM digit_images
          UNION ALL SELECT 'plant_photos', split, label FROM plant_photos)
    GROUP BY dataset, split
"""

LINEAR_EXAMPLES = """
    SELECT i AS example_id, [i::DOUBLE] AS features, 2 * i::DOUBLE AS target
    FROM (SELECT row_number() OVER () - 1 AS i FROM line_points)
"""
