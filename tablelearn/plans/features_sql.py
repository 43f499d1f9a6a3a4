"""DuckDB reference queries that define the expected output of the jobs in `features`."""

from tablelearn.plans.shared_sql import (
    DIGITS_CTE,
    SCALED_PIXELS,
    WIDE_DIGITS_CTE,
    build_scoring_subquery,
)

DIGITS_TO_WIDE = f"""
    WITH {DIGITS_CTE},
    cells AS (
        SELECT unnest(range(794)) AS i,
               unnest(list_transform(range(10), lambda d: (d = label)::DOUBLE) || features) AS cell
        FROM usable WHERE split = 'train'
    )
    SELECT 'c' || i AS column_name, count(cell) AS n_rows,
           count(*) FILTER (cell <> 0) AS n_nonzero, coalesce(sum(cell), 0) AS total
    FROM range(794) AS positions(i) LEFT JOIN cells USING (i) GROUP BY i
"""

WIDE_ASSEMBLE_FEATURES = f"""
    WITH {WIDE_DIGITS_CTE}
    SELECT row_id, features, label FROM wide
    WHERE len(list_filter(features, lambda x: NOT isnan(x))) = 784
"""

FEED_PARSE_RECORDS = f"""
    SELECT record_id,
           list_transform(range(28), lambda r: scaled[28 * r + 1 : 28 * r + 28]) AS image,
           CASE WHEN label IS NOT NULL
                THEN list_transform(range(10), lambda d: (d = label)::FLOAT) END AS one_hot
    FROM (SELECT *, {SCALED_PIXELS}::FLOAT[] AS scaled FROM digit_feed)
    WHERE len(pixels) = 784 AND list_count(pixels) = 784
"""

FITTED_LABEL_ENCODING = """
    SELECT photo_id, label, depth,
           CASE WHEN label >= 0 AND label < depth
                THEN list_transform(range(depth), lambda d: (d = label)::DOUBLE) END AS encoded
    FROM (SELECT *, (SELECT coalesce(max(label) + 1, 0) FROM plant_photos
                     WHERE split = 'train' AND label BETWEEN 0 AND 999) AS depth
          FROM plant_photos)
"""

HIDDEN_ACTIVATIONS = f"""
    WITH {DIGITS_CTE}
    SELECT image_id, logits AS activations,
           len(list_filter(logits, lambda a: a > 0))::INT AS n_active
    FROM {build_scoring_subquery("well_formed", "image_id", "digit_small", 1)}
"""

USER_FUNCTION_MAP = (
    "SELECT entry_id, image_id, abs(image_id % 2) AS remainder FROM score_log"
)
