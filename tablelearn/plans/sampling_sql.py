"""DuckDB reference queries for the jobs in `sampling` that involve no randomness."""

from tablelearn.plans.shared_sql import DIGITS_CTE

TRAIN_HEAD_SLICE = """
    SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS position, label
    FROM digit_images WHERE split = 'train'
    QUALIFY position < (count(*) OVER () + 5) // 10
"""

ORDERED_BATCHES = f"""
    WITH {DIGITS_CTE}
    SELECT batch_no, count(*)::INT AS n_rows,
           list(image_id ORDER BY image_id) AS image_ids,
           list(label ORDER BY image_id) AS labels,
           flatten(list(features ORDER BY image_id)) AS features
    FROM (SELECT *, (row_number() OVER (ORDER BY image_id) - 1) // 32 AS batch_no
          FROM usable WHERE split = 'test')
    GROUP BY batch_no
"""
