"""DuckDB reference queries for the deterministic jobs in `scoring` that read plain tables."""

from tablelearn.plans.shared_sql import (
    DIGITS_CTE,
    ACCURACY_AGGREGATES,
    LOSS,
    SOFTMAX_DENOMINATOR,
    PROBABILITY,
    WIDE_DIGITS_CTE,
    build_scoring_subquery,
)

LOGISTIC_BATCH_SCORING = f"""
    WITH {DIGITS_CTE}
    SELECT image_id, digit_images.label, {PROBABILITY} AS probability, prediction
    FROM digit_images
    LEFT JOIN {build_scoring_subquery("well_formed", "image_id", "digit_linear", 1)} USING (image_id)
"""

NETWORK_BATCH_SCORING = f"""
    WITH {DIGITS_CTE}
    SELECT image_id, model_name, prediction, 1 / {SOFTMAX_DENOMINATOR} AS confidence
    FROM ({build_scoring_subquery("well_formed", "image_id", "digit_small", 2)}
          UNION ALL {build_scoring_subquery("well_formed", "image_id", "digit_deep", 3)})
"""

PREDICTION_PREVIEW = f"""
    WITH {DIGITS_CTE},
    first_ten AS (SELECT * FROM usable WHERE split = 'test' ORDER BY image_id LIMIT 10)
    SELECT image_id, features, label, prediction
    FROM {build_scoring_subquery("first_ten", "image_id", "digit_linear", 1)}
"""

CLASS_CONFUSION = f"""
    WITH {DIGITS_CTE},
    test AS (SELECT * FROM usable WHERE split = 'test'),
    cells AS (SELECT (i // 10)::INT AS label, (i % 10)::INT AS prediction FROM range(100) AS r(i))
    SELECT label, prediction, count(image_id) AS n_images,
           n_images / nullif(sum(n_images) OVER (PARTITION BY label), 0) AS share
    FROM cells LEFT JOIN {build_scoring_subquery("test", "image_id", "digit_linear", 1)} USING (label, prediction)
    GROUP BY label, prediction
"""

STORED_MODEL_COMPARISON = f"""
    WITH {DIGITS_CTE},
    examples AS (SELECT * FROM usable WHERE split IN ('train', 'test'))
    SELECT *, (rank() OVER (PARTITION BY split ORDER BY n_correct DESC))::INT AS place
    FROM (SELECT model_name, split, {ACCURACY_AGGREGATES}, avg({LOSS}) AS mean_loss
          FROM ({build_scoring_subquery("examples", "image_id", "digit_linear", 1)}
                UNION ALL {build_scoring_subquery("examples", "image_id", "digit_small", 2)}
                UNION ALL {build_scoring_subquery("examples", "image_id", "digit_deep", 3)})
          GROUP BY model_name, split)
"""

ONE_HOT_CROSS_ENTROPY = f"""
    WITH {WIDE_DIGITS_CTE},
    usable AS (
        SELECT * FROM wide
        WHERE label IS NOT NULL AND len(list_filter(features, lambda x: x BETWEEN 0 AND 1)) = 784
    )
    SELECT label, count(*) AS n_rows, count(*) FILTER (prediction = label) AS n_correct,
           avg({LOSS}) AS logit_loss, avg(-ln(greatest(exp(-{LOSS}), 1e-15))) AS probability_loss
    FROM {build_scoring_subquery("usable", "row_id", "digit_deep", 3)} GROUP BY label
"""

LINE_BATCH_SCORING = f"""
    WITH inputs AS (SELECT point_id, [x::DOUBLE] AS features FROM line_points WHERE isfinite(x))
    SELECT point_id, logits[1] AS prediction,
           CASE WHEN isfinite(y) THEN y::DOUBLE - logits[1] END AS residual
    FROM line_points LEFT JOIN {build_scoring_subquery("inputs", "point_id", "line_net", 2)} USING (point_id)
"""

LINE_SQUARED_ERROR = f"""
    WITH usable AS (
        SELECT point_id, [x::DOUBLE] AS features, y::DOUBLE AS y
        FROM line_points WHERE isfinite(x) AND isfinite(y)
    )
    SELECT count(*) AS n_points, (SELECT count(*) FROM line_points) - count(*) AS n_skipped,
           avg((y - logits[1]) ** 2) AS mse
    FROM {build_scoring_subquery("usable", "point_id", "line_net", 2)}
"""
