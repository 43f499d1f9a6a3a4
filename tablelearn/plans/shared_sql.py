"""DuckDB SQL expressions and CTEs shared by the reference queries."""

PIXELS_VALID = "len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784"
SCALED_PIXELS = "list_transform(pixels, lambda p: p / 255.0::DOUBLE)"
PREDICTION = "(list_position(logits, list_max(logits)) - 1)::INT"
SOFTMAX_DENOMINATOR = (
    "list_sum(list_transform(logits, lambda z: exp(z - list_max(logits))))"
)
PROBABILITY = f"list_transform(logits, lambda y: exp(y - list_max(logits)) / {SOFTMAX_DENOMINATOR})"
LOSS = f"(ln({SOFTMAX_DENOMINATOR}) + (list_max(logits) - logits[label + 1]))"

DIGITS_CTE = f"""
    well_formed AS (
        SELECT image_id, split, label, {SCALED_PIXELS} AS features
        FROM (SELECT *, flatten(image) AS pixels FROM digit_images)
        WHERE len(image) = 28 AND len(list_filter(image, lambda r: len(r) = 28)) = 28
          AND {PIXELS_VALID}
    ),
    usable AS (SELECT * FROM well_formed WHERE label BETWEEN 0 AND 9)"""

WIDE_DIGITS_CTE = f"""
    wide AS (
        SELECT row_id, features,
               CASE WHEN list_sort(one_hot) = [0, 0, 0, 0, 0, 0, 0, 0, 0, 1]
                    THEN (list_position(one_hot, 1) - 1)::INT END AS label
        FROM (SELECT row_id,
                     [{", ".join(f"c{i}" for i in range(10))}] AS one_hot,
                     [{", ".join(f"c{i}" for i in range(10, 794))}] AS features
              FROM digit_wide)
    )"""

LOG_ENTRIES_CTE = f"""
    entries AS (
        SELECT *,
               CASE WHEN is_usable THEN {PREDICTION} END AS prediction,
               CASE WHEN is_usable THEN {LOSS} END AS loss
        FROM (SELECT DISTINCT ON (entry_id) * REPLACE (logits::DOUBLE[] AS logits),
                     coalesce(label BETWEEN 0 AND 9 AND len(logits) = 10
                              AND len(list_filter(logits, lambda z: isfinite(z))) = 10,
                              false) AS is_usable
              FROM score_log)
    ),
    usable AS (SELECT * FROM entries WHERE is_usable)"""

ACCURACY_AGGREGATES = """
    count(prediction) AS n_scored,
    count(*) FILTER (prediction = label) AS n_correct,
    n_correct / nullif(n_scored, 0) AS accuracy"""


def build_scoring_subquery(table: str, join_key: str, model: str, n_layers: int) -> str:
    """Build a subquery adding `model_name`, `logits` and `prediction` to a table with `features`."""
    forward_sql = (
        f"SELECT {join_key}, '{model}' AS model_name, features AS logits FROM {table}"
    )
    for layer in range(1, n_layers + 1):
        forward_sql = f"""
            SELECT {join_key}, model_name,
                   list(if(activation = 'relu', greatest(z, 0), z) ORDER BY unit) AS logits
            FROM (SELECT {join_key}, model_name, unit, activation,
                         bias::DOUBLE + list_dot_product(weights::DOUBLE[], logits) AS z
                  FROM ({forward_sql}) JOIN net_weights USING (model_name) WHERE layer = {layer})
            GROUP BY ALL"""
    return f"(SELECT *, {PREDICTION} AS prediction FROM {table} JOIN ({forward_sql}) USING ({join_key}))"
