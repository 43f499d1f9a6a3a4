"""DuckDB reference queries that compute the final tables of the `streams` jobs in batch."""

from tablelearn.plans.shared_sql import (
    ACCURACY_AGGREGATES,
    LOG_ENTRIES_CTE,
    SOFTMAX_DENOMINATOR,
    PIXELS_VALID,
    SCALED_PIXELS,
    build_scoring_subquery,
)

_DELIVERIES_CTE = f"""
    deliveries AS MATERIALIZED (SELECT *, row_number() OVER () AS delivery FROM digit_feed),
    well_formed AS (SELECT *, {SCALED_PIXELS} AS features FROM deliveries WHERE {PIXELS_VALID})"""

STREAM_FEED_SCORING = f"""
    WITH {_DELIVERIES_CTE}
    SELECT deliveries.record_id, deliveries.arrived_at, prediction,
           1 / {SOFTMAX_DENOMINATOR} AS confidence
    FROM deliveries LEFT JOIN {build_scoring_subquery("well_formed", "delivery", "digit_small", 2)} USING (delivery)
"""

STREAM_DAILY_ACCURACY = f"""
    WITH {_DELIVERIES_CTE}
    SELECT sent_date, n_scored, n_late, n_correct, accuracy
    FROM (SELECT make_timestamp(epoch_us(coalesce(sent_at, arrived_at)))::DATE AS sent_date,
                 count(*) FILTER (epoch_us(arrived_at) - epoch_us(sent_at) > 3600e6) AS n_late,
                 {ACCURACY_AGGREGATES}
          FROM {build_scoring_subquery("well_formed", "delivery", "digit_linear", 1)}
          WHERE label BETWEEN 0 AND 9 GROUP BY sent_date)
"""

STREAM_EPOCH_METRICS = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT run_id, epoch, phase, {ACCURACY_AGGREGATES}, avg(loss) AS mean_loss
    FROM usable GROUP BY run_id, epoch, phase
"""

STREAM_FEED_UPSERT = f"""
    SELECT record_id, sent_at, arrived_at, label, list_sum(pixels)::BIGINT AS pixel_sum
    FROM digit_feed WHERE label BETWEEN 0 AND 9 AND {PIXELS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY sent_at DESC NULLS LAST, arrived_at, label, pixel_sum
    ) = 1
"""
