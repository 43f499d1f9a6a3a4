"""DuckDB reference queries for the deterministic jobs in `run_logs`."""

from tablelearn.plans.shared_sql import (
    ACCURACY_AGGREGATES,
    LOG_ENTRIES_CTE,
    PREDICTION,
    PROBABILITY,
)

LOGIT_PROBABILITIES = f"""
    SELECT entry_id, {PROBABILITY} AS probability, {PREDICTION} AS prediction
    FROM (SELECT DISTINCT ON (entry_id) entry_id,
                 CASE WHEN len(logits) > 0
                       AND len(list_filter(logits, lambda z: isfinite(z))) = len(logits)
                      THEN logits::DOUBLE[] END AS logits
          FROM score_log)
"""

EPOCH_ACCURACY = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT run_id, epoch, phase, n_scored, n_skipped, n_correct, accuracy
    FROM (SELECT run_id, epoch, phase, count(*) FILTER (NOT is_usable) AS n_skipped, {ACCURACY_AGGREGATES}
          FROM entries GROUP BY run_id, epoch, phase)
"""

RUN_CROSS_ENTROPY = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT run_id, phase, count(*) AS n_scored, avg(loss) AS logit_loss,
           avg(-ln(greatest(exp(-loss), 1e-15))) AS probability_loss
    FROM usable GROUP BY run_id, phase
"""

EPOCH_BATCH_LOSS = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT run_id, epoch, phase, count(*) AS n_batches, avg(total / n) AS batch_mean_loss,
           sum(total) / sum(n) AS row_mean_loss
    FROM (SELECT run_id, epoch, phase, sum(loss) AS total, count(*) AS n
          FROM usable GROUP BY run_id, epoch, phase, batch_no)
    GROUP BY run_id, epoch, phase
"""

EPOCH_METRICS_REPORT = f"""
    WITH {LOG_ENTRIES_CTE},
    batches AS (
        SELECT run_id, epoch, phase, avg(loss) AS mean_loss, {ACCURACY_AGGREGATES}
        FROM entries GROUP BY run_id, epoch, phase, batch_no
    )
    SELECT run_id, epoch,
           'Epoch ' || epoch || '/' || max(epoch) OVER (PARTITION BY run_id) AS heading,
           printf('%.4f', avg(mean_loss) FILTER (phase = 'train')) AS train_loss,
           printf('%.4f', avg(mean_loss) FILTER (phase = 'validation')) AS val_loss,
           printf('%.2f%%', 100 * sum(n_correct) FILTER (phase = 'validation')
                  / nullif(sum(n_scored) FILTER (phase = 'validation'), 0)) AS val_accuracy
    FROM batches GROUP BY run_id, epoch
"""

WRITER_ACCURACY = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT writer_id, n_scored, n_images, n_correct, accuracy
    FROM (SELECT writer_id, count(DISTINCT image_id) AS n_images, {ACCURACY_AGGREGATES}
          FROM usable LEFT JOIN (SELECT image_id, writer_id FROM digit_images) USING (image_id)
          WHERE phase = 'validation' GROUP BY writer_id)
"""

BEST_EPOCH_PER_RUN = f"""
    WITH {LOG_ENTRIES_CTE}
    SELECT run_id, first(epoch ORDER BY accuracy DESC, epoch) AS best_epoch,
           max(accuracy) AS best_accuracy, max(epoch) AS last_epoch,
           last(accuracy ORDER BY epoch) AS last_accuracy
    FROM (SELECT run_id, epoch, {ACCURACY_AGGREGATES}
          FROM usable WHERE phase = 'validation' GROUP BY run_id, epoch)
    GROUP BY run_id
"""

WORST_PREDICTION_PREVIEW = f"""
    WITH {LOG_ENTRIES_CTE},
    last_epochs AS (
        SELECT *, list_max(logits) - logits[label + 1] AS margin
        FROM usable WHERE phase = 'validation'
        QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
    )
    SELECT run_id,
           (row_number() OVER (PARTITION BY run_id ORDER BY margin DESC, entry_id))::INT AS place,
           epoch, entry_id, image_id, label, prediction, margin
    FROM last_epochs WHERE prediction <> label QUALIFY place <= 10
"""
