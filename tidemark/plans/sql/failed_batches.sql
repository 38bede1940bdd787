-- Batches whose final receipt is a failure, with that receipt's fields.
WITH latest AS (
    SELECT batch_id, max(sent_at) AS sent_at FROM put_receipts GROUP BY batch_id
), tied AS (
    SELECT r.* FROM put_receipts r JOIN latest l ON r.batch_id = l.batch_id AND r.sent_at = l.sent_at
), final AS (
    SELECT batch_id,
           bool_or(coalesce(status BETWEEN 200 AND 299, false)) AS stored,
           arg_max(metric, attempts) AS metric, arg_max(n_points, attempts) AS n_points,
           arg_max(status, attempts) AS status, max(attempts) AS attempts,
           max(sent_at) AS sent_at, arg_max(error, attempts) AS error
    FROM tied GROUP BY batch_id
)
SELECT batch_id, metric, n_points, status, attempts, sent_at, error,
       status IS NULL OR status BETWEEN 500 AND 599 AS retryable
FROM final WHERE NOT stored
