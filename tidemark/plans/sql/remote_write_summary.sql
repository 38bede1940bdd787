-- Points and batches sent, stored and failed, by each batch's final receipt.
WITH latest AS (
    SELECT batch_id, max(sent_at) AS sent_at FROM put_receipts GROUP BY batch_id
), final AS (
    SELECT r.batch_id,
           bool_or(coalesce(r.status BETWEEN 200 AND 299, false)) AS stored,
           arg_max(r.n_points, r.attempts) AS n_points
    FROM put_receipts r JOIN latest l ON r.batch_id = l.batch_id AND r.sent_at = l.sent_at
    GROUP BY r.batch_id
)
SELECT coalesce(sum(n_points), 0)::BIGINT AS points,
       coalesce(sum(n_points) FILTER (WHERE stored), 0)::BIGINT AS success,
       (coalesce(sum(n_points), 0) - coalesce(sum(n_points) FILTER (WHERE stored), 0))::BIGINT AS failed,
       count(*)::BIGINT AS batches,
       count(*) FILTER (WHERE stored)::BIGINT AS batches_ok,
       count(*) FILTER (WHERE NOT stored)::BIGINT AS batches_failed
FROM final
