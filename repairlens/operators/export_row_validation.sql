-- requires: t=typed_export
-- Fate of every export row: rejected with a reason, superseded, or kept.
WITH last_valid AS (
  SELECT order_id, max(export_seq) AS last_seq FROM t WHERE reject_reason IS NULL GROUP BY order_id
), judged AS (
  SELECT t.export_seq, t.export_file, t.order_id,
         CASE WHEN t.reject_reason IS NULL AND t.export_seq < l.last_seq THEN 'superseded'
              ELSE t.reject_reason END AS reject_reason
  FROM t LEFT JOIN last_valid l ON l.order_id = t.order_id
)
SELECT *, reject_reason IS NULL AS kept FROM judged
