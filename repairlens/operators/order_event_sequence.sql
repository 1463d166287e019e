-- Position of each distinct event within its order: time, lifecycle stage, id.
WITH ev AS (
  SELECT DISTINCT status_id, order_id, status_name, status_at FROM fact_order_status_history
), staged AS (
  SELECT *, coalesce(list_position(['created', 'diagnosis_started', 'quote_sent', 'quote_rejected', 'cancelled',
           'approved', 'awaiting_part', 'in_repair', 'quality_check', 'ready_for_pickup', 'delivered'], status_name), 12) AS stage
  FROM ev
), numbered AS (
  SELECT status_id, order_id,
         CAST(row_number() OVER (PARTITION BY order_id ORDER BY status_at, stage, status_id) AS INTEGER) AS sequence_no,
         count(*) OVER (PARTITION BY order_id) AS n
  FROM staged
)
SELECT status_id, order_id, sequence_no, sequence_no = n AS is_last FROM numbered
