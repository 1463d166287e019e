-- First two closed orders and first rejected quote per customer, by opening time.
SELECT customer_id, kind, CAST(position AS INTEGER) AS position, order_id, opened_at FROM (
  SELECT customer_id, 'closed' AS kind, order_id, opened_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY opened_at, order_id) AS position
  FROM fact_service_order WHERE closed_at IS NOT NULL
  UNION ALL
  SELECT customer_id, 'rejected', order_id, opened_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY opened_at, order_id)
  FROM fact_service_order WHERE order_status = 'quote_rejected'
) WHERE (kind = 'closed' AND position <= 2) OR (kind = 'rejected' AND position = 1)
