-- Orders whose status differs from their last event, or that have no events.
WITH last AS (
  SELECT order_id, status_name, status_at FROM fact_order_status_history
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC, status_id DESC) = 1
), j AS (
  SELECT o.order_id, o.order_status, l.status_name AS last_event_status, l.status_at AS last_event_at,
         CASE WHEN l.order_id IS NULL THEN 'no_history' WHEN l.status_name <> o.order_status THEN 'differs' END AS issue
  FROM fact_service_order o LEFT JOIN last l ON l.order_id = o.order_id
)
SELECT * FROM j WHERE issue IS NOT NULL
