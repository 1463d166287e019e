-- Distinct status events of known orders.
SELECT DISTINCT status_id, order_id, status_name, status_at FROM fact_order_status_history
WHERE order_id IN (SELECT order_id FROM fact_service_order)
