-- Rejected quotes and backlog orders per customer over all time.
SELECT customer_id,
       count(*) FILTER (WHERE order_status = 'quote_rejected') AS quote_rejections,
       count(*) FILTER (WHERE order_status IN ('awaiting_part', 'in_repair', 'ready_for_pickup')) AS open_orders
FROM fact_service_order GROUP BY customer_id
