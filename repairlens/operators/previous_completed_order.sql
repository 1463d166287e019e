-- Each completed order with the customer's previous completed order.
WITH done AS (
  SELECT order_id, customer_id, device_type, closed_at FROM fact_service_order
  WHERE closed_at IS NOT NULL AND approved_revenue > 0
), prev AS (
  SELECT *, lag(device_type) OVER w AS previous_device_type, lag(closed_at) OVER w AS previous_closed_at
  FROM done WINDOW w AS (PARTITION BY customer_id ORDER BY closed_at, order_id)
)
SELECT *, coalesce(device_type = previous_device_type
                   AND closed_at <= previous_closed_at + INTERVAL 90 DAY, false) AS is_repeat
FROM prev
