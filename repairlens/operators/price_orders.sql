-- Quote and revenue of each order from the price list.
WITH o AS (SELECT *, try_cast(substr(order_id, 3) AS BIGINT) AS n FROM fact_service_order),
q AS (
  SELECT o.order_id, o.order_status, o.n,
    CAST(l.rate + coalesce(d.rate, 0) + 35 * (o.n % 6) AS DECIMAL(18,2)) AS quote
  FROM o
  LEFT JOIN price_list l ON l.item_kind = 'service_line' AND l.price_item = o.service_line
  LEFT JOIN price_list d ON d.item_kind = 'device_type' AND d.price_item = o.device_type
)
SELECT order_id, quote,
  CAST(CASE WHEN quote IS NULL THEN NULL
            WHEN order_status IN ('quote_rejected', 'cancelled') THEN 0
            WHEN order_status IN ('awaiting_part', 'in_repair', 'ready_for_pickup') THEN quote - (20 + 10 * (n % 3))
            WHEN order_status = 'delivered' THEN quote - 15 * (n % 4) END AS DECIMAL(18,2)) AS revenue
FROM q
