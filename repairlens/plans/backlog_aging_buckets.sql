-- Backlog orders and their value per status and age.
WITH b AS (
  SELECT order_status, approved_revenue, (SELECT max(status_at) FROM fact_order_status_history) - opened_at AS age
  FROM fact_service_order WHERE order_status IN ('awaiting_part', 'in_repair', 'ready_for_pickup')
)
SELECT order_status,
       CASE WHEN age <= INTERVAL 72 HOUR THEN '0-3' WHEN age <= INTERVAL 168 HOUR THEN '3-7'
            WHEN age <= INTERVAL 720 HOUR THEN '7-30' ELSE '30+' END AS age_bucket,
       count(*) AS orders, coalesce(sum(approved_revenue), 0)::DECIMAL(28, 2) AS blocked_value
FROM b GROUP BY ALL
