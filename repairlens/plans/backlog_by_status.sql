-- Backlog per backlog status over all orders.
WITH clock AS (
  SELECT max(status_at) AS as_of FROM fact_order_status_history
), b AS (
  SELECT o.order_status, (epoch_us(clock.as_of) - epoch_us(o.opened_at)) / 3600000000.0 AS age
  FROM fact_service_order o CROSS JOIN clock
  WHERE o.order_status IN ('awaiting_part', 'in_repair', 'ready_for_pickup')
)
SELECT order_status, count(*) AS orders, count(*) FILTER (WHERE age > 72) AS over_72h,
       round(max(age), 2) AS oldest_open_hours,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_pct
FROM b GROUP BY order_status
