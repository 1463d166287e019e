-- Each distinct status event with the time of the order's next event and the
-- hours until then (or until the latest event of the log).
WITH ev AS (
  SELECT DISTINCT status_id, order_id, status_name, status_at FROM fact_order_status_history
), clock AS (
  SELECT max(status_at) AS as_of FROM fact_order_status_history
), nx AS (
  SELECT ev.*, lead(status_at) OVER (PARTITION BY order_id ORDER BY status_at, status_id) AS next_status_at
  FROM ev
)
SELECT status_id, order_id, status_name, status_at, next_status_at,
       (epoch_us(coalesce(next_status_at, clock.as_of)) - epoch_us(status_at)) / 3600000000.0 AS hours
FROM nx CROSS JOIN clock
