-- For every day and backlog status, the orders whose latest event before midnight has that status.
WITH e AS (
  SELECT DISTINCT h.* FROM fact_order_status_history h JOIN fact_service_order USING (order_id)
), spell AS (
  SELECT order_id, status_name, status_at::DATE AS first_day,
         lead(status_at) OVER (PARTITION BY order_id ORDER BY status_at, status_id)::DATE AS end_day
  FROM e
), d AS (
  SELECT unnest(generate_series(min(status_at)::DATE, max(status_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM e
), s AS (
  SELECT unnest(['awaiting_part', 'in_repair', 'ready_for_pickup']) AS status_name
)
SELECT d.day, s.status_name, count(spell.order_id) AS orders,
       coalesce(sum(o.approved_revenue), 0)::DECIMAL(28, 2) AS blocked_value
FROM d CROSS JOIN s
LEFT JOIN spell ON spell.status_name = s.status_name AND d.day >= first_day AND (end_day IS NULL OR d.day < end_day)
LEFT JOIN fact_service_order o USING (order_id)
GROUP BY d.day, s.status_name
