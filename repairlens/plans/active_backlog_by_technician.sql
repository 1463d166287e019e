-- Recent backlog per technician and service line.
WITH clock AS (
  SELECT max(status_at) AS as_of FROM fact_order_status_history
), recent AS (
  SELECT o.*, (epoch_us(clock.as_of) - epoch_us(o.opened_at)) / 3600000000.0 AS age
  FROM fact_service_order o CROSS JOIN clock
  WHERE o.technician_id IN (SELECT technician_id FROM dim_technician)
    AND CAST(o.opened_at AS DATE) >= CAST(clock.as_of AS DATE) - INTERVAL 90 DAY
    AND o.order_status IN ('awaiting_part', 'in_repair', 'ready_for_pickup')
)
SELECT technician_id, service_line, count(*) AS open_backlog_orders,
       count(*) FILTER (WHERE age > 72) AS backlog_over_72h, round(avg(age)::DECIMAL(38, 8), 2) AS avg_open_hours
FROM recent GROUP BY technician_id, service_line
