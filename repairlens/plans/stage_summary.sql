-- requires: tis=order_time_in_status
-- Mean rounded hours in each waiting status over recent orders.
WITH clock AS (
  SELECT max(status_at) AS as_of FROM fact_order_status_history
), recent AS (
  SELECT o.* FROM fact_service_order o CROSS JOIN clock
  WHERE o.technician_id IN (SELECT technician_id FROM dim_technician)
    AND CAST(o.opened_at AS DATE) >= CAST(clock.as_of AS DATE) - INTERVAL 90 DAY
)
SELECT r.technician_id, r.service_line,
       round(avg(coalesce(t.hours_waiting_parts, 0))::DECIMAL(38, 8), 2) AS avg_hours_waiting_parts,
       round(avg(coalesce(t.hours_in_repair, 0))::DECIMAL(38, 8), 2) AS avg_hours_in_repair,
       round(avg(coalesce(t.hours_ready_for_pickup, 0))::DECIMAL(38, 8), 2) AS avg_hours_ready_for_pickup
FROM recent r LEFT JOIN tis t USING (order_id)
GROUP BY r.technician_id, r.service_line
