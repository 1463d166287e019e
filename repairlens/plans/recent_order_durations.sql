-- Response and resolution hours of orders opened in the 90 days before the
-- latest status event, for known technicians.
WITH clock AS (
  SELECT max(status_at) AS as_of FROM fact_order_status_history
), recent AS (
  SELECT o.* FROM fact_service_order o CROSS JOIN clock
  WHERE o.technician_id IN (SELECT technician_id FROM dim_technician)
    AND CAST(o.opened_at AS DATE) >= CAST(clock.as_of AS DATE) - INTERVAL 90 DAY
)
SELECT order_id, technician_id, service_line,
       round((epoch_us(first_response_at) - epoch_us(opened_at)) / 3600000000.0, 2) AS response_hours,
       round((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0, 2) AS resolution_hours,
       round((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0, 2) <= sla_target_hours AS sla_met
FROM recent
