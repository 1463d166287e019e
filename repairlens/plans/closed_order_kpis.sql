-- requires: d=recent_order_durations
-- Closed-order KPIs per technician and service line.
SELECT d.technician_id, d.service_line,
       count(*) FILTER (WHERE o.closed_at IS NOT NULL) AS closed_orders,
       round(avg(CASE WHEN o.closed_at IS NOT NULL THEN d.response_hours END)::DECIMAL(38, 8), 2) AS avg_first_response_hours,
       round(avg(CASE WHEN o.closed_at IS NOT NULL THEN d.resolution_hours END)::DECIMAL(38, 8), 2) AS avg_resolution_hours,
       round(100.0 * count(*) FILTER (WHERE o.closed_at IS NOT NULL AND d.sla_met)
             / nullif(count(*) FILTER (WHERE o.closed_at IS NOT NULL), 0), 2) AS sla_attainment_pct
FROM d JOIN fact_service_order o USING (order_id)
GROUP BY d.technician_id, d.service_line
