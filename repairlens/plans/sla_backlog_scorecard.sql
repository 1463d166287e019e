-- requires: k=closed_order_kpis, b=active_backlog_by_technician, s=stage_summary
-- Technician scorecard: equality joins on the line leave null lines at 0.
WITH joined AS (
  SELECT k.technician_id, t.technician_name, t.squad_name, t.specialty, k.service_line, k.closed_orders,
         k.avg_first_response_hours, k.avg_resolution_hours, k.sla_attainment_pct,
         coalesce(b.open_backlog_orders, 0) AS open_backlog_orders,
         coalesce(b.backlog_over_72h, 0) AS backlog_over_72h,
         coalesce(b.avg_open_hours, 0) AS avg_open_hours,
         coalesce(s.avg_hours_waiting_parts, 0) AS avg_hours_waiting_parts,
         coalesce(s.avg_hours_in_repair, 0) AS avg_hours_in_repair,
         coalesce(s.avg_hours_ready_for_pickup, 0) AS avg_hours_ready_for_pickup
  FROM k
  LEFT JOIN b ON b.technician_id = k.technician_id AND b.service_line = k.service_line
  LEFT JOIN s ON s.technician_id = k.technician_id AND s.service_line = k.service_line
  LEFT JOIN dim_technician t ON t.technician_id = k.technician_id
)
SELECT *, CAST(dense_rank() OVER (ORDER BY sla_attainment_pct DESC NULLS LAST, open_backlog_orders ASC NULLS LAST,
                                       avg_resolution_hours ASC NULLS LAST) AS INTEGER) AS efficiency_rank
FROM joined
