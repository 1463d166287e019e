-- Working time of closed orders, added up day by day.
WITH spans AS (
    SELECT order_id, opened_at, first_response_at, closed_at, sla_target_hours FROM fact_service_order WHERE closed_at IS NOT NULL
),
days AS (
    SELECT *, day::TIMESTAMP + INTERVAL 8 HOUR AS work_start, day::TIMESTAMP + INTERVAL 18 HOUR AS work_end
    FROM (SELECT order_id, opened_at, first_response_at, closed_at,
                 unnest(generate_series(opened_at::DATE, greatest(closed_at, first_response_at, opened_at)::DATE, INTERVAL 1 DAY)) AS day FROM spans)
    WHERE isodow(day) < 6 AND strftime(day, '%m-%d') NOT IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')
),
worked AS (
    SELECT order_id,
           sum(greatest(0, epoch(least(first_response_at, work_end) - greatest(opened_at, work_start)))) / 3600.0 AS response,
           sum(greatest(0, epoch(least(closed_at, work_end) - greatest(opened_at, work_start)))) / 3600.0 AS resolution
    FROM days GROUP BY order_id
)
SELECT order_id,
       CASE WHEN first_response_at IS NOT NULL THEN coalesce(response, 0) END AS response_hours,
       coalesce(resolution, 0) AS resolution_hours,
       CASE WHEN sla_target_hours IS NULL THEN NULL
            WHEN coalesce(resolution, 0) > sla_target_hours THEN 'real'
            WHEN round(epoch(closed_at - opened_at) / 3600.0, 2) > sla_target_hours THEN 'calendar'
            ELSE 'none' END AS breach
FROM spans LEFT JOIN worked USING (order_id)
