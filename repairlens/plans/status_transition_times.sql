-- requires: i=order_status_intervals
-- Moves from one status to the next per service line, with exact percentiles of the hours before them.
WITH m AS (
  SELECT order_id, status_name AS from_status, hours, next_status_at,
         lead(status_name) OVER (PARTITION BY order_id ORDER BY status_at, status_id) AS to_status
  FROM i
), r AS (
  SELECT o.service_line, from_status, to_status, hours,
         row_number() OVER w AS n, count(*) OVER (PARTITION BY o.service_line, from_status, to_status) AS all_n
  FROM m LEFT JOIN fact_service_order o USING (order_id) WHERE next_status_at IS NOT NULL
  WINDOW w AS (PARTITION BY o.service_line, from_status, to_status ORDER BY hours)
)
SELECT service_line, from_status, to_status, count(*) AS transitions, avg(hours) AS avg_hours,
       min(hours) FILTER (WHERE 2 * n >= all_n) AS median_hours,
       min(hours) FILTER (WHERE 10 * n >= 9 * all_n) AS p90_hours
FROM r GROUP BY service_line, from_status, to_status
