-- requires: c=clean_service_orders
-- Orders per health flag in a cleaning run.
SELECT order_health_flag, count(*) AS orders,
       (SELECT count(*) FROM c) AS total_orders,
       (SELECT count(DISTINCT current_status) FROM c) AS distinct_statuses,
       round(100.0 * count(*) / (SELECT count(*) FROM c), 2) AS share_pct
FROM c GROUP BY order_health_flag
