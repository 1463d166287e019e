-- requires: iv=order_status_intervals
-- Visits and total hours per order and status name.
SELECT order_id, status_name, count(*) AS visits, sum(hours) AS hours
FROM iv GROUP BY order_id, status_name
