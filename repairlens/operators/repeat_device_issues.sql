-- requires: p=previous_completed_order
-- Repeat visits per customer.
SELECT customer_id, count(*) FILTER (WHERE is_repeat) AS repeat_device_issue_count FROM p GROUP BY customer_id
