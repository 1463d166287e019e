-- Completed-order totals per customer and billing company.
SELECT customer_id, company_id, count(*) AS completed_orders,
       count(DISTINCT service_line) AS service_lines_used,
       sum(approved_revenue) AS total_revenue, max(closed_at) AS last_closed_at
FROM fact_service_order
WHERE closed_at IS NOT NULL AND approved_revenue > 0
GROUP BY customer_id, company_id
