-- Recognised revenue per company and closing month.
SELECT company_id, CAST(date_trunc('month', closed_at) AS DATE) AS closed_month,
       count(*) AS closed_orders, sum(approved_revenue) AS revenue
FROM fact_service_order WHERE closed_at IS NOT NULL GROUP BY 1, 2
