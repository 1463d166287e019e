-- Overhead pools in the margin window that are never allocated, with the reason.
WITH as_of_day AS (
  SELECT max(CAST(coalesce(closed_at, opened_at) AS DATE)) AS d FROM fact_service_order
), win AS (
  SELECT CAST(date_trunc('month', d) - INTERVAL 5 MONTH AS DATE) AS ws FROM as_of_day
), pools AS (
  SELECT company_id, CAST(date_trunc('month', recorded_at) AS DATE) AS cost_month, sum(cost_amount) AS unlinked_cost
  FROM fact_cost_entry WHERE linked_status = 'unlinked' GROUP BY 1, 2
), monthly AS (
  SELECT company_id, CAST(date_trunc('month', closed_at) AS DATE) AS cost_month, count(*) AS closed, sum(approved_revenue) AS revenue
  FROM fact_service_order WHERE closed_at IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT p.*, CASE WHEN co.company_id IS NULL THEN 'unknown_company'
                   WHEN co.contract_status IS DISTINCT FROM 'active' THEN 'inactive_company'
                   WHEN m.closed IS NULL THEN 'no_closed_orders'
                   WHEN coalesce(m.revenue = 0, true) THEN 'zero_revenue' END AS reason
  FROM pools p CROSS JOIN win
  LEFT JOIN dim_company co ON co.company_id = p.company_id
  LEFT JOIN monthly m ON m.company_id = p.company_id AND m.cost_month = p.cost_month
  WHERE p.cost_month >= win.ws
)
SELECT * FROM j WHERE reason IS NOT NULL
