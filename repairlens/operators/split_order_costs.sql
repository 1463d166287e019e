-- Labour, parts and logistics lines per order with positive revenue.
WITH o AS (
  SELECT order_id, company_id, approved_at,
    round(approved_revenue * CASE WHEN n % 10 = 0 THEN 0.96 WHEN n % 7 = 0 THEN 0.78
                                  WHEN n % 4 = 0 THEN 0.60 ELSE 0.46 END, 2) AS total
  FROM (SELECT *, try_cast(substr(order_id, 3) AS BIGINT) AS n FROM fact_service_order)
  WHERE approved_revenue > 0
), s AS (
  SELECT *, round(total * 0.36, 2) AS labor, round(total * 0.44, 2) AS parts FROM o
), lines AS (
  SELECT order_id, company_id, 'labor' AS cost_category, labor AS cost_amount, approved_at + INTERVAL 4 HOUR AS recorded_at FROM s
  UNION ALL
  SELECT order_id, company_id, 'parts', parts, approved_at + INTERVAL 10 HOUR FROM s
  UNION ALL
  SELECT order_id, company_id, 'logistics', total - labor - parts, approved_at + INTERVAL 18 HOUR FROM s
)
SELECT order_id, company_id, cost_category, CAST(cost_amount AS DECIMAL(18,2)) AS cost_amount, recorded_at
FROM lines WHERE cost_amount > 0
