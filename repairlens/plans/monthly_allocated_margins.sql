-- Margin per active account, service line and closing month over the trailing
-- six months, overhead allocated by revenue share (DuckDB dialect).
WITH as_of_day AS (
  SELECT max(CAST(coalesce(closed_at, opened_at) AS DATE)) AS d FROM fact_service_order
), win AS (
  SELECT CAST(date_trunc('month', d) - INTERVAL 5 MONTH AS DATE) AS ws FROM as_of_day
), order_cost AS (
  SELECT order_id, sum(cost_amount) AS linked_cost FROM fact_cost_entry
  WHERE linked_status = 'linked' AND order_id IS NOT NULL GROUP BY order_id
), recent AS (
  SELECT o.company_id, o.service_line, CAST(date_trunc('month', o.closed_at) AS DATE) AS closed_month,
         o.approved_revenue AS rev, coalesce(c.linked_cost, 0) AS cost
  FROM fact_service_order o
  JOIN dim_company co ON co.company_id = o.company_id AND co.contract_status = 'active'
  LEFT JOIN order_cost c ON c.order_id = o.order_id
  CROSS JOIN win
  WHERE o.closed_at IS NOT NULL AND CAST(o.closed_at AS DATE) >= win.ws
), lines AS (
  SELECT company_id, service_line, closed_month, count(*) AS closed_orders,
         sum(rev) AS revenue, sum(cost) AS cost,
         count(*) FILTER (WHERE rev - cost < 0) AS neg, avg(rev) AS avg_rev
  FROM recent GROUP BY company_id, service_line, closed_month
), pools AS (
  SELECT company_id, CAST(date_trunc('month', recorded_at) AS DATE) AS m, sum(cost_amount) AS pool
  FROM fact_cost_entry WHERE linked_status = 'unlinked' GROUP BY 1, 2
), alloc AS (
  SELECT l.*,
         CAST(coalesce(p.pool, 0) AS DOUBLE) * CAST(l.revenue AS DOUBLE)
           / nullif(CAST(sum(l.revenue) OVER (PARTITION BY l.company_id, l.closed_month) AS DOUBLE), 0) AS allocated
  FROM lines l LEFT JOIN pools p ON p.company_id = l.company_id AND p.m = l.closed_month
), net AS (
  SELECT *, CAST(revenue AS DOUBLE) - CAST(cost AS DOUBLE) - allocated AS net_value
  FROM alloc
), margin AS (
  SELECT *, 100 * net_value / nullif(CAST(revenue AS DOUBLE), 0) AS margin_value FROM net
)
SELECT m.company_id, co.company_name, co.account_type, co.region, m.service_line, m.closed_month,
       m.closed_orders, CAST(m.revenue AS DOUBLE) AS recognized_revenue,
       CAST(m.cost AS DOUBLE) AS linked_cost_amount,
       round(m.allocated, 2) AS allocated_unlinked_cost,
       round(m.net_value, 2) AS net_profit_after_unlinked,
       round(m.margin_value, 2) AS net_margin_pct,
       m.neg AS negative_margin_orders,
       round(m.avg_rev, 2) AS avg_ticket,
       coalesce(round(m.margin_value, 2) - lag(round(m.margin_value, 2))
                OVER (PARTITION BY m.company_id, m.service_line ORDER BY m.closed_month), 0)
         AS margin_delta_vs_previous_month
FROM margin m LEFT JOIN dim_company co ON co.company_id = m.company_id
