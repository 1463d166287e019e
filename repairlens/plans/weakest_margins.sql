-- The account and line with the lowest whole-period net margin.
WITH oc AS (
  SELECT order_id, sum(cost_amount) AS c FROM fact_cost_entry
  WHERE linked_status = 'linked' AND order_id IS NOT NULL GROUP BY 1
), lines AS (
  SELECT o.company_id, o.service_line, sum(o.approved_revenue) AS revenue, sum(coalesce(oc.c, 0)) AS cost
  FROM fact_service_order o JOIN dim_company co ON co.company_id = o.company_id AND co.contract_status = 'active'
  LEFT JOIN oc ON oc.order_id = o.order_id
  WHERE o.closed_at IS NOT NULL GROUP BY 1, 2
), pools AS (
  SELECT company_id, sum(cost_amount) AS pool FROM fact_cost_entry WHERE linked_status = 'unlinked' GROUP BY 1
), scored AS (
  SELECT l.*, sum(l.revenue) OVER (PARTITION BY l.company_id) AS company_revenue, CAST(l.revenue AS DOUBLE) - CAST(l.cost AS DOUBLE)
           - coalesce(CAST(coalesce(p.pool, 0) AS DOUBLE) * CAST(l.revenue AS DOUBLE)
                      / nullif(CAST(sum(l.revenue) OVER (PARTITION BY l.company_id) AS DOUBLE), 0), 0) AS net
  FROM lines l LEFT JOIN pools p ON p.company_id = l.company_id
), m AS (
  SELECT *, 100 * net / nullif(CAST(revenue AS DOUBLE), 0) AS margin FROM scored
)
SELECT CAST(row_number() OVER (ORDER BY m.margin, m.company_id, m.service_line NULLS LAST) AS INTEGER) AS rank_no,
       m.company_id, co.company_name, m.service_line, CAST(m.revenue AS DOUBLE) AS revenue, m.net AS net_profit,
       round(m.margin, 2) AS net_margin_pct
FROM m LEFT JOIN dim_company co ON co.company_id = m.company_id
WHERE m.margin IS NOT NULL AND m.company_revenue <> 0
ORDER BY m.margin, m.company_id, m.service_line NULLS LAST LIMIT 1
