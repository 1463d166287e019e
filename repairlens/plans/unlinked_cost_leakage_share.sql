-- Each line's share of whole-period overhead allocated by revenue.
WITH lines AS (
  SELECT o.company_id, o.service_line, sum(o.approved_revenue) AS revenue
  FROM fact_service_order o JOIN dim_company co ON co.company_id = o.company_id AND co.contract_status = 'active'
  WHERE o.closed_at IS NOT NULL GROUP BY 1, 2
), pools AS (
  SELECT company_id, sum(cost_amount) AS pool FROM fact_cost_entry WHERE linked_status = 'unlinked' GROUP BY 1
), alloc AS (
  SELECT l.service_line, CAST(coalesce(p.pool, 0) AS DOUBLE) * CAST(l.revenue AS DOUBLE)
         / nullif(CAST(sum(l.revenue) OVER (PARTITION BY l.company_id) AS DOUBLE), 0) AS allocated
  FROM lines l LEFT JOIN pools p ON p.company_id = l.company_id
), per_line AS (
  SELECT service_line, sum(allocated) AS total FROM alloc GROUP BY 1
)
SELECT service_line, round(total, 2) AS allocated_cost, round(100 * total / sum(total) OVER (), 2) AS share_pct FROM per_line
