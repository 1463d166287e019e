-- Stalled order value plus unlinked cost of every account, ranked.
WITH clock AS (
  SELECT max(status_at) AS as_of FROM fact_order_status_history
), o AS (
  SELECT company_id, approved_revenue, closed_at,
         order_status IN ('awaiting_part', 'in_repair', 'ready_for_pickup') AND as_of - opened_at > INTERVAL 72 HOUR AS stalled
  FROM fact_service_order CROSS JOIN clock
), w AS (
  SELECT company_id, count(*) FILTER (WHERE stalled) AS stalled_orders,
         coalesce(sum(approved_revenue) FILTER (WHERE stalled), 0) AS stalled_value,
         coalesce(sum(approved_revenue) FILTER (WHERE closed_at IS NOT NULL), 0) AS revenue
  FROM o GROUP BY company_id
), u AS (
  SELECT company_id, coalesce(sum(cost_amount), 0) AS cost FROM fact_cost_entry WHERE linked_status = 'unlinked' GROUP BY company_id
), a AS (
  SELECT c.company_id, company_name, contract_status, coalesce(stalled_orders, 0) AS stalled_orders,
         coalesce(stalled_value, 0)::DECIMAL(28, 2) AS stalled_value, coalesce(cost, 0)::DECIMAL(28, 2) AS unlinked_cost,
         coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue
  FROM dim_company c LEFT JOIN w USING (company_id) LEFT JOIN u USING (company_id)
)
SELECT *, stalled_value + unlinked_cost AS leakage,
       round(100 * (stalled_value + unlinked_cost)::DOUBLE / nullif(revenue, 0)::DOUBLE, 2) AS leakage_pct,
       dense_rank() OVER (ORDER BY stalled_value + unlinked_cost DESC) AS leakage_rank
FROM a
