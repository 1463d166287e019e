-- requires: l=linked_order_costs
-- Monthly figures per service line; each is dated by its own event.
WITH o AS (
  SELECT f.*, linked_cost, round((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0, 2) AS hours
  FROM fact_service_order f LEFT JOIN l USING (order_id)
), e AS (
  SELECT 'opened' AS kind, date_trunc('month', opened_at)::DATE AS month, * FROM o
  UNION ALL SELECT 'quoted', date_trunc('month', quoted_at)::DATE, * FROM o
  UNION ALL SELECT 'closed', date_trunc('month', closed_at)::DATE, * FROM o
), s AS (
  SELECT month, service_line, count(*) FILTER (WHERE kind = 'opened') AS opened_orders,
         coalesce(sum(approved_revenue) FILTER (WHERE kind = 'opened'
           AND order_status IN ('awaiting_part', 'in_repair', 'ready_for_pickup')), 0)::DECIMAL(28, 2) AS blocked_value,
         count(*) FILTER (WHERE kind = 'quoted') AS quoted_orders,
         count(approved_at) FILTER (WHERE kind = 'quoted') AS approved,
         count(*) FILTER (WHERE kind = 'closed') AS closed_orders,
         coalesce(sum(approved_revenue) FILTER (WHERE kind = 'closed'), 0)::DECIMAL(28, 2) AS revenue,
         coalesce(sum(linked_cost) FILTER (WHERE kind = 'closed'), 0)::DECIMAL(28, 2) AS linked_cost,
         count(*) FILTER (WHERE kind = 'closed' AND hours <= sla_target_hours) AS in_time
  FROM e WHERE month IS NOT NULL GROUP BY month, service_line
)
SELECT month, service_line, opened_orders, blocked_value, quoted_orders,
       round((100 * approved)::DOUBLE / nullif(quoted_orders, 0), 2) AS quote_approval_pct, closed_orders, revenue, linked_cost,
       round(100 * (revenue - linked_cost)::DOUBLE / nullif(revenue, 0)::DOUBLE, 2) AS gross_margin_pct,
       round((100 * in_time)::DOUBLE / nullif(closed_orders, 0), 2) AS sla_attainment_pct
FROM s
