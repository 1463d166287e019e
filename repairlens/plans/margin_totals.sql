-- requires: linked=linked_order_costs
-- One statement per level, so that levels are stated independently of each other.
WITH closed AS (
    SELECT date_trunc('month', closed_at)::DATE AS month, region, o.company_id, service_line, o.customer_id, approved_revenue, linked_cost
    FROM fact_service_order o LEFT JOIN linked l ON l.order_id = o.order_id LEFT JOIN dim_company c ON c.company_id = o.company_id
    WHERE closed_at IS NOT NULL
),
levels AS (
    SELECT 'month' AS level, month, NULL::VARCHAR AS region, NULL::VARCHAR AS company_id, NULL::VARCHAR AS service_line, customer_id, approved_revenue, linked_cost FROM closed
    UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, customer_id, approved_revenue, linked_cost FROM closed
    UNION ALL SELECT 'region', NULL, region, NULL, NULL, customer_id, approved_revenue, linked_cost FROM closed
    UNION ALL SELECT 'service_line', NULL, NULL, NULL, service_line, customer_id, approved_revenue, linked_cost FROM closed
    UNION ALL SELECT 'account', NULL, region, company_id, NULL, customer_id, approved_revenue, linked_cost FROM closed
    UNION ALL SELECT 'detail', month, region, company_id, service_line, customer_id, approved_revenue, linked_cost FROM closed
)
SELECT *, 100.0 * (revenue - linked_cost)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_pct
FROM (
    SELECT level, month, region, company_id, service_line, count(*) AS closed_orders, count(DISTINCT customer_id) AS customers,
           coalesce(sum(approved_revenue), 0)::DECIMAL(28, 2) AS revenue, coalesce(sum(linked_cost), 0)::DECIMAL(28, 2) AS linked_cost
    FROM levels GROUP BY ALL
)
