-- requires: lc=linked_order_costs
-- Revenue minus linked cost per order.
SELECT o.order_id, o.approved_revenue AS revenue, coalesce(lc.linked_cost, 0) AS linked_cost,
       o.approved_revenue - coalesce(lc.linked_cost, 0) AS gross_profit,
       o.approved_revenue - coalesce(lc.linked_cost, 0) < 0 AS is_loss
FROM fact_service_order o LEFT JOIN lc ON lc.order_id = o.order_id
