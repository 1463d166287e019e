-- requires: linked=linked_order_costs
-- Orders of a customer with at most 90 days between openings form an episode.
SELECT customer_id, min(opened_at) AS started_at, max(opened_at) AS last_opened_at, max(closed_at) AS ended_at,
       count(*) AS orders, count(closed_at) AS closed_orders,
       coalesce(sum(approved_revenue), 0)::DECIMAL(28, 2) AS revenue, coalesce(sum(linked_cost), 0)::DECIMAL(28, 2) AS linked_cost
FROM (
    SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY opened_at, order_id ROWS UNBOUNDED PRECEDING) AS episode
    FROM (
        SELECT o.*, l.linked_cost,
               CASE WHEN opened_at <= lag(opened_at) OVER (PARTITION BY customer_id ORDER BY opened_at, o.order_id) + INTERVAL 2160 HOUR
                    THEN 0 ELSE 1 END AS begins
        FROM fact_service_order o LEFT JOIN linked l ON l.order_id = o.order_id
    )
)
GROUP BY customer_id, episode
