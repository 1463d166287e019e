-- Linked cost per order over all time.
SELECT order_id, sum(cost_amount) AS linked_cost, count(*) AS entries
FROM fact_cost_entry WHERE linked_status = 'linked' AND order_id IS NOT NULL GROUP BY order_id
