-- Linked external-service charges and unlinked purchases triggered by orders.
WITH o AS (SELECT *, try_cast(substr(order_id, 3) AS BIGINT) AS n FROM fact_service_order)
SELECT order_id AS source_order_id, order_id, company_id, 'external_service' AS cost_category,
       CAST(round(approved_revenue * 0.08, 2) AS DECIMAL(28,2)) AS cost_amount, 'linked' AS linked_status,
       approved_at + INTERVAL 22 HOUR AS recorded_at
FROM o WHERE approved_revenue > 0 AND n % 12 = 0
UNION ALL
SELECT order_id, NULL, company_id, 'unlinked_purchase', CAST(round(55 + 4.5 * n, 2) AS DECIMAL(28,2)), 'unlinked',
       quoted_at + INTERVAL 1 DAY
FROM o WHERE n % 8 = 0
