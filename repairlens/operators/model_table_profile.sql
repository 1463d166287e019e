-- Row count, null and distinct first-column ids and exact repeats of every table.
SELECT 'dim_company' AS table_name, count(*) AS rows, count(*) FILTER (WHERE company_id IS NULL) AS null_ids, count(DISTINCT company_id) AS distinct_ids, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_company)) AS exact_repeats FROM dim_company
UNION ALL SELECT 'dim_customer', count(*), count(*) FILTER (WHERE customer_id IS NULL), count(DISTINCT customer_id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customer)) FROM dim_customer
UNION ALL SELECT 'dim_technician', count(*), count(*) FILTER (WHERE technician_id IS NULL), count(DISTINCT technician_id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_technician)) FROM dim_technician
UNION ALL SELECT 'fact_service_order', count(*), count(*) FILTER (WHERE order_id IS NULL), count(DISTINCT order_id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_service_order)) FROM fact_service_order
UNION ALL SELECT 'fact_order_status_history', count(*), count(*) FILTER (WHERE status_id IS NULL), count(DISTINCT status_id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_order_status_history)) FROM fact_order_status_history
UNION ALL SELECT 'fact_cost_entry', count(*), count(*) FILTER (WHERE cost_id IS NULL), count(DISTINCT cost_id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_cost_entry)) FROM fact_cost_entry
UNION ALL SELECT 'fact_customer_contact', count(*), count(*) FILTER (WHERE contact_id IS NULL), count(DISTINCT contact_id), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_customer_contact)) FROM fact_customer_contact
UNION ALL SELECT 'service_orders_raw', count(*), count(*) FILTER (WHERE export_seq IS NULL), count(DISTINCT export_seq), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_orders_raw)) FROM service_orders_raw
UNION ALL SELECT 'price_list', count(*), count(*) FILTER (WHERE price_item IS NULL), count(DISTINCT price_item), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_list)) FROM price_list
