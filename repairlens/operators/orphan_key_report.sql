-- Rows whose non-null foreign key has no parent row.
SELECT DISTINCT * FROM (
  SELECT 'dim_customer' AS table_name, customer_id AS row_id, 'company_id' AS column_name, company_id AS missing_value FROM dim_customer WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM dim_company WHERE company_id IS NOT NULL)
  UNION ALL SELECT 'fact_service_order', order_id, 'customer_id', customer_id FROM fact_service_order WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'fact_service_order', order_id, 'company_id', company_id FROM fact_service_order WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM dim_company WHERE company_id IS NOT NULL)
  UNION ALL SELECT 'fact_service_order', order_id, 'technician_id', technician_id FROM fact_service_order WHERE technician_id IS NOT NULL AND technician_id NOT IN (SELECT technician_id FROM dim_technician WHERE technician_id IS NOT NULL)
  UNION ALL SELECT 'fact_order_status_history', status_id, 'order_id', order_id FROM fact_order_status_history WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_service_order WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'fact_cost_entry', cost_id, 'order_id', order_id FROM fact_cost_entry WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_service_order WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'fact_cost_entry', cost_id, 'company_id', company_id FROM fact_cost_entry WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM dim_company WHERE company_id IS NOT NULL)
  UNION ALL SELECT 'fact_customer_contact', contact_id, 'company_id', company_id FROM fact_customer_contact WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM dim_company WHERE company_id IS NOT NULL)
  UNION ALL SELECT 'fact_customer_contact', contact_id, 'customer_id', customer_id FROM fact_customer_contact WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
)
