-- requires: c=clean_service_orders
-- Typed orders with opening date and 0/1 indicators (lineage columns omitted).
SELECT order_id, customer_name, company_name, service_line, device_type, current_status, opened_at, closed_at,
       quoted_amount_brl, approved_revenue_brl, sla_target_hours, hours_open, hours_to_close,
       revenue_realization_gap_brl, is_b2b_account, order_health_flag,
       CAST(opened_at AS DATE) AS opened_date,
       CASE WHEN order_health_flag = 'sla_breached' THEN 1 ELSE 0 END AS sla_breached_flag,
       CASE WHEN order_health_flag = 'critical_delay' THEN 1 ELSE 0 END AS critical_delay_flag
FROM c
