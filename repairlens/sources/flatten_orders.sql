-- All orders as flat text with the names that their keys stand for.
SELECT order_id, customer_name, phone_number, company_name, service_line, device_type, order_status AS current_status,
       strftime(opened_at, '%Y-%m-%dT%H:%M') AS opened_at, strftime(closed_at, '%Y-%m-%dT%H:%M') AS closed_at,
       'R$ ' || format('{:,.2f}', quoted_amount::DOUBLE) AS quoted_amount_brl,
       'R$ ' || format('{:,.2f}', approved_revenue::DOUBLE) AS approved_revenue_brl,
       technician_name, u.city, sla_target_hours::VARCHAR AS sla_target_hours
FROM fact_service_order LEFT JOIN dim_customer u USING (customer_id)
LEFT JOIN dim_company c ON c.company_id = fact_service_order.company_id LEFT JOIN dim_technician USING (technician_id)
