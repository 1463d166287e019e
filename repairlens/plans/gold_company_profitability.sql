-- requires: s=silver_service_orders
-- Per account name and line: amounts, realisation and breaches.
SELECT company_name, service_line, count(*) AS orders, sum(quoted_amount_brl) AS quoted_amount_brl,
       sum(approved_revenue_brl) AS approved_revenue_brl,
       sum(revenue_realization_gap_brl) AS revenue_realization_gap_brl,
       avg(hours_to_close) AS avg_hours_to_close,
       CAST(sum(sla_breached_flag) AS BIGINT) AS sla_breached_orders,
       round(100.0 * sum(approved_revenue_brl) / nullif(sum(quoted_amount_brl), 0), 2) AS revenue_realization_pct
FROM s GROUP BY company_name, service_line
