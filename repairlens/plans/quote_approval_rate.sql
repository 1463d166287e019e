-- Quotes per account and month, with those approved or still pending.
SELECT o.company_id, any_value(c.company_name) AS company_name, date_trunc('month', quoted_at)::DATE AS quote_month,
       count(*) AS quoted_orders, count(approved_at) AS approved_orders,
       count(*) FILTER (WHERE order_status = 'quote_sent') AS pending_orders,
       round((100 * count(approved_at))::DECIMAL(30, 10) / count(*), 2) AS approval_rate_pct
FROM fact_service_order o LEFT JOIN dim_company c USING (company_id)
WHERE quoted_at IS NOT NULL GROUP BY o.company_id, date_trunc('month', quoted_at)
