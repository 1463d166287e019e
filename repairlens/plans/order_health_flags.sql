-- Health class of every model order at 2026-04-15 23:59.
WITH m AS (
  SELECT o.*,
    round((epoch_us(coalesce(closed_at, TIMESTAMP '2026-04-15 23:59:00')) - epoch_us(opened_at)) / 3600000000.0, 2) AS hours_open,
    CASE WHEN closed_at IS NOT NULL THEN round((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0, 2) END AS hours_to_close
  FROM fact_service_order o
)
SELECT m.order_id, m.hours_open, m.hours_to_close, m.quoted_amount - m.approved_revenue AS revenue_gap,
       lower(co.company_name) <> 'retail direct' AS is_b2b_account,
       CASE WHEN closed_at IS NULL AND hours_open > 1.5 * sla_target_hours THEN 'critical_delay'
            WHEN closed_at IS NULL AND hours_open > sla_target_hours THEN 'attention_required'
            WHEN closed_at IS NOT NULL AND hours_to_close > sla_target_hours THEN 'sla_breached'
            WHEN order_status IN ('quote_rejected', 'cancelled') THEN 'lost_revenue'
            ELSE 'on_track' END AS order_health_flag
FROM m LEFT JOIN dim_company co ON co.company_id = m.company_id
