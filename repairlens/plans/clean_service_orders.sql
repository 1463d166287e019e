-- requires: t=typed_export
-- One cleaned, health-flagged row per order for reference date 2026-04-15.
WITH kept AS (
  SELECT * FROM t WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_seq DESC) = 1
), measured AS (
  SELECT *,
    round((epoch_us(coalesce(closed_at, TIMESTAMP '2026-04-15 23:59:00')) - epoch_us(opened_at)) / 3600000000.0, 2) AS hours_open,
    CASE WHEN closed_at IS NOT NULL THEN round((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0, 2) END AS hours_to_close
  FROM kept
)
SELECT order_id, customer_name, phone_number, company_name, service_line, device_type, current_status,
       opened_at, closed_at, quoted_amount_brl, approved_revenue_brl, technician_name, city,
       CAST(trunc(sla_target_hours) AS INTEGER) AS sla_target_hours, notes, hours_open, hours_to_close,
       CAST(CAST(quoted_amount_brl AS DECIMAL(18,2)) - CAST(approved_revenue_brl AS DECIMAL(18,2)) AS DOUBLE) AS revenue_realization_gap_brl,
       lower(company_name) <> 'retail direct' AS is_b2b_account,
       CASE WHEN closed_at IS NULL AND hours_open > 1.5 * sla_target_hours THEN 'critical_delay'
            WHEN closed_at IS NULL AND hours_open > sla_target_hours THEN 'attention_required'
            WHEN closed_at IS NOT NULL AND hours_to_close > sla_target_hours THEN 'sla_breached'
            WHEN current_status IN ('quote_rejected', 'cancelled') THEN 'lost_revenue'
            ELSE 'on_track' END AS order_health_flag
FROM measured
