-- requires: f=export_field_cleaning, v=export_value_parsing
-- Every export row typed, with the first reason it is rejected.
SELECT f.*, v.opened_at, v.closed_at, v.quoted_amount_brl, v.approved_revenue_brl, v.sla_target_hours,
       r.export_file, r.notes,
       CASE WHEN f.order_id IS NULL OR f.customer_name IS NULL OR f.current_status IS NULL
                 OR v.opened_at IS NULL OR f.company_name IS NULL THEN 'missing_field'
            WHEN coalesce(v.quoted_amount_brl < 0, false) OR coalesce(v.approved_revenue_brl < 0, false)
                 THEN 'negative_amount'
            WHEN coalesce(v.sla_target_hours <= 0, true) THEN 'bad_sla' END AS reject_reason
FROM f JOIN v USING (export_seq) JOIN service_orders_raw r USING (export_seq)
