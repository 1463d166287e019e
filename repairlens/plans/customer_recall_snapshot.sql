-- requires: r=customer_order_rollup, rep=repeat_device_issues, qb=customer_quote_and_backlog, lc=latest_customer_contact
-- Recall features per customer with completed work.
WITH clock AS (
  SELECT max(t) AS as_of FROM (
    SELECT max(closed_at) AS t FROM fact_service_order UNION ALL SELECT max(contact_at) FROM fact_customer_contact
  )
)
SELECT c.customer_id, r.company_id AS rollup_company_id, c.customer_name, co.company_name, co.account_type, c.city,
       r.completed_orders, r.service_lines_used, r.total_revenue, r.last_closed_at,
       CAST(CAST(clock.as_of AS DATE) - CAST(r.last_closed_at AS DATE) AS INTEGER) AS days_since_last_order,
       CAST(coalesce(CAST(clock.as_of AS DATE) - CAST(lc.contact_at AS DATE), 999) AS INTEGER) AS days_since_last_contact,
       coalesce(qb.quote_rejections, 0) AS quote_rejections, coalesce(qb.open_orders, 0) AS open_orders,
       coalesce(rep.repeat_device_issue_count, 0) AS repeat_device_issue_count,
       lc.contact_type AS latest_contact_type, lc.contact_channel AS latest_contact_channel,
       lc.contact_outcome AS latest_contact_outcome
FROM dim_customer c
JOIN dim_company co ON co.company_id = c.company_id
JOIN r ON r.customer_id = c.customer_id
LEFT JOIN rep ON rep.customer_id = c.customer_id
LEFT JOIN qb ON qb.customer_id = c.customer_id
LEFT JOIN lc ON lc.customer_id = c.customer_id
CROSS JOIN clock
