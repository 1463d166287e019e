-- The three report clocks.
SELECT (SELECT max(CAST(coalesce(closed_at, opened_at) AS DATE)) FROM fact_service_order) AS profitability_as_of,
       (SELECT max(status_at) FROM fact_order_status_history) AS sla_as_of,
       (SELECT max(t) FROM (SELECT max(closed_at) AS t FROM fact_service_order
                            UNION ALL SELECT max(contact_at) FROM fact_customer_contact)) AS recall_as_of
