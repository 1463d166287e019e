-- requires: s=silver_service_orders
-- Orders opened per day with revenue, breaches, critical delays and backlog.
SELECT opened_date, count(*) AS orders_opened, sum(approved_revenue_brl) AS approved_revenue_brl,
       CAST(sum(sla_breached_flag) AS BIGINT) AS sla_breached_orders,
       CAST(sum(critical_delay_flag) AS BIGINT) AS critical_delay_orders,
       count(*) FILTER (WHERE current_status IN ('awaiting_part', 'in_repair', 'ready_for_pickup')) AS active_backlog_orders
FROM s GROUP BY opened_date
