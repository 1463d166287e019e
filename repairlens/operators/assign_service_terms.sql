-- Priority, service mode and SLA hours from the service line and order number.
WITH o AS (SELECT order_id, service_line, try_cast(substr(order_id, 3) AS BIGINT) AS n FROM fact_service_order),
p AS (
  SELECT order_id, service_line, n,
    CASE WHEN service_line = 'Onsite Visit' THEN 'high'
         WHEN service_line = 'B2B Support' THEN CASE WHEN n % 4 = 0 THEN 'high' ELSE 'medium' END
         WHEN service_line = 'Mobile Repair' THEN 'medium'
         WHEN service_line = 'Computer Repair' THEN CASE WHEN n % 5 = 0 THEN 'low' ELSE 'medium' END END AS priority
  FROM o
)
SELECT order_id, priority,
  CASE WHEN service_line = 'Onsite Visit' THEN 'onsite'
       WHEN service_line = 'B2B Support' THEN CASE WHEN n % 2 = 0 THEN 'pickup' ELSE 'onsite' END
       ELSE 'in_store' END AS service_mode,
  CAST(CASE priority WHEN 'high' THEN 24 WHEN 'medium' THEN 48 WHEN 'low' THEN 72 END AS INTEGER) AS sla_target_hours
FROM p
