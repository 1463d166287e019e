-- Gap-free ids in log order; ties between identical rows are interchangeable.
SELECT 'ST' || lpad(CAST(seq AS VARCHAR), CAST(greatest(5, length(CAST(seq AS VARCHAR))) AS INTEGER), '0') AS new_status_id,
       status_id, order_id, status_name, status_at
FROM (
  SELECT *, row_number() OVER (ORDER BY order_id, status_at, status_id) AS seq FROM fact_order_status_history
)
