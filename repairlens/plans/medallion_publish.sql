-- requires: c=clean_service_orders, d=gold_daily_operations_kpis, g=gold_company_profitability
-- Row counts of the four published tables.
SELECT 'bronze_service_orders' AS table_name, count(*) AS row_count FROM c
UNION ALL SELECT 'silver_service_orders', count(*) FROM c
UNION ALL SELECT 'gold_daily_operations_kpis', count(*) FROM d
UNION ALL SELECT 'gold_company_profitability', count(*) FROM g
