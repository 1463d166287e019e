-- Overhead pool per company and month of entry.
SELECT company_id, CAST(date_trunc('month', recorded_at) AS DATE) AS cost_month,
       sum(cost_amount) AS unlinked_cost, count(*) AS entries
FROM fact_cost_entry WHERE linked_status = 'unlinked' GROUP BY 1, 2
