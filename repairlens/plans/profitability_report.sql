-- requires: margins=monthly_allocated_margins
-- Latest month per active account and service line, dense-ranked by net
-- profit then revenue (DuckDB dialect).
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, service_line ORDER BY closed_month DESC) AS rn
  FROM margins
)
SELECT * EXCLUDE (rn),
       CAST(dense_rank() OVER (ORDER BY net_profit_after_unlinked DESC NULLS LAST,
                                        recognized_revenue DESC NULLS LAST) AS INTEGER) AS profitability_rank
FROM latest WHERE rn = 1
