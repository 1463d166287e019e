-- requires: sc=recall_scores
-- Positive-score customers ranked within their account name.
SELECT * EXCLUDE (open_orders),
       CAST(dense_rank() OVER (PARTITION BY company_name ORDER BY recall_priority_score DESC,
                               total_revenue DESC, last_closed_at DESC) AS INTEGER) AS company_priority_rank
FROM sc WHERE recall_priority_score > 0
