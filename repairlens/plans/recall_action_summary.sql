-- requires: sc=recall_scores
-- Campaign sizing per account type and action.
SELECT account_type, recommended_action, count(*) AS customers, round(avg(recall_priority_score), 2) AS avg_score,
       count(*) FILTER (WHERE recall_priority_score > 0) AS positive_score_customers
FROM sc GROUP BY account_type, recommended_action
