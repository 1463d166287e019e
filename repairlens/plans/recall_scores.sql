-- requires: s=customer_recall_snapshot
-- Reactivation score and next action per snapshot row.
WITH scored AS (
  SELECT *, CAST(
      (CASE WHEN days_since_last_order BETWEEN 45 AND 120 THEN 30 ELSE 0 END)
    + (CASE WHEN completed_orders >= 2 THEN 15 ELSE 0 END)
    + (CASE WHEN days_since_last_contact > 21 THEN 15 ELSE 0 END)
    + (CASE WHEN quote_rejections > 0 THEN 15 ELSE 0 END)
    + (CASE WHEN repeat_device_issue_count > 0 THEN 10 ELSE 0 END)
    + (CASE WHEN account_type = 'B2B' THEN 10 ELSE 0 END)
    + (CASE WHEN open_orders = 0 THEN 5 ELSE -20 END) AS INTEGER) AS recall_priority_score
  FROM s
)
SELECT *, CASE
    WHEN open_orders > 0 THEN 'Wait until active service order is resolved'
    WHEN quote_rejections > 0 THEN 'Recover lost quote with targeted follow-up'
    WHEN account_type = 'B2B' AND recall_priority_score >= 50 THEN 'Schedule account review and upsell conversation'
    WHEN recall_priority_score >= 40 THEN 'Launch recall contact via WhatsApp'
    ELSE 'Keep under observation' END AS recommended_action
FROM scored
