-- Most recent contact per customer.
SELECT customer_id, contact_id, contact_type, contact_channel, contact_outcome, contact_at
FROM (
  SELECT DISTINCT * FROM fact_customer_contact
) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY contact_at DESC, contact_id DESC) = 1
