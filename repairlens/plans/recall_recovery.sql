-- Orders credited to the customer's latest recall contact before them, per month and channel of the contact.
WITH c AS (
  SELECT DISTINCT contact_id, customer_id, contact_channel, contact_at FROM fact_customer_contact
  WHERE contact_type = 'recall_campaign'
), o AS (
  SELECT order_id, any_value(approved_revenue) AS revenue, arg_max(contact_id, (contact_at, contact_id)) AS contact_id
  FROM fact_service_order f JOIN c ON c.customer_id = f.customer_id AND c.contact_at < f.opened_at GROUP BY order_id
), p AS (
  SELECT contact_id, count(*) AS orders, coalesce(sum(revenue), 0) AS revenue FROM o GROUP BY contact_id
)
SELECT date_trunc('month', contact_at)::DATE AS contact_month, contact_channel, count(*) AS contacts,
       count(p.orders) AS recovered_contacts,
       round((100 * count(p.orders))::DECIMAL(30, 10) / count(*), 2) AS recovery_pct,
       coalesce(sum(p.orders), 0)::BIGINT AS recovered_orders, coalesce(sum(p.revenue), 0)::DECIMAL(28, 2) AS recovered_revenue
FROM c LEFT JOIN p USING (contact_id) GROUP BY 1, 2
