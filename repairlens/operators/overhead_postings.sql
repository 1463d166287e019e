-- requires: pools=company_monthly_unlinked_costs
-- Overhead of each company and month over its closed orders, in whole cents by largest remainder.
SELECT order_id, company_id, cost_month, (sign(pool) * cents * 0.01)::DECIMAL(28, 2) AS cost_amount
FROM (
    SELECT *, share + CASE WHEN row_number() OVER (PARTITION BY company_id, cost_month ORDER BY rest DESC, order_id)
                                <= abs(pool) - sum(share) OVER (PARTITION BY company_id, cost_month) THEN 1 ELSE 0 END AS cents
    FROM (
        SELECT order_id, company_id, cost_month, pool, abs(pool) * weight // total AS share, abs(pool) * weight % total AS rest
        FROM (
            SELECT o.order_id, o.company_id, p.cost_month, (p.unlinked_cost * 100)::HUGEINT AS pool, (o.approved_revenue * 100)::HUGEINT AS weight,
                   (sum((o.approved_revenue * 100)::HUGEINT) OVER (PARTITION BY o.company_id, p.cost_month))::HUGEINT AS total
            FROM fact_service_order o JOIN pools p
              ON o.company_id = p.company_id AND date_trunc('month', o.closed_at)::DATE = p.cost_month
            WHERE o.approved_revenue > 0 AND p.unlinked_cost <> 0
        )
    )
)
WHERE cents <> 0
