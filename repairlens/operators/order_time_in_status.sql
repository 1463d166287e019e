-- requires: iv=order_status_intervals
-- Hours per order waiting for parts, in repair and ready for pickup.
SELECT order_id,
       round(sum(CASE WHEN status_name = 'awaiting_part' THEN hours ELSE 0 END), 2) AS hours_waiting_parts,
       round(sum(CASE WHEN status_name = 'in_repair' THEN hours ELSE 0 END), 2) AS hours_in_repair,
       round(sum(CASE WHEN status_name = 'ready_for_pickup' THEN hours ELSE 0 END), 2) AS hours_ready_for_pickup
FROM iv GROUP BY order_id
