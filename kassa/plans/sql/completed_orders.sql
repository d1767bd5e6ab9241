-- Current orders whose status is exactly 'completed' (case- and space-sensitive).
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
)
SELECT order_id, customer_id, created_on, total_price
FROM current
WHERE status = 'completed'
