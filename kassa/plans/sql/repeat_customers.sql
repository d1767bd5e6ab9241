-- Customers with at least two completed current orders.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
)
SELECT customer_id, count(*) AS n_orders
FROM current
WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 2
