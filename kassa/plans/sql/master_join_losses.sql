-- Lines and revenue that the master table keeps or loses, by the first table without a match.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), lines AS (
    SELECT DISTINCT ON (line_id) * FROM order_lines
)
SELECT CASE WHEN o.order_id IS NULL THEN 'no order'
            WHEN l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM shop_products) THEN 'no product'
            WHEN o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'no customer'
            ELSE 'kept' END AS outcome,
       count(*) AS lines,
       coalesce(sum(greatest(amount - coalesce(amount_cancelled, 0), 0) * price), 0.0) AS revenue
FROM lines l LEFT JOIN current o USING (order_id)
GROUP BY ALL
