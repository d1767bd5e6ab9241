-- The five products that share most orders with each product.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), lines AS (
    SELECT DISTINCT ON (line_id) * FROM order_lines
), net AS (
    SELECT l.line_id, l.order_id, l.product_id, o.created_on, p.category,
           l.amount - coalesce(l.amount_cancelled, 0) AS units,
           (l.amount - coalesce(l.amount_cancelled, 0)) * l.price AS revenue
    FROM lines l
    JOIN current o USING (order_id)
    JOIN shop_products p USING (product_id)
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE l.amount - coalesce(l.amount_cancelled, 0) > 0
), held AS (
    SELECT DISTINCT order_id, product_id FROM net
), shared AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, other_product_id) AS rank
    FROM shared
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, shared_orders,
       shared_orders / (SELECT count(*) FROM held h WHERE h.product_id = r.product_id) AS share
FROM ranked r
WHERE rank <= 5
