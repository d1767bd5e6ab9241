-- Units of each product name in each order.
SELECT order_id, name, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS qty, CASE WHEN sum(coalesce(amount, 0)) > 0 THEN 1 ELSE 0 END AS in_basket
FROM lines JOIN shop_products USING (product_id) WHERE name IS NOT NULL GROUP BY order_id, name
