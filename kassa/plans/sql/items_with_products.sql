-- Every line with its product's price, stock and lead time.
SELECT line_id, l.product_id, created_on, amount, CASE WHEN p.product_id IS NULL THEN l.price ELSE p.price END AS price,
       total_stock AS stock, delivery_time AS lead_time
FROM lines l LEFT JOIN shop_products p ON p.product_id = l.product_id
