-- Products first sold before 2025 train, the others test.
SELECT product_id, first_sale, CASE WHEN first_sale < TIMESTAMP '2025-01-01' THEN 'train' ELSE 'test' END AS part,
       CASE WHEN to_buy > 0 THEN 1 ELSE 0 END AS label
FROM first_sale_dates JOIN shop_products USING (product_id)
