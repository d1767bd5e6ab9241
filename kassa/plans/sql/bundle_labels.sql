-- Category, price band and weight band of each product.
SELECT product_id, coalesce(category, 'Uncategorized') AS label,
       CASE WHEN price < 0 THEN NULL WHEN price <= 20 THEN 'Budget' WHEN price <= 50 THEN 'Economy' WHEN price <= 100 THEN 'Mid-range'
            WHEN price <= 200 THEN 'Premium' WHEN price > 200 THEN 'Luxury' END AS price_band,
       CASE WHEN weight < 0 THEN NULL WHEN weight <= 1 THEN 'Light' WHEN weight <= 5 THEN 'Medium' WHEN weight <= 10 THEN 'Heavy'
            WHEN weight > 10 THEN 'Bulk' END AS weight_band
FROM shop_products
