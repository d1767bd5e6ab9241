-- Units and revenue per day and product.
SELECT * FROM daily_product_sales
