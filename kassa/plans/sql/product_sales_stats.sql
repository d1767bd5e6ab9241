-- Mean and deviation of a product's lines per day on which it was sold.
SELECT * FROM product_sales_stats
