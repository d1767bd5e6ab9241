-- The five products with most units sold.
SELECT CAST(row_number() OVER (ORDER BY sum(net_units) DESC, product_id) AS INTEGER) AS rank, product_id, CAST(sum(net_units) AS BIGINT) AS net_units
FROM daily_product_sales GROUP BY product_id QUALIFY rank <= 5
