-- The fifty product names on most order lines.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, name) AS INTEGER) AS rank, name, count(*) AS n_lines
FROM lines JOIN shop_products USING (product_id) WHERE name IS NOT NULL GROUP BY name QUALIFY rank <= 50
