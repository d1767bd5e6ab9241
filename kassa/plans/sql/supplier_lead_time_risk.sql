-- Products per supplier whose stock is below the demand of their lead time, and the revenue at risk.
WITH lines AS (
    SELECT DISTINCT ON (line_id) * FROM order_lines
), daily AS (
    SELECT product_id, CAST(created_on AS DATE) AS day, count(*) AS n
    FROM lines WHERE product_id IS NOT NULL AND created_on IS NOT NULL
    GROUP BY ALL
), demand AS (
    SELECT p.*, coalesce((SELECT avg(n) FROM daily d WHERE d.product_id = p.product_id), 0) * coalesce(delivery_time, 7) AS demand
    FROM shop_products p
)
SELECT coalesce(supplier_name, 'Unknown') AS supplier_name, count(*) AS products_at_risk,
       sum((demand - total_stock) * greatest(coalesce(price, 0), 0)) AS revenue_at_risk
FROM demand
WHERE total_stock < demand
GROUP BY ALL
