-- Weights that balance the classes of the training products, by two schemes.
WITH train AS (
    SELECT CASE WHEN to_buy > 0 THEN 1 ELSE 0 END AS label FROM first_sale_dates JOIN shop_products USING (product_id)
    WHERE first_sale < TIMESTAMP '2025-01-01'
), n AS (SELECT count(*) AS n, count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1 FROM train)
SELECT 'balanced' AS scheme, 0 AS label, n0 AS n_class, n / (2 * nullif(n0, 0)) AS weight FROM n
UNION ALL SELECT 'balanced', 1, n1, n / (2 * nullif(n1, 0)) FROM n
UNION ALL SELECT 'ratio', 0, n0, CASE WHEN n0 > 0 THEN 1.0 END FROM n
UNION ALL SELECT 'ratio', 1, n1, n0 / nullif(n1, 0) FROM n
