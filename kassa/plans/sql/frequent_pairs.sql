-- Frequent itemsets of one and two products over net-sales baskets (support >= 0.01); a check of
-- the first two levels of the itemset miner. Reads the net_sales table.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM net_sales WHERE product_id IS NOT NULL
), n AS (
    SELECT count(DISTINCT order_id) AS n FROM net_sales
), singles AS (
    SELECT [product_id] AS items, 1 AS size, count(*) / (SELECT n FROM n) AS support
    FROM baskets GROUP BY product_id
), pairs AS (
    SELECT [a.product_id, b.product_id] AS items, 2 AS size, count(*) / (SELECT n FROM n) AS support
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT * FROM singles WHERE support >= 0.01
UNION ALL
SELECT * FROM pairs WHERE support >= 0.01
