-- Customers per pair of recency scores at the starts of 2025 and 2026.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), snapshots AS (
    SELECT unnest([TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01']) AS taken
), last AS (
    SELECT taken, customer_id, max(created_on) AS last
    FROM snapshots JOIN current ON created_on < taken
    WHERE status = 'completed' AND customer_id IS NOT NULL
    GROUP BY ALL
), recency AS (
    SELECT taken, customer_id,
           floor((epoch_us(max(last) OVER (PARTITION BY taken)) - epoch_us(last)) / 86400000000.0) AS recency
    FROM last
), edges AS (
    SELECT taken, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS edges FROM recency GROUP BY taken
), scores AS (
    SELECT taken, customer_id, CAST(5 - len(list_filter(edges, lambda e: e < recency)) AS INTEGER) AS score
    FROM recency JOIN edges USING (taken)
)
SELECT a.score AS from_score, b.score AS to_score, count(*) AS customers
FROM scores a JOIN scores b USING (customer_id)
WHERE a.taken = TIMESTAMP '2025-01-01' AND b.taken = TIMESTAMP '2026-01-01'
GROUP BY ALL
