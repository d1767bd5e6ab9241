-- Recency (whole days to the latest completed order of all), frequency and monetary value per customer.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), done AS (
    SELECT * FROM current
    WHERE status = 'completed' AND customer_id IS NOT NULL AND created_on IS NOT NULL
)
SELECT customer_id,
       CAST(floor((epoch_us((SELECT max(created_on) FROM done)) - epoch_us(max(created_on))) / 86400000000.0) AS BIGINT) AS recency,
       count(*) AS frequency,
       coalesce(sum(total_price), 0.0) AS monetary
FROM done
GROUP BY customer_id
