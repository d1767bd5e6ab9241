-- Customers of each first-order month who order again in each later month, and their spending.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), done AS (
    SELECT customer_id, date_trunc('month', created_on) AS month, total_price,
           date_trunc('month', min(created_on) OVER (PARTITION BY customer_id)) AS cohort
    FROM current
    WHERE status = 'completed' AND customer_id IS NOT NULL AND created_on IS NOT NULL
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM done a WHERE a.cohort = d.cohort) AS retention,
       coalesce(sum(total_price), 0.0) AS revenue
FROM done d
GROUP BY d.cohort, d.month
