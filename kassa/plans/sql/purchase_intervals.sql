-- Mean and deviation of the days between a customer's orders.
SELECT customer_id, coalesce(avg(gap), 0) AS avg_interval, coalesce(stddev_pop(gap), 0) AS regularity FROM gaps GROUP BY customer_id
