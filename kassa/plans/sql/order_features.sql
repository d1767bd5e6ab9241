-- Region, size and calendar parts of each order with a line.
SELECT order_id, CAST(any_value(o.created_on) AS DATE) AS order_date, coalesce(any_value(delivery_country), 'Unknown') AS region,
       CAST(sum(coalesce(amount, 0)) AS BIGINT) AS quantity, month(any_value(o.created_on)) AS month, isodow(any_value(o.created_on)) - 1 AS weekday
FROM lines l JOIN current_orders o USING (order_id) GROUP BY order_id
