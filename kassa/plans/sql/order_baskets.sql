-- The products of each order, repeats kept.
SELECT order_id, any_value(sale_date) AS sale_date, any_value(customer_id) AS customer_id, list_sort(list(product_id)) AS products
FROM net_sales GROUP BY order_id
