-- Sixteen features of each customer's completed orders, as of 2026.
WITH months AS (
    SELECT customer_id, month(created_on) AS m, count(*) AS n FROM customer_orders GROUP BY ALL
), busiest AS (
    SELECT customer_id, max(n) AS n, arg_min(m, (-n, m)) AS preferred_month FROM months GROUP BY customer_id
), intervals AS (
    SELECT customer_id, coalesce(avg(gap), 0) AS avg_purchase_interval, coalesce(stddev_pop(gap), 0) AS purchase_regularity FROM gaps GROUP BY customer_id
), sums AS (
    SELECT customer_id, count(*) AS total_orders, sum(total_price) AS total_revenue, avg(total_price) AS avg_order_value,
           var_samp(total_price) AS price_variance, avg(total_products) AS avg_products_per_order, max(total_products) AS max_products_in_order,
           count(DISTINCT delivery_city) AS unique_delivery_cities, avg(shipping_amount) AS shipping_preference, avg(lat) AS lat, avg(lon) AS lon,
           CAST(floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(min(created_on))) / 86400000000) AS BIGINT) AS days_as_customer
    FROM customer_orders GROUP BY customer_id
)
SELECT customer_id, total_orders, coalesce(total_revenue, 0) AS total_revenue, avg_order_value, price_variance, avg_products_per_order,
       max_products_in_order, avg_purchase_interval, purchase_regularity, busiest.n / total_orders AS seasonal_concentration, preferred_month,
       unique_delivery_cities, shipping_preference, lat, lon, days_as_customer,
       coalesce(total_revenue, 0) / greatest(1, days_as_customer) AS lifetime_value_rate
FROM sums JOIN busiest USING (customer_id) JOIN intervals USING (customer_id)
