-- Views that the reference queries of several jobs start from.
CREATE VIEW lines AS SELECT DISTINCT * FROM order_lines;
CREATE VIEW current_orders AS
SELECT DISTINCT * FROM shop_orders QUALIFY updated_on IS NOT DISTINCT FROM max(updated_on) OVER (PARTITION BY order_id);
CREATE VIEW customer_orders AS
SELECT * FROM current_orders WHERE status = 'completed' AND customer_id IS NOT NULL AND created_on IS NOT NULL;
CREATE VIEW master_dataset AS
SELECT l.line_id, l.order_id, l.product_id, o.customer_id, l.amount, l.amount_cancelled, l.price AS item_price, l.weight,
       l.created_on AS line_ts, o.created_on AS order_ts, o.status, o.total_price, o.delivery_country, o.delivery_city,
       p.price AS product_price, p.name, p.category, c.lifetime_orders, c.lifetime_value
FROM lines l JOIN current_orders o USING (order_id) JOIN shop_products p ON p.product_id = l.product_id
JOIN shop_customers c ON c.customer_id = o.customer_id;
CREATE VIEW net_sales AS
SELECT line_id, order_id, customer_id, product_id, CAST(order_ts AS DATE) AS sale_date,
       amount - coalesce(amount_cancelled, 0) AS net_amount, item_price, (amount - coalesce(amount_cancelled, 0)) * item_price AS revenue
FROM master_dataset WHERE amount - coalesce(amount_cancelled, 0) > 0;
CREATE VIEW daily_product_sales AS
SELECT sale_date, product_id, CAST(sum(net_amount) AS BIGINT) AS net_units, sum(revenue) AS revenue
FROM net_sales WHERE sale_date IS NOT NULL GROUP BY ALL;
CREATE VIEW product_sales_stats AS
SELECT product_id, count(*) AS sale_days, avg(n) AS avg_daily, coalesce(stddev_samp(n), 0) AS std_daily
FROM (SELECT product_id, count(*) AS n FROM lines WHERE product_id IS NOT NULL AND created_on IS NOT NULL
      GROUP BY product_id, CAST(created_on AS DATE)) GROUP BY product_id;
CREATE VIEW first_sale_dates AS
SELECT p.product_id, coalesce(min(o.created_on), TIMESTAMP '2100-01-01') AS first_sale
FROM shop_products p LEFT JOIN lines l USING (product_id) LEFT JOIN current_orders o ON o.order_id = l.order_id GROUP BY p.product_id;
CREATE VIEW gaps AS
SELECT customer_id, floor((epoch_us(created_on) - epoch_us(lag(created_on) OVER (PARTITION BY customer_id ORDER BY created_on, order_id))) / 86400000000) AS gap
FROM customer_orders;
CREATE VIEW daily_filled AS
SELECT s.product_id, s.sale_date, coalesce(d.net_units, 0) AS net_units, CASE WHEN d.product_id IS NULL THEN 0.0 ELSE d.revenue END AS revenue
FROM (SELECT product_id, CAST(unnest(generate_series(CAST(min(sale_date) AS TIMESTAMP), CAST(max(sale_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS sale_date
      FROM daily_product_sales GROUP BY product_id) s
LEFT JOIN daily_product_sales d USING (product_id, sale_date);
