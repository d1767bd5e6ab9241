-- Lines added at least an hour after their order, per day and product.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), lines AS (
    SELECT DISTINCT ON (line_id) * FROM order_lines
)
SELECT CAST(l.created_on AS DATE) AS added_on, product_id, count(*) AS late_lines,
       count(DISTINCT order_id) AS edited_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS late_units,
       avg((epoch_us(l.created_on) - epoch_us(o.created_on)) / 3600000000.0) AS mean_delay_hours
FROM lines l JOIN current o USING (order_id)
WHERE product_id IS NOT NULL AND l.created_on >= o.created_on + INTERVAL 1 HOUR
GROUP BY ALL
