-- Monthly net sales per cleaned category, with the change against the same month a year earlier.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), lines AS (
    SELECT DISTINCT ON (line_id) * FROM order_lines
), net AS (
    SELECT l.line_id, l.order_id, l.product_id, o.created_on, p.category,
           l.amount - coalesce(l.amount_cancelled, 0) AS units,
           (l.amount - coalesce(l.amount_cancelled, 0)) * l.price AS revenue
    FROM lines l
    JOIN current o USING (order_id)
    JOIN shop_products p USING (product_id)
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE l.amount - coalesce(l.amount_cancelled, 0) > 0
), monthly AS (
    SELECT coalesce(nullif(lower(trim(category, e' \t\n\x0b\f\r')), ''), 'uncategorized') AS category,
           CAST(date_trunc('month', created_on) AS DATE) AS month,
           CAST(sum(units) AS BIGINT) AS net_units, sum(revenue) AS revenue
    FROM net
    WHERE created_on IS NOT NULL
    GROUP BY ALL
)
SELECT m.category, m.month, m.net_units, m.revenue,
       CASE WHEN b.net_units > 0 THEN 100.0 * (m.net_units - b.net_units) / b.net_units END AS units_change_pct,
       CASE WHEN b.revenue > 0 THEN 100.0 * (m.revenue - b.revenue) / b.revenue END AS revenue_change_pct
FROM monthly m
LEFT JOIN monthly b ON b.category = m.category AND b.month = m.month - INTERVAL 1 YEAR
