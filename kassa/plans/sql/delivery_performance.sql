-- On-time rate and delays per carrier and month of the promised day.
WITH current AS (
    SELECT DISTINCT o.*
    FROM shop_orders o
    WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
), parcels AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments
)
SELECT coalesce(nullif(lower(trim(carrier, e' \t\n\x0b\f\r')), ''), 'unknown') AS carrier,
       CAST(date_trunc('month', promised_on) AS DATE) AS month, count(*) AS parcels,
       avg(CASE WHEN CAST(delivered_on AS DATE) <= promised_on THEN 1.0 ELSE 0.0 END) AS on_time_rate,
       avg(CAST(delivered_on AS DATE) - promised_on) AS mean_days_late,
       avg((epoch_us(delivered_on) - epoch_us(o.created_on)) / 86400000000.0) AS mean_order_days
FROM parcels p LEFT JOIN current o USING (order_id)
WHERE promised_on < DATE '2026-01-01'
GROUP BY ALL
