-- The three busiest months, weekdays and hours.
WITH parts AS (
    SELECT unnest([{'dimension': 'month', 'value': month(created_on)}, {'dimension': 'weekday', 'value': isodow(created_on) - 1},
                   {'dimension': 'hour', 'value': hour(created_on)}], recursive := true)
    FROM current_orders WHERE status = 'completed' AND created_on IS NOT NULL
)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value) AS INTEGER) AS rank,
       CAST(value AS INTEGER) AS value, count(*) AS n_orders
FROM parts GROUP BY dimension, value QUALIFY rank <= 3
