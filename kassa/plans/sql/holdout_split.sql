-- The last thirty days of all products are the test part.
SELECT product_id, sale_date, net_units, CASE WHEN sale_date <= cutoff THEN 'train' ELSE 'test' END AS part, cutoff
FROM daily_filled, (SELECT max(sale_date) - 30 AS cutoff FROM daily_filled)
