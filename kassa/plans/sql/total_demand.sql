-- Shop-wide units per calendar day over order lines without copies.
SELECT CAST(created_on AS DATE) AS ds, CAST(sum(amount) AS BIGINT) AS y
FROM (SELECT DISTINCT * FROM order_lines)
WHERE created_on IS NOT NULL
GROUP BY 1
