-- Orders with missing coordinates taken from the latest geocoding of their address.
WITH keyed AS (
    SELECT order_id, lat, lon, nullif(concat_ws(', ', nullif(trim(delivery_address), ''), nullif(trim(delivery_zipcode), ''),
                                                 nullif(trim(delivery_city), ''), nullif(trim(delivery_country), '')), '') AS address_key
    FROM current_orders
), latest AS (
    SELECT DISTINCT address_key, lat, lon FROM address_geocodes WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY geocoded_at DESC) = 1
)
SELECT order_id, k.address_key, CASE WHEN (k.lat IS NULL OR k.lon IS NULL) AND g.lat IS NOT NULL THEN g.lat ELSE k.lat END AS lat,
       CASE WHEN (k.lat IS NULL OR k.lon IS NULL) AND g.lat IS NOT NULL THEN g.lon ELSE k.lon END AS lon,
       (k.lat IS NULL OR k.lon IS NULL) AND g.lat IS NOT NULL AS geocoded
FROM keyed k LEFT JOIN latest g ON g.address_key = k.address_key
