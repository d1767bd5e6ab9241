-- Two-letter codes of countries written in English.
SELECT order_id, delivery_country, CASE delivery_country WHEN 'Belgium' THEN 'BE' WHEN 'Netherlands' THEN 'NL' WHEN 'France' THEN 'FR'
       WHEN 'Germany' THEN 'DE' WHEN 'United Kingdom' THEN 'GB' WHEN 'Spain' THEN 'ES' WHEN 'Italy' THEN 'IT' END AS country_code
FROM current_orders
