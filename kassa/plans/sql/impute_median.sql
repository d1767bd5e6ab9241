-- Products with the median in place of missing numbers.
SELECT product_id, coalesce(price, (SELECT median(price) FROM shop_products)) AS price,
       coalesce(total_stock, (SELECT median(total_stock) FROM shop_products)) AS total_stock,
       coalesce(to_buy, (SELECT median(to_buy) FROM shop_products)) AS to_buy,
       coalesce(weight, (SELECT median(weight) FROM shop_products)) AS weight,
       coalesce(delivery_time, (SELECT median(delivery_time) FROM shop_products)) AS delivery_time
FROM shop_products
