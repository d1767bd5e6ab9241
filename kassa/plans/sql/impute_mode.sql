-- Products with the most frequent text in place of a missing one.
WITH most AS (
    SELECT c, v FROM (UNPIVOT (SELECT product_code, name, category, supplier_name FROM shop_products) ON COLUMNS(*) INTO NAME c VALUE v)
    GROUP BY c, v QUALIFY row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, v) = 1
)
SELECT product_id, coalesce(product_code, (SELECT v FROM most WHERE c = 'product_code')) AS product_code,
       coalesce(name, (SELECT v FROM most WHERE c = 'name')) AS name, coalesce(category, (SELECT v FROM most WHERE c = 'category')) AS category,
       coalesce(supplier_name, (SELECT v FROM most WHERE c = 'supplier_name')) AS supplier_name
FROM shop_products
