-- Warehouse stock per product (exact copies removed) next to the product table's total_stock.
WITH stock AS (SELECT DISTINCT * FROM product_stock),
per AS (
    SELECT product_id, count(DISTINCT warehouse_id) AS n_warehouses,
           coalesce(sum(free_stock), 0) AS free_stock, coalesce(sum(stock), 0) AS warehouse_stock,
           coalesce(sum(reserved), 0) AS reserved, count(*) FILTER (WHERE free_stock < 0) AS n_backordered
    FROM stock GROUP BY product_id
)
SELECT p.product_id,
       coalesce(n_warehouses, 0) AS n_warehouses, coalesce(free_stock, 0) AS free_stock,
       coalesce(warehouse_stock, 0) AS warehouse_stock, coalesce(reserved, 0) AS reserved,
       coalesce(n_backordered, 0) AS n_backordered, p.total_stock,
       p.total_stock - coalesce(warehouse_stock, 0) AS stock_gap
FROM shop_products p LEFT JOIN per USING (product_id)
