-- Stock level at which each product must be ordered again.
SELECT product_id, total_stock, lead, demand, safety_stock, demand + safety_stock AS reorder_point,
       coalesce(total_stock < demand + safety_stock, false) AS needs_restock
FROM (SELECT p.product_id, total_stock, coalesce(delivery_time, 7) AS lead, coalesce(avg_daily, 0) * lead AS demand,
             1.65 * coalesce(std_daily, 0) * sqrt(lead) AS safety_stock
      FROM shop_products p LEFT JOIN product_sales_stats s USING (product_id))
