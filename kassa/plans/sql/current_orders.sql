-- Latest exported version of every order: the row with the greatest updated_on; copies give one row.
SELECT DISTINCT o.*
FROM shop_orders o
WHERE o.updated_on = (SELECT max(i.updated_on) FROM shop_orders i WHERE i.order_id = o.order_id)
