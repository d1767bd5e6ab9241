-- Lines with units left after cancellations, and their revenue.
SELECT * FROM net_sales
