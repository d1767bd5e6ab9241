-- The first order of each product; 2100 for those never sold.
SELECT * FROM first_sale_dates
