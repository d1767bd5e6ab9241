-- Daily sales of each product, with zeros for days without any.
SELECT * FROM daily_filled
