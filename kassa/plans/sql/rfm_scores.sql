-- Recency, frequency and money scores from 1 to 5.
WITH rfm AS (
    SELECT customer_id, count(*) AS frequency, coalesce(sum(total_price), 0) AS monetary,
           floor((epoch_us((SELECT max(created_on) FROM customer_orders)) - epoch_us(max(created_on))) / 86400000000) AS recency
    FROM customer_orders GROUP BY customer_id
), edges AS (
    SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m, count(*) AS n FROM rfm
), scored AS (
    SELECT customer_id, 5 - len(list_filter(r, lambda e: e < recency)) AS r_score,
           greatest(1, ceil(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / greatest(n - 1, 1))) AS f_score,
           1 + len(list_filter(m, lambda e: e < monetary)) AS m_score
    FROM rfm, edges
)
SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
       concat(CAST(r_score AS INTEGER), CAST(f_score AS INTEGER), CAST(m_score AS INTEGER)) AS rfm_code
FROM scored
