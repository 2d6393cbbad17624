SELECT customer_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM loan_daily
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY estimated_rows * 10000 >= total_rows
