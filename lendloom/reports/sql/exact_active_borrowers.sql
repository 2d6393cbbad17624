-- uses: loan_values
WITH rows AS (
    SELECT date_trunc('month', snapshot_date)::DATE AS month, customer_id, count(*) AS n
    FROM loan_values WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY ALL
)
SELECT snapshot_month, (sum(n) FILTER (month = snapshot_month))::BIGINT AS row_count,
       count(*) FILTER (month = snapshot_month) AS borrowers,
       count(DISTINCT customer_id) FILTER (datediff('month', month, snapshot_month) < 12) AS borrowers_12m,
       count(DISTINCT customer_id) AS borrowers_to_date
FROM (SELECT DISTINCT month AS snapshot_month FROM rows) JOIN rows ON month <= snapshot_month
GROUP BY snapshot_month
