-- uses: loan_values
WITH months AS (
    SELECT customer_id, date_trunc('month', snapshot_date)::DATE AS month, max(overdue_amt) AS peak
    FROM loan_values WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, month - to_months((row_number() OVER (PARTITION BY customer_id ORDER BY month))::INT) AS run
    FROM months WHERE peak > 0
)
SELECT customer_id, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS month_count,
       max(peak) AS peak_overdue_amt, max(month) = (SELECT max(month) FROM months) AS ongoing
FROM runs
GROUP BY customer_id, run
