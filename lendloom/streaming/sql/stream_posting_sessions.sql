-- uses: loan_values
WITH marked AS (
    SELECT *, epoch_us(posted_at) AS posted,
           posted - lag(posted) OVER (PARTITION BY customer_id ORDER BY posted) > 6 * 3600e6 AS begins
    FROM loan_values WHERE customer_id IS NOT NULL AND posted_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY customer_id ORDER BY posted) AS session FROM marked
)
SELECT customer_id, make_timestamp(min(posted)) AS session_start, make_timestamp(max(posted)) AS session_end,
       count(*) AS row_count, count(*) FILTER (overdue_amt > 0) AS overdue_rows,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM numbered GROUP BY customer_id, session
