-- uses: loan_values
SELECT loan_id, min(customer_id) FILTER (is_first) AS customer_id, min(snapshot_date) AS first_overdue_date,
       max(overdue_amt) FILTER (is_first) AS first_overdue_amt, max(snapshot_date) AS last_overdue_date,
       max(overdue_amt) AS peak_overdue_amt
FROM (
    SELECT *, snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id) AS is_first
    FROM loan_values WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL AND overdue_amt > 0
)
GROUP BY loan_id
