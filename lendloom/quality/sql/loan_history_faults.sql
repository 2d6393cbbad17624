-- uses: loan_values
SELECT loan_id, count(*) AS row_count, count(DISTINCT customer_id) > 1 AS customer_varies,
       count(DISTINCT loan_amt) > 1 AS principal_varies,
       datediff('month', min(snapshot_date), max(snapshot_date)) + 1
           - count(DISTINCT date_trunc('month', snapshot_date)) AS missing_months,
       count(*) FILTER (balance < 0) AS negative_balance_rows,
       count(*) FILTER (overdue_amt > 0 AND overdue_amt > balance) AS overdue_above_balance_rows
FROM loan_values
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY loan_id
HAVING customer_varies OR principal_varies
    OR missing_months + negative_balance_rows + overdue_above_balance_rows > 0
