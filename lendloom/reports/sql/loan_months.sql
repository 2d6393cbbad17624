-- uses: loan_values
SELECT loan_id, date_trunc('month', snapshot_date)::DATE AS snapshot_month,
       coalesce(max(balance), 0) AS balance, coalesce(max(overdue_amt), 0) AS overdue,
       list_distinct(list(customer_id)) AS customers
FROM loan_values
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY 1, 2
