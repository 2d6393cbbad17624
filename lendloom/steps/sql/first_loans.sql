-- uses: loan_values
SELECT customer_id, min(snapshot_date) AS first_loan_date FROM loan_values WHERE customer_id IS NOT NULL GROUP BY ALL
