-- uses: loan_values
SELECT customer_id, snapshot_date,
       sum(loan_amt) AS total_loan_amount, sum(overdue_amt) AS total_overdue_amt,
       max(balance) AS max_balance, count(*) AS num_installments,
       min(snapshot_date) OVER (PARTITION BY customer_id) AS first_loan_date
FROM loan_values
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY customer_id, snapshot_date
