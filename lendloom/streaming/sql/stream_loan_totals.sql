-- uses: loan_values
SELECT customer_id, snapshot_date, sum(loan_amt) AS total_loan_amount, sum(overdue_amt) AS total_overdue_amt,
       max(balance) AS max_balance, count(*) AS num_installments, if(total_overdue_amt > 0, 1, 0) AS has_overdue,
       make_timestamp(epoch_us(max(posted_at))) AS last_posted_at
FROM loan_values
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY customer_id, snapshot_date
