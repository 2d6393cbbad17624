-- uses: loan_values
SELECT customer_id, snapshot_date, count(*) AS row_count, count(*) FILTER (copy_no > 1) AS surplus_rows,
       sum(coalesce(loan_amt, 0)) FILTER (copy_no > 1) AS excess_loan_amount,
       sum(coalesce(overdue_amt, 0)) FILTER (copy_no > 1) AS excess_overdue_amt
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id, snapshot_date, loan_id, loan_amt, overdue_amt, balance) AS copy_no
    FROM loan_values
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
)
GROUP BY customer_id, snapshot_date
HAVING surplus_rows > 0
