-- uses: loan_snapshot_totals
SELECT customer_id, snapshot_date, if(total_loan_amount > 0, 1, 0) AS has_loans,
       if(total_overdue_amt > 0, 1, 0) AS has_overdue
FROM loan_snapshot_totals
