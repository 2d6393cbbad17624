-- uses: loan_snapshot_totals
SELECT * EXCLUDE (first_loan_date) FROM loan_snapshot_totals
