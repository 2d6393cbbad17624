-- uses: row_features
SELECT customer_id, snapshot_date, outstanding_debt / nullif(annual_income, 0) AS debt_to_income,
       total_loan_amount / nullif(annual_income, 0) AS loan_to_income, has_loans, has_overdue, days_since_first_loan
FROM row_features
