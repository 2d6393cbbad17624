-- uses: attributes_with_first_loan
SELECT customer_id, snapshot_date, first_loan_date, (snapshot_date - first_loan_date)::INT AS days_since_first_loan
FROM attributes_with_first_loan
