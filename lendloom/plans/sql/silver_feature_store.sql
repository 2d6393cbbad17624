-- uses: clean_attributes
-- uses: clean_financials
-- uses: click_values
-- uses: loan_snapshot_totals
SELECT *
FROM clean_attributes
LEFT JOIN clean_financials USING (customer_id, snapshot_date)
LEFT JOIN (SELECT DISTINCT * FROM click_values) USING (customer_id, snapshot_date)
LEFT JOIN (SELECT * EXCLUDE (first_loan_date) FROM loan_snapshot_totals) USING (customer_id, snapshot_date)
LEFT JOIN (SELECT DISTINCT customer_id, first_loan_date FROM loan_snapshot_totals) USING (customer_id)
