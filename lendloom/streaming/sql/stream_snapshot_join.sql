-- uses: clean_attributes
-- uses: clean_financials
SELECT customer_id, snapshot_date, age, occupation, annual_income IS NOT NULL AS has_financials,
       annual_income, outstanding_debt, credit_mix,
       outstanding_debt / nullif(annual_income + 1e-9, 0) AS debt_to_income
FROM clean_attributes LEFT JOIN clean_financials USING (customer_id, snapshot_date)
WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
