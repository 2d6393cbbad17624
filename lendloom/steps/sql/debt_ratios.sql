-- uses: clean_financials
SELECT customer_id, snapshot_date, outstanding_debt, annual_income,
       outstanding_debt / nullif(annual_income + 1e-9, 0) AS debt_to_income
FROM clean_financials
