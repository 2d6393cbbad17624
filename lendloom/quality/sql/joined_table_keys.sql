-- uses: financial_values
-- uses: click_values
-- uses: loan_values
SELECT 'customer_financials' AS table_name, customer_id, snapshot_date FROM financial_values
UNION ALL SELECT 'clickstream', customer_id, snapshot_date FROM click_values
UNION ALL SELECT 'loan_daily', customer_id, snapshot_date FROM loan_values
