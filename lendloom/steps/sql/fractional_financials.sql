-- uses: financial_values
SELECT customer_id, snapshot_date, annual_income, monthly_inhand_salary, interest_rate, outstanding_debt,
       credit_utilization_ratio, total_emi_per_month, amount_invested_monthly, monthly_balance
FROM financial_values
