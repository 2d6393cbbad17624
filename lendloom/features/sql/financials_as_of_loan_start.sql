-- uses: loan_values
-- uses: financial_states
WITH loans AS (
    SELECT loan_id, min(customer_id) AS customer_id, snapshot_date AS start_date, max(loan_amt) AS loan_amt
    FROM loan_values
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL AND loan_id IS NOT NULL
    GROUP BY loan_id, snapshot_date
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id)
)
SELECT loans.*, snapshot_date AS financials_date, annual_income, outstanding_debt,
       if(annual_income > 0, loan_amt / annual_income, NULL) AS loan_to_income
FROM loans
ASOF LEFT JOIN financial_states f ON loans.customer_id = f.customer_id AND start_date >= snapshot_date
