SELECT * REPLACE (
    trim(annual_income, '_') AS annual_income, trim(num_of_loan, '_') AS num_of_loan,
    trim(num_of_delayed_payment, '_') AS num_of_delayed_payment,
    trim(changed_credit_limit, '_') AS changed_credit_limit,
    trim(outstanding_debt, '_') AS outstanding_debt,
    trim(credit_history_age, '_') AS credit_history_age,
    trim(amount_invested_monthly, '_') AS amount_invested_monthly,
    trim(monthly_balance, '_') AS monthly_balance)
FROM customer_financials
