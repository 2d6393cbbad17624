-- uses: raw_financials
SELECT customer_id, snapshot_date, annual_income, monthly_inhand_salary, num_bank_accounts,
       num_credit_card, interest_rate, num_of_loan, type_of_loan, delay_from_due_date,
       num_of_delayed_payment, changed_credit_limit, num_credit_inquiries, credit_mix,
       outstanding_debt, credit_utilization_ratio, credit_history_age, payment_of_min_amount,
       total_emi_per_month, amount_invested_monthly, payment_behaviour, monthly_balance
FROM (
    SELECT customer_id, monthly_inhand_salary, num_bank_accounts, num_credit_card, type_of_loan,
           delay_from_due_date, credit_utilization_ratio, payment_of_min_amount,
           total_emi_per_month, payment_behaviour,
           try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS snapshot_date,
           try_cast(regexp_extract(
               COLUMNS(['annual_income', 'outstanding_debt', 'amount_invested_monthly', 'monthly_balance']),
               '(?i)^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)[[:space:]]*$',
               1) AS DOUBLE),
           try_cast(trunc(try_cast(regexp_extract(
               COLUMNS(['num_of_loan', 'num_of_delayed_payment', 'changed_credit_limit']),
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DOUBLE)) AS INT),
           interest_rate::DOUBLE AS interest_rate,
           try_cast(trunc(num_credit_inquiries) AS INT) AS num_credit_inquiries,
           CASE WHEN credit_mix NOT IN ('_', '') THEN credit_mix END AS credit_mix,
           try_cast(regexp_extract(credit_history_age, '(\d+)[[:space:]]*Years', 1) AS DOUBLE)
               + try_cast(regexp_extract(credit_history_age, '(\d+)[[:space:]]*Months', 1) AS DOUBLE) / 12
               AS credit_history_age
    FROM raw_financials
)
