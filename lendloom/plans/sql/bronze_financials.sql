-- uses: split_lines
SELECT fields[1] AS customer_id, fields[2] AS snapshot_date, fields[3] AS annual_income,
       try_cast(fields[4] AS DOUBLE) AS monthly_inhand_salary,
       try_cast(fields[5] AS INT) AS num_bank_accounts, try_cast(fields[6] AS INT) AS num_credit_card,
       try_cast(fields[7] AS INT) AS interest_rate, fields[8] AS num_of_loan, fields[9] AS type_of_loan,
       try_cast(fields[10] AS INT) AS delay_from_due_date, fields[11] AS num_of_delayed_payment,
       fields[12] AS changed_credit_limit, try_cast(fields[13] AS DOUBLE) AS num_credit_inquiries,
       fields[14] AS credit_mix, fields[15] AS outstanding_debt,
       try_cast(fields[16] AS DOUBLE) AS credit_utilization_ratio, fields[17] AS credit_history_age,
       fields[18] AS payment_of_min_amount, try_cast(fields[19] AS DOUBLE) AS total_emi_per_month,
       fields[20] AS amount_invested_monthly, fields[21] AS payment_behaviour, fields[22] AS monthly_balance
FROM split_lines
WHERE feed = 'financials' AND line_no > 1
