-- uses: financial_values
SELECT * REPLACE (
           if(NOT isnan(annual_income), annual_income, 0) AS annual_income,
           if(NOT isnan(monthly_inhand_salary), monthly_inhand_salary, 0) AS monthly_inhand_salary,
           if(NOT isnan(outstanding_debt), outstanding_debt, 0) AS outstanding_debt,
           if(NOT isnan(credit_utilization_ratio), credit_utilization_ratio, 0) AS credit_utilization_ratio,
           coalesce(num_of_loan, 0) AS num_of_loan,
           coalesce(num_credit_inquiries, 0) AS num_credit_inquiries,
           coalesce(delay_from_due_date, 0) AS delay_from_due_date,
           coalesce(credit_mix, 'unknown') AS credit_mix,
           if(num_bank_accounts < 0, 0, num_bank_accounts) AS num_bank_accounts
       ),
       CASE WHEN type_of_loan IS NULL OR type_of_loan = 'Not Specified' THEN 'Unknown'
            WHEN contains(type_of_loan, ',') OR contains(type_of_loan, ' and ') THEN 'Multiple'
            ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(type_of_loan), ' ')], ' ')
       END AS type_of_loan_clean
FROM (SELECT DISTINCT * FROM financial_values)
