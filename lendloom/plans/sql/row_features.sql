-- uses: feature_rows
SELECT *,
       if(age < 0, 1, 0) AS age_missing,
       outstanding_debt / nullif(annual_income + 1e-9, 0) AS debt_to_income,
       total_loan_amount / nullif(annual_income + 1e-9, 0) AS loan_to_income,
       if(total_loan_amount > 0, 1, 0) AS has_loans,
       if(total_overdue_amt > 0, 1, 0) AS has_overdue,
       list_sum([*COLUMNS('^fe_')])::BIGINT AS session_sum,
       if(list_distinct([*COLUMNS('^fe_')]) = [0], 1, 0) AS no_clicks,
       (snapshot_date - first_loan_date)::INT AS days_since_first_loan
FROM (SELECT COLUMNS(lambda c: NOT starts_with(c, 'fe_')), coalesce(COLUMNS('^fe_'), 0) FROM feature_rows)
