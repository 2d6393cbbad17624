-- uses: financial_states
SELECT a.customer_id, a.snapshot_date, b.snapshot_date AS previous_date,
       (a.snapshot_date - b.snapshot_date)::INT AS days_since_previous,
       a.annual_income - b.annual_income AS income_change, a.outstanding_debt - b.outstanding_debt AS debt_change,
       a.credit_utilization_ratio - b.credit_utilization_ratio AS utilization_change
FROM financial_states a
ASOF LEFT JOIN financial_states b ON a.customer_id = b.customer_id AND a.snapshot_date > b.snapshot_date
