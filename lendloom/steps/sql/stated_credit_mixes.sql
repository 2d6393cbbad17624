SELECT customer_id, snapshot_date, credit_mix, if(credit_mix IN ('_', ''), NULL, credit_mix) AS stated_credit_mix
FROM customer_financials
