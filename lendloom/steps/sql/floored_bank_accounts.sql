SELECT customer_id, snapshot_date, num_bank_accounts, if(num_bank_accounts < 0, 0, num_bank_accounts) AS floored
FROM customer_financials
