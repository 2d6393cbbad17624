-- uses: financial_values
SELECT customer_id, snapshot_date, num_bank_accounts, num_credit_card, num_of_loan, delay_from_due_date,
       num_of_delayed_payment, changed_credit_limit, num_credit_inquiries
FROM financial_values
