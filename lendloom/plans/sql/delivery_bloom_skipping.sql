SELECT * REPLACE (make_timestamp(epoch_us(posted_at)) AS posted_at) FROM loan_daily
WHERE customer_id IN (SELECT customer_id FROM financial_corrections WHERE is_removal)
