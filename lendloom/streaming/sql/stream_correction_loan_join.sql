WITH corrections AS (
    SELECT DISTINCT correction_id, customer_id, epoch_us(issued_at) AS issued, is_removal,
           try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
    FROM financial_corrections
)
SELECT correction_id, loan_id, customer_id, day AS snapshot_date, make_timestamp(issued) AS issued_at, is_removal,
       count(*) AS loan_rows, make_timestamp(max(epoch_us(posted_at))) AS last_posted_at,
       max(balance) AS max_balance, max(overdue_amt) AS max_overdue_amt
FROM corrections JOIN loan_daily USING (customer_id)
WHERE day IS NOT NULL AND loan_id IS NOT NULL AND issued - epoch_us(posted_at) BETWEEN 0 AND 720 * 3600e6
GROUP BY ALL
