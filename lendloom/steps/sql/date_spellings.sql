SELECT table_name, written, count(*) AS row_count,
       try_cast(regexp_extract(written, '^\d{4}-\d\d-\d\d$') AS DATE) AS snapshot_date
FROM (
    SELECT 'customer_attributes' AS table_name, snapshot_date AS written FROM customer_attributes
    UNION ALL SELECT 'customer_financials', snapshot_date FROM customer_financials
    UNION ALL SELECT 'clickstream', snapshot_date FROM clickstream
    UNION ALL SELECT 'loan_daily', snapshot_date FROM loan_daily
)
GROUP BY table_name, written
