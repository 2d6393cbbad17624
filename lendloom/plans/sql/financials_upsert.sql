WITH winners AS (
    SELECT * FROM financial_corrections
    WHERE customer_id IS NOT NULL
      AND try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_date ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT * FROM customer_financials ANTI JOIN winners USING (customer_id, snapshot_date)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, is_removal) FROM winners WHERE NOT is_removal
