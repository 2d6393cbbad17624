SELECT customer_id, snapshot_date::DATE AS snapshot_date, correction_id,
       make_timestamp(epoch_us(issued_at)) AS issued_at, is_removal,
       count(DISTINCT correction_id) OVER (PARTITION BY customer_id, snapshot_date) AS versions,
       * EXCLUDE (customer_id, snapshot_date, correction_id, issued_at, is_removal)
FROM financial_corrections
WHERE customer_id IS NOT NULL AND try_cast(regexp_extract(snapshot_date, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY issued_at DESC, correction_id DESC) = 1
