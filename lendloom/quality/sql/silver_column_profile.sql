-- uses: silver_feature_store
WITH numbers AS (
    SELECT * EXCLUDE (customer_id, snapshot_date, occupation, type_of_loan, credit_mix, payment_of_min_amount,
                      payment_behaviour, type_of_loan_clean, first_loan_date)
    FROM silver_feature_store
), names AS (
    SELECT column_name FROM (SELECT count(COLUMNS(*)) FROM numbers) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers) UNPIVOT (v FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(v)
)
SELECT column_name, count(v) AS value_count, (SELECT count(*) FROM numbers) - count(v) AS missing_count,
       count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v < 0) AS negative_count,
       count(DISTINCT if(column_name IN ('total_loan_amount', 'total_overdue_amt'), round(v, 2), v)) AS distinct_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
