-- uses: fit_rows
-- uses: gold_thresholds
SELECT column_name, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS code
FROM (
    SELECT type_of_loan_clean, credit_mix, payment_of_min_amount, payment_behaviour,
           CASE WHEN credit_history_age <= q1 THEN '0' WHEN credit_history_age <= q2 THEN '1'
                WHEN credit_history_age <= q3 THEN '2' ELSE '3' END AS hist_bucket
    FROM fit_rows, gold_thresholds
) UNPIVOT (category FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, category
