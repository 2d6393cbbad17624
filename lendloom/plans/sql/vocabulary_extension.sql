-- uses: silver_feature_store
WITH counted AS (
    SELECT column_name, category, count(*) AS all_rows,
           count(*) FILTER (snapshot_date < DATE '2024-07-01') AS earlier_rows
    FROM silver_feature_store
    UNPIVOT (category FOR column_name IN (type_of_loan_clean, credit_mix, payment_of_min_amount, payment_behaviour))
    WHERE snapshot_date IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, category, earlier_rows = 0 AS is_new,
       (row_number() OVER (PARTITION BY column_name
                           ORDER BY earlier_rows DESC, if(earlier_rows = 0, all_rows, 0) DESC, category)
           - if(earlier_rows = 0, 0, 1))::INT AS stable_code,
       (row_number() OVER (PARTITION BY column_name ORDER BY all_rows DESC, category) - 1)::INT AS refit_code
FROM counted
