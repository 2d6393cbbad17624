-- uses: row_features
-- uses: gold_thresholds
-- uses: category_vocabularies
WITH vocabulary AS (
    SELECT map(list(column_name || ':' || category), list(code)) AS codes, histogram(column_name) AS sizes
    FROM category_vocabularies
)
SELECT customer_id, snapshot_date, if(age < 0, median_age, age) AS age_imputed, age_missing,
       debt_to_income, loan_to_income, has_loans, has_overdue,
       if(credit_utilization_ratio > high_use, 1, 0) AS high_utilization,
       session_sum, COLUMNS('^fe_'), no_clicks, days_since_first_loan,
       coalesce(codes['hist_bucket:' || CASE WHEN credit_history_age <= q1 THEN 0
                                             WHEN credit_history_age <= q2 THEN 1
                                             WHEN credit_history_age <= q3 THEN 2 ELSE 3 END],
                sizes['hist_bucket'], 0)::DOUBLE AS hist_bucket_idx,
       coalesce(codes['type_of_loan_clean:' || type_of_loan_clean],
                sizes['type_of_loan_clean'], 0)::DOUBLE AS type_of_loan_clean_idx,
       coalesce(codes['credit_mix:' || credit_mix], sizes['credit_mix'], 0)::DOUBLE AS credit_mix_idx,
       coalesce(codes['payment_of_min_amount:' || payment_of_min_amount],
                sizes['payment_of_min_amount'], 0)::DOUBLE AS payment_of_min_amount_idx,
       coalesce(codes['payment_behaviour:' || payment_behaviour],
                sizes['payment_behaviour'], 0)::DOUBLE AS payment_behaviour_idx
FROM row_features, gold_thresholds, vocabulary
