-- uses: silver_feature_store
-- uses: gold_thresholds
SELECT customer_id, snapshot_date, credit_history_age,
       CASE WHEN credit_history_age <= q1 THEN 0 WHEN credit_history_age <= q2 THEN 1
            WHEN credit_history_age <= q3 THEN 2 ELSE 3 END AS hist_bucket
FROM silver_feature_store, gold_thresholds
