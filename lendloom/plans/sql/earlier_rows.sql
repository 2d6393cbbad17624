-- uses: silver_feature_store
SELECT * FROM silver_feature_store WHERE snapshot_date < DATE '2024-07-01'
