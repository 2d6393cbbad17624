-- uses: silver_feature_store
SELECT * FROM silver_feature_store
