-- uses: silver_feature_store(raw_financials=financials_upsert)
SELECT * FROM silver_feature_store
